"""Clustering operators: cleaning, seeding, assignment, statistics, the Lloyd engine, display, comparison and generators."""
