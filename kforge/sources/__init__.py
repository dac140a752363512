"""Readers and writers: point tables, header-led and numbered text files, binary point files, result files."""
