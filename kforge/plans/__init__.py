"""End-to-end jobs over a folder of point tables; each is a function of (spark, folder)."""
