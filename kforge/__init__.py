"""kforge: deterministic k-means (Lloyd's algorithm) as Spark DataFrame jobs.

The package is organised by role:

* ``kforge.functions`` - column expressions: vector distances, hash-based random
  draws, number formatting.
* ``kforge.sources`` - readers and writers for point files (header-led text,
  numbered text, binary, result files) and for the point tables.
* ``kforge.operators`` - the clustering operators: cleaning deliveries, seeding,
  assignment, cluster statistics, the multi-run Lloyd engine, display
  projections, comparisons and generators.
* ``kforge.plans`` - end-to-end jobs over a folder of tables, each a function of
  ``(spark, folder)`` that returns a DataFrame.
* ``kforge.streaming`` - Structured Streaming jobs over point deliveries.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
