"""farebox: turn wide, spreadsheet-style transit operating reports into a clean
dimensional model with Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (text and number cleaning, JSON fields,
  currency formatting); all built from ``pyspark.sql.functions``.
* ``operators`` - table-level building blocks (unpivot, best row per key,
  majority vote, dense surrogate ids, constraint checks, series helpers,
  connected components).
* ``sources`` - readers and writers (typed master load, CSV snapshots, the
  paged JSON endpoint, atomic publication, JDBC).
* ``plans`` - the data products composed from the operators.
* ``streaming`` - incremental versions of the feed products.
* ``jobs`` - one function per product taking ``(spark, root)``.
"""

__version__ = "0.1.0"
