"""Retail trade-area analysis and demand capture on Apache Spark.

Estimates how much nearby spending a new store would capture, and which existing stores would lose that revenue.
``operators`` contains the DataFrame transformations; ``plans`` contains the jobs that run them on a directory of tables.
"""

__version__ = "0.1.0"
