"""Payments analytics and data quality on Apache Spark.

The layers build on each other: ``functions`` (column expressions), ``sources`` (readers and writers),
``operators`` (generic DataFrame transforms), ``plans`` (batch jobs), ``streaming`` and ``cli``.
"""

__version__ = "0.1.0"
