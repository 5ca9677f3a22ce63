"""fareflow: trip-record analytics on Spark.

Ingest raw taxi trips from CSV, Parquet or landing-file text, profile and
validate them, clean them with configurable rules and quantile clipping,
derive duration, speed, calendar and emissions features, and aggregate them
into bronze, silver and gold tables that can be stored as files, published to
a relational database over JDBC or to the Spark catalog.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
