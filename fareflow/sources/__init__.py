"""Readers and writers: CSV discovery, Parquet and table-format layers, JDBC
and Spark-catalog publishing."""
