"""Publishing tables to a relational database over JDBC, or to the Spark catalog.

Credentials are supplied by the caller and only ever passed to the JDBC
driver; they are kept out of ``repr`` and error messages. Write errors are
never swallowed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

# Rows sent per JDBC insert batch.
BATCH_SIZE = 10_000
MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


#: Passwords within a JDBC URL, as a setting or before the host.
_URL_SECRET = re.compile(r"(?i)(?:password|pwd|secret|token)=([^&;\s]+)|//[^/@:\s]*:([^@\s]+)@")


class PublishError(RuntimeError):
    pass


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC database: URL plus connection properties from the caller.

    Neither its text form nor errors show the credentials, wherever they stand.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    properties: dict = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **{k: str(v) for k, v in self.properties.items()}}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts

    def _scrub(self, text: str) -> str:
        in_url = [part for found in _URL_SECRET.findall(self.url) for part in found]
        secrets = {self.password, self.user, *in_url, *map(str, self.properties.values())} - {None, ""}
        for secret in sorted(secrets, key=len, reverse=True):
            text = text.replace(secret, "***")
        return text


def _mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {sorted(MODES)}")
    return MODES[mode]


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a distinct (not consecutive) 64-bit id to every row without a shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def write_jdbc(
    df: DataFrame,
    target: JdbcTarget,
    table: str,
    mode: str = "replace",
    batch_size: int = BATCH_SIZE,
    id_column: str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``: replace (default), append, or fail if it exists.

    Each task inserts in batches of ``batch_size``; ``num_partitions`` caps the
    number of concurrent connections. Any error is raised, with credentials
    removed from its message.
    """
    out = with_row_id(df, id_column) if id_column else df
    if num_partitions:
        out = out.coalesce(num_partitions)
    writer = out.write.format("jdbc").mode(_mode(mode)).option("dbtable", table).option("batchsize", batch_size)
    for k, v in target.options().items():
        writer = writer.option(k, v)
    try:
        writer.save()
    except Exception as exc:
        raise PublishError(f"writing table {table} failed: {target._scrub(str(exc))[:2000]}") from None


def read_jdbc_query(spark: SparkSession, target: JdbcTarget, query: str) -> DataFrame:
    """Run ``query`` in the database and return its result as a DataFrame."""
    reader = spark.read.format("jdbc").option("query", query)
    for k, v in target.options().items():
        reader = reader.option(k, v)
    try:
        return reader.load()
    except Exception as exc:
        raise PublishError(f"query failed: {target._scrub(str(exc))[:2000]}") from None


def read_jdbc_table(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("dbtable", table)
    for k, v in target.options().items():
        reader = reader.option(k, v)
    return reader.load()


@dataclass(frozen=True)
class CatalogTarget:
    """Tables in the Spark catalog, stored as Parquet under ``location``.

    Used when no external database is configured: published tables are then
    queryable with ``spark.sql`` like any relational table.
    """

    location: str
    database: str = "default"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


def write_catalog(df: DataFrame, target: CatalogTarget, table: str, mode: str = "replace") -> None:
    spark = df.sparkSession
    name = target.qualified(table)
    m = _mode(mode)
    if m == "errorifexists" and spark.catalog.tableExists(f"{target.database}.{table}"):
        raise PublishError(f"table {table} already exists")
    writer = df.write.format("parquet").option("path", f"{target.location}/{table}")
    if m == "overwrite":
        writer.mode("overwrite").saveAsTable(name)
    else:
        writer.mode("append").saveAsTable(name)


def register_layer(spark: SparkSession, target: CatalogTarget, table: str, path: str, fmt: str = "parquet") -> None:
    """Publish a stored layer to the catalog without copying it: the table is
    (re)defined over the layer's files, replacing any earlier definition."""
    name = target.qualified(table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(f"{target.database}.{table}", path=path, source=fmt)


def publish_stored(spark: SparkSession, target, table: str, path: str, fmt: str = "parquet") -> None:
    """Publish a stored table: registered in place for the catalog, copied to a database."""
    if isinstance(target, CatalogTarget):
        register_layer(spark, target, table, path, fmt)
    else:
        publish(spark.read.format(fmt).load(path), target, table, mode="replace")


def publish(
    df: DataFrame,
    target,
    table: str,
    mode: str = "replace",
    batch_size: int = BATCH_SIZE,
    id_column: str | None = None,
) -> None:
    """Write ``df`` as ``table`` to a :class:`JdbcTarget` or :class:`CatalogTarget`.

    ``id_column`` adds a distinct 64-bit row id; without it no index column is written.
    """
    if isinstance(target, JdbcTarget):
        write_jdbc(df, target, table, mode, batch_size, id_column=id_column)
    elif isinstance(target, CatalogTarget):
        write_catalog(with_row_id(df, id_column) if id_column else df, target, table, mode)
    else:
        raise TypeError(f"unsupported publish target {type(target).__name__}")


def read_published(spark: SparkSession, target, table: str) -> DataFrame:
    if isinstance(target, JdbcTarget):
        return read_jdbc_table(spark, target, table)
    return spark.table(target.qualified(table))


def query_published(spark: SparkSession, target, sql: str) -> DataFrame:
    """Run SQL where the tables live: in the database, or in the Spark catalog."""
    if isinstance(target, JdbcTarget):
        return read_jdbc_query(spark, target, sql)
    return spark.sql(sql)
