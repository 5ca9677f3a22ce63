"""Dealing rows to shards by a consistent-hash ring with bounded loads.

Each shard has many virtual nodes on a ring. A row belongs to the first node
clockwise from its key's hash. A shard takes its share of the rows and no more: those
that find it full go on clockwise to the next node whose shard has room. So shards
hold equal numbers of rows, give or take one, and a further shard or more rows move
few of the others.

The ring has a fixed number of cells. Rows are counted per cell; the counts alone say
which rows go on, however many rows share a key.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.workspace import materialize

#: Places on the ring. Their counts go to Spark's driver, and back as a broadcast.
CELL_BITS = 15
VIRTUAL_NODES = 100
#: Rows in one file of a shard.
FILE_ROWS = 1_000_000


def ring(shards: int, nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Cell and shard of every virtual node, clockwise."""
    places = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest(), "big"), shard)
        for shard in range(shards)
        for i in range(nodes)
    )
    hashes, owners = zip(*places)
    return np.array(hashes, np.uint64) >> np.uint64(64 - CELL_BITS), np.array(owners)


def share_out(counts: Sequence[int], shards: int, nodes: int = VIRTUAL_NODES) -> list[list[tuple[int, int]]]:
    """For each cell the shards that take its rows, in order, with how many each takes.

    Rows at home in a shard are placed before any that come from a full one.
    """
    cells, owners = ring(shards, nodes)
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken: list[list[tuple[int, int]]] = [[] for _ in counts]
    left = list(counts)

    def take(cell: int, shard: int) -> None:
        n = min(left[cell], room[shard])
        if n:
            taken[cell].append((shard, n))
            left[cell] -= n
            room[shard] -= n

    homes = np.searchsorted(cells, np.arange(len(counts))) % len(cells)
    for cell, node in enumerate(homes.tolist()):
        take(cell, int(owners[node]))
    waiting: deque[int] = deque()
    over = deque(cell for cell, n in enumerate(left) if n)
    # twice round: rows from behind the last node pass the first ones, too
    for node in [*range(len(cells))] * 2:
        while over and over[0] <= cells[node]:
            waiting.append(over.popleft())
        while waiting and room[owners[node]]:
            take(waiting[0], int(owners[node]))
            if not left[waiting[0]]:
                waiting.popleft()
        if node == len(cells) - 1:
            waiting.extend(over)
            over.clear()
    return taken


def _labels(taken: list[list[tuple[int, int]]], shards: int) -> tuple[list[int], list[list[tuple[int, int]]]]:
    """A label for each cell, and for each label the shards that take its rows, as in :func:`share_out`.

    Cells that go to one shard whole have its number; each divided cell has a label of its own.
    """
    shares: list[list[tuple[int, int]]] = [[(s, 0)] for s in range(shards)]
    labels = []
    for parts in taken:
        if len(parts) > 1:
            labels.append(len(shares))
            shares.append(parts)
        else:
            shard, n = parts[0] if parts else (0, 0)
            labels.append(shard)
            shares[shard] = [(shard, shares[shard][0][1] + n)]
    return labels, shares


def _places(groups: list, shares: list[list[tuple[int, int]]], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of rows that go to one shard: part, label, first and last row, shard, and slot less row number.

    ``groups`` say for each part and label the first row and the number of rows.
    """
    if sum(g["n"] for g in groups) != sum(n for parts in shares for _, n in parts):
        raise ValueError("the rows changed between two readings; store them before they are dealt")
    left = [deque(parts) for parts in shares]
    filled = [0] * shards
    found = []
    for g in sorted(groups, key=lambda g: (g["label"], g["part"])):
        row, last, share = g["first"], g["first"] + g["n"], left[g["label"]]
        while row < last:
            shard, room = share.popleft()
            n = min(room, last - row)
            if room > n:
                share.appendleft((shard, room - n))
            found.append((g["part"], g["label"], row, row + n - 1, shard, filled[shard] - row))
            filled[shard] += n
            row += n
    return found


def deal(docs: DataFrame, key: str, shards: int, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``docs`` with the columns ``shard``, from 0, and ``slot``, its place there without gaps.

    Row counts of shards differ by one at most. Equal keys start at the same place of
    the ring, as do null ones, but may be dealt to several shards if they are many.
    Earlier columns of the two names are replaced. An empty table gives no rows.

    ``docs`` is read twice and must give the same rows: first the keys alone, which are
    counted, then all columns, which are stored once and not shuffled.
    """
    spark = docs.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS).cast("int")
    counts = [0] * (1 << CELL_BITS)
    for r in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect():
        counts[r["cell"]] = r["n"]
    labels, shares = _labels(share_out(counts, shards, nodes), shards)
    known = spark.createDataFrame(list(enumerate(labels)), "cell int, label int")
    kept = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row"), cell.alias("cell"))
    # rows of a label lie together in each part, so that their numbers tell their places
    labelled = kept.join(F.broadcast(known), "cell").select("row", "label").sortWithinPartitions("label")
    stored = materialize(
        labelled.select(
            "row",
            "label",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at"),
        ),
        "labelled",
    )
    # for each part a group for each shard and divided cell at most
    groups = stored.groupBy("part", "label").agg(F.count("*").alias("n"), F.min("at").alias("first")).collect()
    places = spark.createDataFrame(
        _places(groups, shares, shards), "part int, label int, first long, last long, shard int, shift long"
    )
    return (
        stored.join(F.broadcast(places), ["part", "label"])
        .where("at between first and last")
        .select("row.*", "shard", (F.col("at") + F.col("shift")).alias("slot"))
    )


def write_shards(dealt: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write each shard to a folder of its own, in files of ``file_rows`` rows by slot."""
    (
        dealt.withColumn("_file", F.floor(F.col("slot") / file_rows))
        .repartition("shard", "_file")
        .sortWithinPartitions("shard", "slot")
        .drop("_file")
        .write.partitionBy("shard")
        .parquet(path, compression="zstd")
    )


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that :func:`write_shards` wrote, ``schema`` being that of the rows dealt."""
    return spark.read.schema(schema).parquet(path)
