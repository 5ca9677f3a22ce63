"""Near duplicates by SimHash: one 64-bit fingerprint for each text, linked at few differing bits.

Fingerprints are compared exactly, in tiles: exclusive or, then a bit count.
Two fingerprints differ in at least as many bits as their population counts do,
half by half and quarter by quarter, so tiles whose counts lie further apart
than the radius are never compared. Equal fingerprints are one row here, and a
task reports a tree of links rather than all pairs, so large groups of copies
stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.components import components
from fareflow.llm.textblocks import blocks
from fareflow.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 512
#: Fingerprints on either side of one comparison task.
TASK_ROWS = 50_000

#: A byte's eight bits, each in a byte of its own.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of all word shingles of a text; of the whole word sequence if it is shorter."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = memoryview(b" ".join(words))
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-size])]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])]


def fingerprints(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A bit is set if it is set in more than half of the text's shingle hashes."""
    out = np.zeros(len(texts), np.uint64)
    for first, block in blocks(texts):
        hashed = [shingle_hashes(t, size) for t in block]
        counts = np.array([len(h) for h in hashed])
        filled = np.flatnonzero(counts)
        if not len(filled):
            continue
        flat = np.fromiter((x for h in hashed for x in h), np.uint64, counts.sum())
        # runs of at most 255 shingles, so that no lane of eight bits overflows
        runs = -(-counts[filled] // 255)
        start = (np.cumsum(counts) - counts)[filled]
        within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        lanes = _LANES[flat.astype(">u8").view(np.uint8).reshape(-1, 8)]
        summed = np.add.reduceat(lanes, np.repeat(start, runs) + 255 * within, axis=0)
        bits = np.add.reduceat(summed.view(np.uint8).astype(np.int64), np.cumsum(runs) - runs, axis=0)
        packed = np.packbits(2 * bits > counts[filled, None], axis=1)
        out[first + filled] = packed.view(">u8").ravel()
    return out


def fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the numbers in ``keys``, and ``bits``, the fingerprint as a signed long, for each row.

    Null texts and texts without words get fingerprint zero.
    """
    names = ["doc_id", *keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column(len(names)).cast(pa.binary()).to_pylist(), size)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found.view(np.int64))], [*names, "bits"]
            )

    return docs.select(*(F.col(n).cast("long") for n in names), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{n} long" for n in [*names, "bits"])
    )


def _quarters(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint16).reshape(-1, 4)).astype(np.int16)


class _Forest:
    """Union-find; the root of a set is its smallest node."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        return np.fromiter(map(self.root, nodes.tolist()), np.int64, len(nodes))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            i, j = self.root(i), self.root(j)
            self.up[max(i, j)] = min(i, j)


def tile_links(ids: np.ndarray, bits: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """Links (id, smaller id) that connect all rows within ``radius`` of a home row.

    Compares home rows with all others; at most one link for each id.
    """
    nodes, node = np.unique(ids, return_inverse=True)
    forest = _Forest(len(nodes))
    sides = []
    for rows in (np.flatnonzero(home), np.flatnonzero(~home)):
        counts = _quarters(bits[rows])
        order = np.lexsort(counts.T[::-1])
        rows, counts = rows[order], counts[order]
        cuts = np.arange(0, len(rows), TILE)
        low = np.minimum.reduceat(counts, cuts, axis=0) if len(rows) else counts
        high = np.maximum.reduceat(counts, cuts, axis=0) if len(rows) else counts
        sides.append((rows, cuts, low, high))
    (left, left_cuts, left_low, left_high), (right, right_cuts, right_low, right_high) = sides
    for i, a in enumerate(left_cuts):
        gap = np.maximum(np.maximum(left_low[i] - right_high, right_low - left_high[i]), 0).sum(1)
        own = left[a : a + TILE]
        for b in right_cuts[gap <= radius]:
            other = right[b : b + TILE]
            near = np.bitwise_count(bits[own][:, None] ^ bits[other]) <= radius
            while near.any():
                # the first partner of each row and column; again while a link joins two sets
                r, c = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                forest.join(node[own[r]], node[other[near[r].argmax(1)]])
                forest.join(node[own[near[:, c].argmax(0)]], node[other[c]])
                near &= forest.roots(node[own])[:, None] != forest.roots(node[other])
    roots = forest.roots(np.arange(len(nodes)))
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[linked], nodes[roots[linked]]], 1)


def near_links(rows: DataFrame, radius: int = RADIUS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of different ``bits`` at most ``radius`` bits apart.

    ``rows`` has one row ``id, bits`` for each fingerprint. Its cell, the
    population counts of both halves, says which other cells can hold partners.
    A cell's rows are the home rows of its tasks and visit the cells below it;
    both sides are split so that no task holds more than about ``task_rows`` of
    either. The plan has a row for each of at most 33 * 33 cells.
    """
    half = [F.bit_count(F.col("bits").bitwiseAND(F.lit(m))).cast("int") for m in (-1 << 32, (1 << 32) - 1)]
    rows = rows.select("id", "bits", (half[0] * 33 + half[1]).alias("cell"))
    sizes = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    spark = rows.sparkSession

    def above(a: int) -> list[int]:
        x, y = divmod(a, 33)
        return [b for b in sizes if abs(b // 33 - x) + abs(b % 33 - y) <= radius and b >= a]

    homes = {a: ceil(n / task_rows) for a, n in sizes.items()}
    visits = {a: ceil(sum(sizes[b] for b in above(a)) / task_rows) for a in sizes}
    targets: dict[int, list[tuple[int, int, int]]] = {a: [] for a in sizes}
    for a in sizes:
        for b in above(a):
            targets[b].append((a, homes[a], visits[a]))
    plan = spark.createDataFrame(
        [(a, homes[a], visits[a], targets[a]) for a in sizes],
        "cell int, homes int, visits int, targets array<struct<at: int, homes: int, visits: int>>",
    )
    sent = rows.join(F.broadcast(plan), "cell").select(
        "id",
        "bits",
        F.expr(
            """explode(concat(
                transform(sequence(0, visits - 1), v -> named_struct(
                    'at', cell, 'h', cast(pmod(xxhash64(bits), homes) as int), 'v', v, 'home', true)),
                flatten(transform(targets, t -> transform(sequence(0, t.homes - 1), h -> named_struct(
                    'at', t.at, 'h', h, 'v', cast(pmod(xxhash64(bits, 1), t.visits) as int), 'home', false))))
            ))"""
        ).alias("to"),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = tile_links(
            group["id"].to_numpy(np.int64), group["bits"].to_numpy(np.int64).view(np.uint64),
            group["home"].to_numpy(bool), radius,
        )
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return (
        sent.select("id", "bits", "to.*").groupBy("at", "h", "v").applyInPandas(compare, "a long, b long")
    )


def _groups(first: DataFrame, radius: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add ``component``, the smallest ``bits`` linked to its own, to a stored row for each ``bits``.

    Fingerprints are their own keys, so ids may be missing or repeat.
    """
    found = components(near_links(first.select(F.col("bits").alias("id"), "bits"), radius, task_rows))
    return first.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near copies: that with the smallest ``doc_id``, or any if none has an id.

    Rows are told apart by a 128-bit hash of id and text, so different texts
    under one id, or without an id, are judged each on its own.
    """
    keys = ("_key", "_key2")
    content = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    keyed = docs.withColumns({k: F.xxhash64(F.lit(i), *content) for i, k in enumerate(keys)})
    prints = materialize(fingerprint(keyed, size, keys), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys)
    first = materialize(prints.groupBy("bits").agg(F.min(row).alias("row")), "fingerprints")
    chosen = _groups(first, radius).groupBy("component").agg(F.min("row").alias("row")).select(*(f"row.{k}" for k in keys))
    # rows with the same id and text are copies of each other
    return keyed.join(chosen, [*keys], "left_semi").dropDuplicates([*keys]).select(*docs.columns)


def near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS, task_rows: int = TASK_ROWS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    The component is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits. Texts without words share fingerprint zero and are
    linked like any other. Repeated ids keep their rows, and don't link their
    texts. Ids must be numbers; a row whose id is null links others but is never a
    component's name, which is null if no row of the component has an id.
    """
    prints = materialize(fingerprint(docs, size), "fingerprints")
    first = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprints")
    groups = materialize(_groups(first, radius, task_rows), "groups")
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(names, "component").select("bits", "component_id")
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
