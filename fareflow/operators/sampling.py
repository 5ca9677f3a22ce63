"""Seeded, partition-independent sampling and ordered previews.

Spark's ``DataFrame.sample`` draws per partition, so the rows it keeps change
when the data is split differently. Here each row's draw is a hash of its
content, the seed and its copy number among identical rows, which is the same
however the data is partitioned. Identical rows are counted by a 128-bit hash of
their content, so only hashes are shuffled for all rows, and whole rows only for
those kept. Copies of a large group are numbered and repeated in chunks spread
over all tasks, so one hot row never lands in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from fareflow.operators.broadcast import broadcast_if_small
from fareflow.workspace import materialize

# Rows of one identical-row group expanded by a single task.
EXPAND_CHUNK = 1 << 20
_TWO63 = float(2**63)
_KEYS = ("__k1", "__k2")


def _unit_hash(*cols: Column) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the given columns."""
    h = F.xxhash64(*cols).cast("double")
    return (h + F.lit(_TWO63)) / F.lit(2 * _TWO63)


def numbered_copies(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each input row once, with ``__copy`` = its number among identical rows.

    Returns the frame and the data column names. Identical rows are
    interchangeable, so numbering them 1..m is exact whatever the input order.
    Groups of up to ``EXPAND_CHUNK`` copies are expanded where they were
    counted; larger groups are cut into chunks that are spread over all tasks
    first (only those few aggregated rows move), so no task expands more than
    one chunk of a hot row.
    """
    cols = df.columns
    data = [F.col(f"`{c}`") for c in cols]
    grouped = df.groupBy(*data).agg(F.count(F.lit(1)).alias("__m"))
    chunk = F.lit(EXPAND_CHUNK)
    small = grouped.filter(F.col("__m") <= chunk).select(
        *data, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__m"))).alias("__copy")
    )
    chunks = grouped.filter(F.col("__m") > chunk).select(
        *data, "__m", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__m") - 1) / chunk))).alias("__c")
    )
    large = chunks.repartition(F.col("__c"), F.xxhash64(*data)).select(
        *data,
        F.explode(
            F.sequence(F.col("__c") * chunk + 1, F.least(F.col("__m"), (F.col("__c") + 1) * chunk))
        ).alias("__copy"),
    )
    return small.unionByName(large), cols


def _keyed(df: DataFrame) -> DataFrame:
    """``df`` with two hashes of each row's content, NULLs told apart by their column."""
    data = [F.col(f"`{c}`") for c in df.columns]
    content = [*data, *[c.isNull() for c in data]]
    return df.select(*data, F.xxhash64(*content).alias(_KEYS[0]), F.xxhash64(F.lit(1), *content).alias(_KEYS[1]))


def _draw(seed: int, copy: Column) -> Column:
    return _unit_hash(F.lit(int(seed)), copy, *_KEYS)


def _first_copy() -> Column:
    return F.lit(1).cast("long")


def _drawn_rows(keyed: DataFrame, first_drawn: Column, others: DataFrame) -> DataFrame:
    """The first copies that ``first_drawn`` picks, and the further copies listed in ``others``."""
    content = F.struct(*[F.col(f"`{c}`") for c in keyed.columns if c not in _KEYS])

    def one_of_each(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_KEYS).agg(F.first(content).alias("__row"))

    chunks = others.groupBy(*_KEYS, F.floor(F.col("__copy") / EXPAND_CHUNK).alias("__c")).agg(
        F.count(F.lit(1)).alias("__m")
    )
    chunks = materialize(chunks, "sample-copies")
    wanted = broadcast_if_small(chunks.select(*_KEYS).distinct())
    found = one_of_each(keyed.join(wanted, [*_KEYS], "left_semi"))
    repeated = found.join(chunks, [*_KEYS]).repartition("__c", *_KEYS)
    copies = repeated.select("__row", F.explode(F.sequence(_first_copy(), F.col("__m"))))
    return one_of_each(keyed.filter(first_drawn)).select("__row").union(copies.select("__row")).select("__row.*")


def sample_fraction(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row (every copy of a repeated row) kept with
    probability ``fraction``, independently, reproducibly for a seed."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    keyed = _keyed(df)
    copies, _ = numbered_copies(keyed.select(*_KEYS))
    others = copies.filter((F.col("__copy") > 1) & (_draw(seed, F.col("__copy")) < F.lit(float(fraction))))
    return _drawn_rows(keyed, _draw(seed, _first_copy()) < F.lit(float(fraction)), others)


def sample_exact(
    df: DataFrame, fraction: float = 0.01, seed: int = 42, bucket_bits: int = 16, final_rows: int = 100_000
) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows, each row equally likely.

    The rows with the k smallest draws form a uniform k-subset. The cut-off is
    found without sorting everything: draws are counted in 2**bucket_bits
    buckets, the bucket holding the k-th draw is found from the bucket counts
    (a small result), and the search repeats inside that bucket until it holds
    at most ``final_rows`` draws; only those are sorted. The first pass scans
    all draws; those below the located range (about k) are stored and later
    passes scan only them, so the table is never gathered in one task.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    keyed = _keyed(df)
    copies, _ = numbered_copies(keyed.select(*_KEYS))
    drawn = copies.select("*", _draw(seed, F.col("__copy")).alias("__u"))
    u = F.col("__u")
    buckets = 1 << bucket_bits

    def bucket_counts(frame: DataFrame, lo: float, hi: float, top: bool) -> list:
        width = (hi - lo) / buckets
        in_range = (u >= lo) if top else ((u >= lo) & (u < hi))
        bucket = F.least(F.floor((u - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
        return frame.filter(in_range).groupBy(bucket.alias("b")).count().orderBy("b").collect()

    def locate(counts: list, lo: float, hi: float, top: bool, need: int):
        """Bucket of [lo, hi) holding the need-th smallest draw, and rows below it."""
        width = (hi - lo) / buckets
        acc = 0
        for row in counts:
            if acc + row["count"] >= need:
                b = row["b"]
                new_top = top and b == buckets - 1
                new_hi = hi if b == buckets - 1 else lo + (b + 1) * width
                return lo + b * width, new_hi, new_top, acc, row["count"]
            acc += row["count"]
        raise ValueError("fewer rows than requested")

    # The first pass counts every draw, which also gives the row count n.
    first = bucket_counts(drawn, 0.0, 1.0, True)
    n = sum(r["count"] for r in first)
    k = int(math.floor(fraction * n + 0.5))
    if k <= 0:
        return df.limit(0)
    if k >= n:
        return df
    # The first pass located a narrow range holding the cut-off; only the
    # draws below its top (about k of them) are stored for the next passes.
    lo, hi, top, below, inside = locate(first, 0.0, 1.0, True, k)
    candidates = drawn.filter(u < hi) if not top else drawn
    candidates = materialize(candidates, "sample-candidates")
    while inside > final_rows and (hi - lo) > 0:
        counts = bucket_counts(candidates, lo, hi, top)
        new_lo, new_hi, new_top, acc, inside = locate(counts, lo, hi, top, k - below)
        if (new_lo, new_hi) == (lo, hi):
            break
        lo, hi, top, below = new_lo, new_hi, new_top, below + acc
    edge = (u >= lo) if top else ((u >= lo) & (u < hi))
    order = ("__u", *_KEYS, "__copy")
    last = candidates.filter(edge).select(*order).orderBy(*order).offset(k - below - 1).first()
    cut_off = F.struct(*[F.lit(last[c]).cast("double" if c == "__u" else "long") for c in order])

    def chosen(draw: Column, copy: Column) -> Column:
        return F.struct(draw, *_KEYS, copy) <= cut_off

    return _drawn_rows(
        keyed,
        chosen(_draw(seed, _first_copy()), _first_copy()),
        candidates.filter((F.col("__copy") > 1) & chosen(u, F.col("__copy"))),
    )


def preview(df: DataFrame, n: int = 20, first: str = "lpep_pickup_datetime") -> DataFrame:
    """The first ``n`` rows by ``first`` then every other column, NULLs last.

    Runs as a per-task top-n plus a merge of n rows per task.
    """
    order = [F.col(f"`{first}`").asc_nulls_last()] + [
        F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c != first
    ]
    return df.orderBy(*order).limit(n)
