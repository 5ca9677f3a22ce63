"""Nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so that two small codebooks
make a fine grid of cells. A search walks pairs of centroids in the order of
their summed distances, taken from a heap, until it has passed a set share of
all rows, and ranks the rows of those cells by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.workspace import materialize

CENTROIDS = 32
#: Vectors that the codebooks are fitted on, and queries that the depth is set by, at most.
SAMPLE = 20_000
DEPTH_QUERIES = 200
#: Share of the true neighbours of those queries that the cells passed must hold.
TARGET_RECALL = 0.97
#: Rows, and queries, compared by one task.
TASK_ROWS = 50_000
TASK_QUERIES = 20_000


@dataclass
class Codebooks:
    left: np.ndarray  # [centroid, first half of the dimensions]
    right: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to all centroids."""
        half = self.left.shape[1]
        return tuple(
            ((v**2).sum(1)[:, None] - 2 * v @ c.T + (c**2).sum(1))
            for v, c in ((vectors[:, :half], self.left), (vectors[:, half:], self.right))
        )


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        filled = sizes > 0
        centres[filled] = sums[filled] / sizes[filled, None]
    return centres


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the rows that can be compared.

    Leaves out vectors that are null, empty, zero, or hold a null or non-finite
    component, and those of another length than most.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(
        "size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(v, x -> x != 0)"
    )
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes["n"] if sizes else 0))


def _matrix(column) -> np.ndarray:
    return np.array([*column], np.float64) if len(column) else np.zeros((0, 1))


def fit(rows: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE, seed: int = 11) -> Codebooks:
    """Codebooks from up to ``sample`` vectors, drawn by a hash of their id."""
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    x = _matrix(drawn["v"])
    rng = np.random.default_rng(seed)
    half = x.shape[1] // 2
    return Codebooks(*(_k_means(part, centroids, rng) for part in (x[:, :half], x[:, half:])))


def assign(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Add each row's cell as ``left`` and ``right``, the nearest centroid of each half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                cells = [pa.array(d.argmin(1).astype(np.int32)) for d in books.distances(x)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *cells], names=["vec_id", "v", "left", "right"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, v array<double>, left int, right int")


def walk(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Centroid pairs by ascending summed distance; a heap holds the next pair of each row."""
    a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
    near, far = left[a].tolist(), right[b].tolist()
    rows, columns = a.tolist(), b.tolist()
    heap = [(near[0] + far[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i], columns[j]
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))


def _nearest(queries, names, rows, ids, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows but itself: query positions, row positions, distances."""
    found = []
    near = (rows**2).sum(1) - 2 * queries @ rows.T
    near[names[:, None] == ids] = np.inf
    for q, d in enumerate(near):
        if len(d) > k:
            # all that may tie with the k-th, then exactly
            limit = np.partition(d, k - 1)[k - 1]
            at = np.flatnonzero(d <= limit + 1e-9 * (1 + abs(limit) + (queries[q] ** 2).sum()))
        else:
            at = np.arange(len(d))
        at = at[np.isfinite(d[at])]
        exact = np.sqrt(((rows[at] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[at], exact))[:k]
        found.append((np.full(len(best), q), at[best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 3


def _depth(cells: DataFrame, queries: DataFrame, books: Codebooks, sizes: dict, k: int, recall: float) -> int:
    """Rows a search must pass to meet ``recall`` on a bounded sample of the queries, by brute force."""
    drawn = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DEPTH_QUERIES).toPandas()
    x, names = _matrix(drawn["v"]), drawn["vec_id"].to_numpy()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for a in range(0, len(f), 5000):
                part = f.iloc[a : a + 5000]
                q, at, d = _nearest(x, names, _matrix(part["v"]), part["vec_id"].to_numpy(), k)
                hit = part.iloc[at]
                yield pd.DataFrame({"q": q, "d": d, "left": hit["left"].to_numpy(), "right": hit["right"].to_numpy()})

    best = Window.partitionBy("q").orderBy("d")
    found = (
        cells.mapInPandas(run, "q int, d double, left int, right int")
        .withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= k)
        .groupBy("q")
        .agg(F.collect_list(F.struct("left", "right")).alias("cells"))
        .collect()
    )
    left, right = books.distances(x)
    needed = []
    for row in found:
        passed, at = 0, {}
        for cell in walk(left[row["q"]], right[row["q"]]):
            passed += sizes.get(cell, 0)
            at[cell] = passed
        needed += [at[tuple(c)] for c in row["cells"]]
    return int(np.quantile(needed, recall, method="higher")) if needed else 0


def search(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    centroids: int = CENTROIDS,
    recall: float = TARGET_RECALL,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which the condition ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``; the score is the Euclidean distance
    and ties go to the smaller id. Every usable row is indexed, and each cell that
    a search reaches is read whole. Of repeated query ids one vector is searched for.
    """
    rows = usable(vectors)
    names = rows.schema["vec_id"].dataType.simpleString()
    spark = rows.sparkSession
    empty = spark.createDataFrame([], f"query_id {names}, rank int, vec_id {names}, score double")
    if rows.isEmpty():
        return empty
    books = fit(rows, centroids)
    cells = materialize(assign(rows, books), "multi-index")
    queries = cells.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = queries.count()
    if not asked:
        return empty
    sizes = {(r["left"], r["right"]): r["count"] for r in cells.groupBy("left", "right").count().collect()}
    depth = _depth(cells, queries, books, sizes, k, recall)

    # tasks: the rows of one left centroid, split evenly, against a share of the queries
    per_left = np.zeros(centroids, np.int64)
    for (left, _), n in sizes.items():
        per_left[left] += n
    shares = [max(1, ceil(n / task_rows)) for n in per_left]
    query_shares = ceil(asked / TASK_QUERIES)

    def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for name, v, left, right in zip(f["vec_id"], f["v"], *books.distances(_matrix(f["v"]))):
                wanted: dict[int, list[int]] = {}
                passed = 0
                for a, b in walk(left, right):
                    if passed >= depth and passed > k:
                        break
                    if n := sizes.get((a, b)):
                        passed += n
                        wanted.setdefault(a, []).append(b)
                out += [(name, v, a, s, b) for a, b in wanted.items() for s in range(shares[a])]
            yield pd.DataFrame(out, columns=["vec_id", "v", "left", "share", "rights"])

    split = F.array([F.lit(s) for s in shares])[F.col("left")]
    asking = queries.mapInPandas(
        plan, f"vec_id {names}, v array<double>, left int, share int, rights array<int>"
    ).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(query_shares)).cast("int"))
    answering = cells.withColumn("share", F.pmod(F.xxhash64("vec_id", "v"), split).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(query_shares - 1)))
    )

    def compare(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asks) and len(rows):
            x, ids, right = _matrix(rows["v"]), rows["vec_id"].to_numpy(), rows["right"].to_numpy()
            q, names = _matrix(asks["v"]), asks["vec_id"].to_numpy()
            wanted = np.zeros((len(asks), centroids), bool)
            for i, cells in enumerate(asks["rights"]):
                wanted[i, np.asarray(cells)] = True
            for cell in np.unique(right):
                who, at = np.flatnonzero(wanted[:, cell]), np.flatnonzero(right == cell)
                for a in range(0, len(who), 256):
                    part = who[a : a + 256]
                    i, j, d = _nearest(q[part], names[part], x[at], ids[at], k)
                    found.append(pd.DataFrame({"query_id": names[part][i], "vec_id": ids[at][j], "score": d}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        best = pd.concat(found).sort_values(["query_id", "score", "vec_id"])
        return best.groupby("query_id").head(k)

    keys = ("left", "share", "block")
    near = (
        asking.groupBy(*keys)
        .cogroup(answering.groupBy(*keys))
        .applyInPandas(compare, f"query_id {names}, vec_id {names}, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
