"""Folds, and bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that classifiers never learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, size: int, balanced: bool = True
) -> tuple[list[str], list[int]]:
    """Up to ``size`` texts with their value, 0 or 1, of ``labels[label]``.

    Half of them for each value, or in the labels' own shares. Which documents
    are taken depends on a hash of their id alone. Only the ids drawn, at most
    ``size``, are broadcast. Texts are taken whole, as a label may be due to any part.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("_label")
    )
    parts = [known.where(F.col("_label") == v) for v in (0, 1)] if balanced else [known]
    drawn = [p.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // len(parts)) for p in parts]
    ids = drawn[0].unionByName(drawn[-1]).dropDuplicates(["doc_id"])
    rows = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.col("text").alias("_text"))
        .join(F.broadcast(ids), "doc_id")
        .select("doc_id", "_text", "_label")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["_text"]))
    return [r["_text"] for r in rows], [r["_label"] for r in rows]
