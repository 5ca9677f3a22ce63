"""License notices in documents, found by MinHash and verified by exact containment.

The words of a document are read in overlapping windows. A window shares a band
of its MinHash signature with a template at least almost surely if it holds one
of the template's three-word shingles; the exact share of the template's shingles
around that window then decides. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.license_wordings import NOTICES, TELLING, wordings, words

__all__ = ["NOTICES", "anchors", "scan"]

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
#: Templates with fewer shingles must be met whole: one word tells versions apart.
LONG_SHINGLES = 18
#: Shingles in a window, and between the starts of two windows.
WINDOW = 8
STEP = 4
#: Least probability that a window and a template with one common shingle share a band.
COLLISION = 0.9999

_WORDS = r"filter(split(lower(text), '[^\\p{L}\\p{N}]+'), w -> w != '')"
_SHINGLES = f"""transform(sequence(0, size(words) - {SHINGLE_WORDS}),
    i -> xxhash64(array_join(slice(words, i + 1, {SHINGLE_WORDS}), ' ')))"""


def bands(similarity: float = 1 / WINDOW, probability: float = COLLISION) -> int:
    """Bands of one MinHash that sets of this similarity share one of with this probability."""
    return ceil(log(1 - probability) / log(1 - similarity))


#: The least hash of a window's shingles in each band.
_SIGNATURE = f"""transform(sequence(1, {bands()}), band ->
    array_min(transform(inside, h -> xxhash64(h, band))))"""


def _shingled(rows: DataFrame) -> DataFrame:
    """Add ``shingles``, the hashes of all runs of words; rows with fewer words are left out."""
    return rows.where(F.size("words") >= SHINGLE_WORDS).withColumn("shingles", F.expr(_SHINGLES))


def _windows(rows: DataFrame, keep: str = "true") -> DataFrame:
    """A row for each window that passes ``keep``, with its start ``at`` and the shingles ``inside``."""
    starts = f"""filter(sequence(0, greatest(size(shingles) - {WINDOW - STEP} - 1, 0), {STEP}), at -> {keep})"""
    return rows.withColumn("at", F.explode(F.expr(starts))).withColumn(
        "inside", F.expr(f"slice(shingles, at + 1, {WINDOW})")
    )


def _needed(shingles: int, min_containment: float) -> int:
    return shingles if shingles < LONG_SHINGLES else ceil(min_containment * shingles)


def anchors(templates: Iterable[tuple[str, str]], min_containment: float = MIN_CONTAINMENT) -> list[str]:
    """Words without which no template is contained far enough.

    Words about licenses come first, then long ones, as they are rare in other
    text, until fewer shingles of each template are left without one than a match needs.
    """
    chosen = {*TELLING}
    for _, text in templates:
        found = words(text)
        shingles = {*zip(*(found[i:] for i in range(SHINGLE_WORDS)))}
        needed = _needed(len(shingles), min_containment)
        for word in sorted({*found} - chosen, key=lambda w: (-len(w), w)):
            if sum(chosen.isdisjoint(s) for s in shingles) < needed:
                break
            chosen.add(word)
    return sorted(chosen)


def template_tables(spark: SparkSession, templates: Iterable[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """``template, license`` and its distinct ``wanted`` shingles; ``template`` for each ``band`` and ``value``."""
    rows = [(i, license, text) for i, (license, text) in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, license string, text string")
    table = _shingled(table.withColumn("words", F.expr(_WORDS)))
    keys = _windows(table).select("template", F.posexplode(F.expr(_SIGNATURE)).alias("band", "value")).distinct()
    return table.select("template", "license", F.array_distinct("shingles").alias("wanted")), keys


def scan(
    docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """License notices: ``doc_id, license, containment, first_word`` for each pair found.

    ``templates`` are pairs of a license and a text of at least three words; a
    license may have many. Short ones must be met whole, longer ones to
    ``min_containment``. ``containment`` is the largest share of a template's
    shingles met in one place and ``first_word`` roughly where the first such
    place begins, counted in words from 0. Templates are broadcast. Texts that are
    null, empty or shorter than three words have no notice and no row; rows that
    repeat an id are reported together.

    Windows without an anchor word are passed over before hashing; every match
    has one, so that loses none.
    """
    templates = [*(wordings() if templates is None else templates)]
    table, keys = template_tables(docs.sparkSession, templates)
    listed = ", ".join(f"'{w}'" for w in anchors(templates, min_containment))
    span = WINDOW + SHINGLE_WORDS - 1
    longest = max((len(words(text)) for _, text in templates), default=0)
    local = F.expr(f"slice(shingles, greatest(at + 1 - {longest}, 1), {WINDOW} + 2 * {longest})")
    # the part of ``local`` no further from the window than the template is long
    near = f"""slice(local, greatest(at + 1 - size(wanted), 1) - greatest(at + 1 - {longest}, 1) + 1,
        {WINDOW} + 2 * size(wanted))"""
    tokens = docs.select("doc_id", F.expr(_WORDS).alias("words")).where(f"exists(words, w -> w in ({listed}))")
    return (
        _windows(_shingled(tokens), f"exists(slice(words, at + 1, {span}), w -> w in ({listed}))")
        .select("doc_id", "at", "inside", local.alias("local"))
        .select("doc_id", "at", "local", F.posexplode(F.expr(_SIGNATURE)).alias("band", "value"))
        .join(F.broadcast(keys), ["band", "value"])
        .join(F.broadcast(table), "template")
        .withColumn("containment", F.expr(f"size(array_intersect(wanted, {near})) / size(wanted)"))
        .where(F.expr(f"containment >= if(size(wanted) < {LONG_SHINGLES}, 1, {min_containment})"))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("at").cast("long").alias("first_word"))
    )
