"""Language identification by compression.

A text is encoded once for each language, with a Zstandard dictionary of raw
text in that language; the language with the shortest code wins. Where another
one's code is hardly longer, measured by the text's length, the prediction is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.rows import keep_rows

UNDETERMINED = "und"
DICTIONARY_BYTES = 32 * 1024
#: Documents of each language that its dictionary is cut from, at most. A piece of each is
#: read, from anywhere in its text.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 2000
#: Texts are coded in pieces of this size, so that the dictionary counts throughout a long one.
PIECE_BYTES = 4096
#: Bytes for each of the text by which the second code must be longer, or the answer is rejected.
MIN_MARGIN = 0.005
#: Lazy matching: lower levels miss the short matches that tell languages apart.
LEVEL = 6


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, bytes]:
    """A dictionary of sample text for each value of ``lang``.

    Takes every document of a rare language and an even share, by a hash of the
    id, of a common one; only the sample reaches the Spark driver.
    """
    docs = docs.where(r"lang is not null and text is not null and text rlike '\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    shares = docs.sparkSession.createDataFrame(
        [(lang, min(1_000_000, int(1_000_000 * per_language / n) + 1)) for lang, n in sizes.items()],
        "lang string, share long",
    )
    hashed = docs.select("doc_id", "lang", "text", F.abs(F.xxhash64("text", "doc_id") % (1 << 62)).alias("at"))
    places = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    rows = (
        hashed.join(F.broadcast(shares), "lang")
        .where(draw < F.col("share"))
        .select("lang", F.col("text").substr((F.col("at") % places + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), "at")
        .collect()
    )
    samples: dict[str, list[tuple[int, bytes]]] = {}
    for row in sorted(rows, key=lambda r: (r["at"], r["text"])):
        samples.setdefault(row["lang"], []).append((row["at"], row["text"].lower().encode()))
    found = {}
    for lang, texts in sorted(samples.items()):
        # an equal part of each text, so that long texts don't fill the dictionary; not its
        # start, which may be a banner that many share
        part = max(64, DICTIONARY_BYTES // len(texts))
        pieces = (text[(start := at % max(1, len(text) - part + 1)) : start + part] for at, text in texts)
        found[lang] = b"\n".join(pieces)[:DICTIONARY_BYTES]
    return found


class Coder:
    """Code lengths of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.coders = []
        for lang in self.languages:
            known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.coders.append(
                zstandard.ZstdCompressor(LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
            )

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """The language, its probability, and how much longer the second code is, for each byte of text.

        ``und``, 0 and 0 for a text without letters. Equal lengths go to the language
        that is first in the alphabet. A single language has no second.
        """
        if not text or not self.coders or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        data = text.lower().encode()
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.coders], float)
        best = int(sizes.argmin())
        second = np.delete(sizes, best).min(initial=np.inf)
        # a byte saved doubles the odds
        share = float(1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum())
        return self.languages[best], share, float(second - sizes[best]) / len(data)


def keep(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is told by at least ``min_margin``.

    Without any dictionary nothing can be told, and all rows stay.
    """
    if not dictionaries:
        return docs

    def start():
        coder = Coder(dictionaries)

        def certain(text: str | None) -> bool:
            language, _, margin = coder.classify(text)
            return language != UNDETERMINED and margin >= min_margin

        return lambda texts: np.array([certain(t.as_py()) for t in texts])

    return keep_rows(docs, start)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each row of ``docs``, from its text alone.

    Texts that are null, empty or without letters get ``und``, score 0, and are
    rejected. So are those that two languages fit equally well, or nearly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(dictionaries)
        for batch in batches:
            found = [coder.classify(t.as_py()) for t in batch.column(1)]
            langs, scores = [f[0] for f in found], [f[1] for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(langs, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array([x == UNDETERMINED or m < min_margin for x, _, m in found], pa.bool_()),
                ],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )
