"""Stretches of text that repeat with a period, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that lasts for at least four periods and six words, and that no neighbouring
word extends. All runs are found:

* Periods up to 8 are found by comparing the text with itself at every such lag.
* For longer ones, blocks of K = 16, 32, 64... words are hashed, each K for the
  periods from K/2 to K. The block with the least hash among any K/2 neighbours is a
  minimizer. Inside a run the same minimizers return one period later, and no equal
  block comes sooner, so a minimizer and its next equal give the period. The words
  around them are then compared to find both ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.textblocks import blocks, mix

MIN_WORDS = 6
MIN_PERIODS = 4
#: Periods up to this one are found by direct comparison.
SHORT_PERIODS = 8

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def least_length(period: int) -> int:
    """Words that a run of this period has at least."""
    return max(MIN_WORDS, MIN_PERIODS * period)


def _short(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """Start and end of all long enough stretches of period ``lag``."""
    same = np.flatnonzero(words[:-lag] == words[lag:])
    if len(same):
        breaks = np.flatnonzero(np.diff(same) != 1)
        firsts = same[np.concatenate([[0], breaks + 1])]
        lasts = same[np.concatenate([breaks, [len(same) - 1]])]
        long = lasts + 1 + lag - firsts >= least_length(lag)
        yield from zip(firsts[long].tolist(), (lasts[long] + 1 + lag).tolist())


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The chosen value of every window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimizers among blocks of ``size`` words, with the distance to their next equal."""
    width = size // 2
    least = _sliding(np.minimum, hashes, width)
    # a block is a minimizer if it is the least of some window, so the greatest of its windows' minima
    edge = np.zeros(width - 1, hashes.dtype)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    order = np.argsort(hashes[chosen], kind="stable")
    places, values = chosen[order], hashes[chosen[order]]
    distance = np.diff(places)
    found = (values[1:] == values[:-1]) & (distance > size // 2) & (distance <= size)
    starts, distance = places[:-1][found], distance[found]
    order = np.argsort(starts)
    return starts[order], distance[order]


def _same_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going up or down, equal the word ``lag`` later."""
    total, chunk = 0, 64
    while True:
        if step > 0:
            low, high = at + total, min(at + total + chunk, len(words) - lag)
        else:
            low, high = max(at - total - chunk + 1, 0), at - total + 1
        if high <= low:
            return total
        differ = np.flatnonzero(words[low:high] != words[low + lag : high + lag])
        if len(differ):
            return total + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        total += high - low
        chunk *= 2


def find_runs(words: np.ndarray, lengths: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Start, end and period of all runs, by start and period.

    ``words`` are numbers, equal for equal words. Several texts may be joined,
    longest first, each followed by one number that occurs nowhere else, so that no
    run crosses it; ``lengths`` are then their lengths without that number.
    """
    lengths = np.array([len(words)]) if lengths is None else lengths
    ends = np.cumsum(lengths + 1)
    runs: dict[tuple[int, int], int] = {}

    def long_texts(period: int) -> np.ndarray:
        """The texts that have room for a run of this period."""
        return words[: int(ends[lengths >= least_length(period)].max(initial=0))]

    def add(start: int, end: int, period: int) -> None:
        # a stretch of period q also has period 2q: the smallest counts
        runs[start, end] = min(period, runs.get((start, end), period))

    for lag in range(1, SHORT_PERIODS + 1):
        for start, end in _short(long_texts(lag), lag):
            add(start, end, lag)

    size, hashes = 1, mix(words.astype(np.uint64) + np.uint64(1))
    while len(left := long_texts(max(size, SHORT_PERIODS) + 1)):
        hashes = hashes[: len(left) - size + 1]
        hashes = mix(hashes[:-size] * np.uint64(3) + hashes[size:])
        size *= 2
        if size <= SHORT_PERIODS:
            continue
        known: dict[int, int] = {}
        for at, lag in zip(*(x.tolist() for x in _seeds(hashes, size))):
            if at + lag + size <= known.get(lag, 0):
                continue  # within the last run found of this period
            start = at - _same_words(left, at - 1, lag, -1)
            end = at + lag + _same_words(left, at, lag, 1)
            known[lag] = max(end, known.get(lag, 0))
            if end - start >= least_length(lag):
                add(start, end, lag)
    return sorted(((s, e, q) for (s, e), q in runs.items()), key=lambda r: (r[0], r[2]))


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers, with a number of its own after each text."""
    known: dict[bytes, int] = {}
    fresh = count()
    joined = []
    for k, words in enumerate(texts):
        joined.append(np.fromiter(map(known.setdefault, words, fresh), np.int64, len(words)))
        joined.append(np.array([-2 - k]))
    return np.concatenate(joined)


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside of runs and those of each run's first period, joined by spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def text_runs(texts: list[bytes | None]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs, as start, length and period, and its collapsed form."""
    for _, block in blocks(texts):
        split = [text.split() for text in block]
        # longest first, so that long blocks of words only look at the texts that hold some
        order = sorted(range(len(split)), key=lambda i: -len(split[i]))
        lengths = np.array([len(split[i]) for i in order])
        starts = np.cumsum(lengths + 1) - lengths - 1
        found: list[list[tuple[int, int, int]]] = [[] for _ in split]
        if lengths[0] >= MIN_WORDS:
            words = _numbered([split[i] for i in order])
            runs = find_runs(words, lengths)
            owners = np.searchsorted(starts, [r[0] for r in runs], "right") - 1
            for (start, end, period), owner in zip(runs, owners.tolist()):
                found[order[owner]].append((start - int(starts[owner]), end - start, period))
        for words, runs in zip(split, found):
            yield runs, _collapse(words, runs)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` holds start, length and period, in words, of every run of the whole
    text, by start and period. ``collapsed`` are the words joined by one space,
    without those that lie in a run after its first period. Words are separated by
    ASCII white space. A null text has no words, no runs and an empty ``collapsed``.
    Rows that repeat are answered each; a null ``doc_id`` stays. Memory grows with
    the longest text, by about 100 bytes for each of its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, collapsed = zip(*text_runs(batch.column(1).to_pylist()))
            rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, _RUN_TYPE), pa.array(collapsed, pa.binary())],
                names=["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, runs {RUNS}, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """How much every document repeats: its runs, its strongest run, and digests.

    Of all runs the one with most periods is shown, the first of equal ones, with
    its periods in thousandths; all four are null without a run. ``runs_sha256``
    and ``collapsed_sha256`` stand for the list of runs and the collapsed text, to
    compare two versions of a corpus. Odd rows are answered as in ``periodic_runs``.
    """
    # equal shares of whole numbers divide to equal doubles, and no others do below 2**26 words
    strongest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("periods"),
                (-r["start"]).alias("before"),
                (-r["period"]).alias("shorter"),
                r["length"].alias("length"),
            ),
        )
    )
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", strongest)
    start, length, period = -F.col("top.before"), F.col("top.length"), -F.col("top.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * top.length DIV -top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
