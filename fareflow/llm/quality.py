"""Quality rules: which documents hold enough running text to keep.

Counts of words, symbols and repeats reject plain junk. Every other document is
read as a sequence of lines, which a linear-chain conditional random field
labels as content or boilerplate; the share of word characters on content lines
decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.rows import keep_rows
from fareflow.llm.samples import labelled_texts
from fareflow.llm.textblocks import SPACE, Block, blocks, count_in, mix

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5

#: Labelled documents that the line model is fitted on, at most, half of each class.
SAMPLE = 3000
TRAIN_LINES = 48

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?=_~^+/\\@[]{}")] = True
_CONTINUED = np.zeros(256, bool)
_CONTINUED[0x80:0xC0] = True


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: content (1) against boilerplate (0)."""

    unary: np.ndarray  # one weight for each line feature
    moves: np.ndarray  # [label before, label] weights
    start: np.ndarray


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur again anywhere, and did it occur before?"""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0 if len(keys) else np.zeros(0, bool)
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    before[order[1:]] = same
    return again, before


def measure(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts for each text, then line features, line weights and lines per text.

    Windows and lines are compared by 64-bit hashes seeded with their text.
    """
    block = Block(texts)
    data, begin, end = block.data, block.text_starts, block.text_ends
    starts, ends = block.spans(~SPACE[data])
    first_word = np.searchsorted(starts, begin)
    n_words = np.searchsorted(starts, end) - first_word
    text_of_word = np.repeat(np.arange(len(texts)), n_words)

    def per_range(table, a, b):
        return count_in(np.flatnonzero(table[data]), a, b)

    continued = np.flatnonzero(_CONTINUED[data])
    lengths = ends - starts - count_in(continued, starts, ends)
    summed = np.concatenate([[0], np.cumsum(lengths)])
    hashes = block.hashes(starts, ends)

    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW_WORDS:
        n = len(starts) - WINDOW_WORDS + 1
        key = mix(text_of_word[:n].astype(np.uint64) + np.uint64(1))
        for k in range(WINDOW_WORDS):
            key = mix(key + hashes[k : n + k])
        whole = np.flatnonzero(text_of_word[:n] == text_of_word[WINDOW_WORDS - 1 :])
        found = whole[_repeats(key[whole])[0]]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + WINDOW_WORDS, -1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])

    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    lines = count_in(line_end, begin, end + 1)
    text_of_line = np.repeat(np.arange(len(texts)), lines)
    low = np.searchsorted(starts, line_start)
    words = np.searchsorted(starts, line_end) - low
    line_key = mix(block.hashes(line_start, line_end) + mix(text_of_line.astype(np.uint64) + np.uint64(1)))
    filled = np.flatnonzero(words)
    duplicate = np.zeros(len(line_end), bool)
    duplicate[filled] = _repeats(line_key[filled])[1]

    last_word = first_word + n_words
    counts = {
        "n_words": n_words,
        "word_chars": summed[last_word] - summed[first_word],
        "n_symbols": per_range(_SYMBOL, begin, end),
        "n_dup_lines": np.bincount(text_of_line, duplicate, len(texts)).astype(np.int64),
        "n_repeat_words": repeated[last_word] - repeated[first_word],
    }
    weight = summed[low + words] - summed[low]
    chars = np.maximum(weight, 1)
    per_word = np.maximum(words, 1)
    twin = np.zeros(len(starts) + 1, np.int64)
    twin[1:-1] = np.cumsum(hashes[1:] == hashes[:-1]) if len(starts) else 0
    twin[-1] = twin[-2] if len(twin) > 1 else 0
    upper = per_range(_UPPER, line_start, line_end)
    letters = upper + per_range(_LOWER, line_start, line_end)
    features = np.stack(
        [
            np.ones(len(words)),
            np.minimum(per_range(_SYMBOL, line_start, line_end) / per_word, 2),
            np.minimum(per_range(_MARK, line_start, line_end) / per_word, 2),
            upper / np.maximum(letters, 1),
            per_range(_DIGIT, line_start, line_end) / chars,
            np.minimum(np.log1p(words) / 4, 2),
            np.minimum(chars / per_word / 10, 3),
            np.where(words > 1, (twin[np.maximum(low + words - 1, 0)] - twin[low]) / per_word, 0),
            duplicate.astype(float),
            (repeated[low + words] - repeated[low]) / per_word,
        ],
        axis=1,
    )
    return counts, features, weight, lines


def decode(model: LineModel, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The likeliest labels of all lines (Viterbi), all texts in step.

    Equal scores go to content.
    """
    score = features @ model.unary
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    length = lines[order]
    labels = np.zeros(len(score), np.int8)
    if not len(score):
        return labels
    came_from = np.zeros((len(score), 2), np.int8)
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), side="right")
    best = np.stack([np.full(len(first), model.start[0]), model.start[1] + score[first]], 1)
    for t in range(1, length[0]):
        n = active[t]
        at = first[:n] + t
        options = best[:n, :, None] + model.moves
        content = options[:, 1] >= options[:, 0]
        came_from[at] = content
        best[:n] = np.where(content, options[:, 1], options[:, 0])
        best[:n, 1] += score[at]
    label = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for t in range(length[0] - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def fit(texts: list[str], good: list[int], steps: int = 150) -> LineModel:
    """Fit the field by maximum likelihood; the lines of a text share its label.

    Without texts of both classes every line counts as content.
    """
    size = 10
    if len(set(good)) < 2:
        return LineModel(np.eye(size)[0] * 10, np.zeros((2, 2)), np.zeros(2))
    parts, truth = [], []
    for begin, block in blocks([t.encode() for t in texts]):
        _, features, _, lines = measure(block)
        at = 0
        for i, n in enumerate(lines):
            for a in range(at, at + n, TRAIN_LINES):
                parts.append(features[a : min(a + TRAIN_LINES, at + n)])
                truth.append(good[begin + i])
            at += n
    n, width = len(parts), max(map(len, parts))
    x = np.zeros((n, width, size))
    mask = np.zeros((n, width))
    for i, part in enumerate(parts):
        x[i, : len(part)] = part
        mask[i, : len(part)] = 1
    y = np.array(truth)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    # [unary weights, moves, start weights], by Adam on the exact gradient
    theta = np.zeros(size + 6)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        unary, moves, start = theta[:size], theta[size : size + 4].reshape(2, 2), theta[size + 4 :]
        emit = np.stack([np.zeros((n, width)), x @ unary], 2)
        ahead = np.zeros((n, width, 2))
        ahead[:, 0] = start + emit[:, 0]
        for t in range(1, width):
            moved = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1])
            ahead[:, t] = np.where(mask[:, t, None] > 0, moved + emit[:, t], ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        behind = np.zeros((n, 2))
        slope = np.zeros_like(theta)
        for t in range(width - 1, -1, -1):
            held = mask[:, t] > 0
            belief = np.exp(ahead[:, t] + behind - total[:, None])
            error = held * share * (y - belief[:, 1])
            slope[:size] += error @ x[:, t]
            if t == 0:
                slope[size + 4 :] += (share[:, None] * (np.eye(2)[y] - belief)).sum(0)
                break
            onward = emit[:, t] + behind
            pair = np.exp(ahead[:, t - 1, :, None] + moves + onward[:, None, :] - total[:, None, None])
            target = np.eye(2)[y][:, :, None] * np.eye(2)[y][:, None, :]
            slope[size : size + 4] += ((held * share)[:, None, None] * (target - pair)).sum(0).ravel()
            back = np.logaddexp(moves[:, 0] + onward[:, :1], moves[:, 1] + onward[:, 1:])
            behind = np.where(held[:, None], back, behind)
        slope -= 0.002 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta = theta + 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:size], theta[size : size + 4].reshape(2, 2), theta[size + 4 :])


def judge(texts: list[bytes | None], model: LineModel) -> dict[str, np.ndarray]:
    """All counts, the content share and the verdict for each text."""
    found: list[dict[str, np.ndarray]] = []
    for _, block in blocks(texts):
        counts, features, weight, lines = measure(block)
        text_of_line = np.repeat(np.arange(len(block)), lines)
        content = np.bincount(text_of_line, weight * decode(model, features, lines), len(block))
        share = content / np.maximum(counts["word_chars"], 1)
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        found.append(
            counts
            | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= MIN_CONTENT_SHARE)}
        )
    return {k: np.concatenate([f[k] for f in found]) for k in found[0]} if found else {}


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def assess(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and the verdict with all its counts, one row for each row of ``docs``.

    A null or empty text has no words and isn't kept. Only ``doc_id`` and
    ``text`` are read; other columns may have any name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = judge(batch.column(1).cast(pa.binary()).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(found[c.split()[0]]) for c in COLUMNS.split(", "))],
                    names=["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, {COLUMNS}")


def keep(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` that the rules and the line model keep."""
    return keep_rows(docs, lambda: lambda texts: judge(texts.cast(pa.binary()).to_pylist(), model)["kept"])


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fit the line model on a bounded sample of documents labelled good (1) or bad (0)."""
    return fit(*labelled_texts(docs, labels, "quality", sample))
