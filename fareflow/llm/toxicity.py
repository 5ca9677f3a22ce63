"""Toxicity scores by a small recurrent network over overlapping windows of words.

Each word enters as a learned vector for the word and for its first and last
letters. A gated recurrent network reads a window in both directions, attention
pools its states, and the window with the highest score speaks for the text.
The network is written and trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.samples import labelled_texts
from fareflow.llm.textblocks import Block, blocks

WINDOW = 16
#: Words between the starts of two windows. Any eleven words in a row lie whole in one.
STEP = 6
#: The same while training, where each text only gives one or two windows to learn from.
TRAINING_STEP = 12
THRESHOLD = 0.3
#: Labelled documents that the network is fitted on, at most.
SAMPLE = 6000

HIDDEN = 8
WIDTH = 12
WORDS = 1 << 15
AFFIXES = 1 << 11
#: Words in fewer sampled documents are known by their letters only.
MIN_DOCUMENTS = 5
_CHUNK = 2048

_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Network:
    """Weights; the first axis of ``inputs``, ``states`` and ``bias`` is the direction."""

    words: np.ndarray  # [word bucket, WIDTH]; the last row stands for no word
    affixes: np.ndarray  # [affix bucket, WIDTH]
    known: np.ndarray  # word bucket -> row of ``words``, 0 if rare
    inputs: np.ndarray  # [2, WIDTH, 3 * HIDDEN] for update, reset and candidate
    states: np.ndarray  # [2, HIDDEN, 3 * HIDDEN]
    bias: np.ndarray  # [2, 1, 3 * HIDDEN]
    focus: np.ndarray  # [2 * HIDDEN] attention
    out: np.ndarray  # [2 * HIDDEN]
    scale: np.ndarray  # slope and intercept from the highest window to the text


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, its first and its last three bytes; words in each text."""
    block = Block([t.lower() for t in texts])
    starts, ends = block.spans(_INSIDE[block.data])
    keys = np.stack(
        [
            block.hashes(starts, ends) % np.uint64(WORDS),
            block.hashes(starts, np.minimum(starts + 3, ends)) % np.uint64(AFFIXES),
            (block.hashes(np.maximum(ends - 3, starts), ends) >> np.uint64(32)) % np.uint64(AFFIXES),
        ]
    ).astype(np.int32)
    return keys, np.searchsorted(starts, block.text_ends) - np.searchsorted(starts, block.text_starts)


def windows(counts: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows, -1 where a short text has no word; texts of the windows.

    The last window of a text ends with it, so every word is in a full window
    unless the text itself is shorter.
    """
    per_text = np.maximum(1, -(-(counts - WINDOW + step) // step))
    text = np.repeat(np.arange(len(counts)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    size = counts[text]
    at = np.maximum(np.minimum(within * step, size - WINDOW), 0)[:, None] + np.arange(WINDOW)
    first = (np.cumsum(counts) - counts)[text]
    return np.where(at < size[:, None], at + first[:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(net: Network, gates: np.ndarray, there: np.ndarray, trace: list | None = None):
    """Window scores from input gates [direction, word, window, 3 * HIDDEN]."""
    length, n = gates.shape[1:3]
    h = np.zeros((2, n, HIDDEN), np.float32)
    states = np.empty((2, length, n, HIDDEN), np.float32)
    for t in range(length):
        back = length - 1 - t
        x = np.stack([gates[0, t], gates[1, back]])
        u = h @ net.states
        zr = _sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
        z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
        c = np.tanh(x[..., 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
        if trace is not None:
            trace.append((h, z, r, c, u[..., 2 * HIDDEN :]))
        h = c + z * (h - c)
        states[0, t], states[1, back] = h
    look = states[0] @ net.focus[:HIDDEN] + states[1] @ net.focus[HIDDEN:]
    look = np.where(there.T, look, -1e9)
    look = np.exp(look - look.max(0))
    look /= look.sum(0)
    worth = states[0] @ net.out[:HIDDEN] + states[1] @ net.out[HIDDEN:]
    return (look * worth).sum(0), states, look, worth


def _gates(net: Network, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Input gates for windows of words; a missing word leaves the state as it is."""
    x = net.words[np.where(at < 0, 0, net.known[keys[0, at]])]
    x = x + net.affixes[keys[1, at]] + net.affixes[keys[2, at]]
    gates = np.einsum("bti,dij->dtbj", x, net.inputs) + net.bias[:, None]
    gates[..., :HIDDEN] += np.where(at.T < 0, 30, 0)[None, :, :, None]
    return gates.astype(np.float32)


class Scorer:
    """A trained network with its input layer folded into lookup tables."""

    def __init__(self, net: Network):
        self.net = net
        words = (np.einsum("vi,dij->dvj", net.words, net.inputs) + net.bias)[:, net.known]
        affixes = np.einsum("vi,dij->dvj", net.affixes, net.inputs)
        missing = np.zeros((2, 1, 3 * HIDDEN))
        missing[..., :HIDDEN] = 30
        self.words = np.concatenate([words, missing], axis=1).astype(np.float32)
        self.affixes = np.concatenate([affixes, np.zeros((2, 1, 3 * HIDDEN))], axis=1).astype(np.float32)

    def windows(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The score of each window of words, given in the order of the text."""
        scores = np.empty(len(at), np.float32)
        for a in range(0, len(at), _CHUNK):
            part = at[a : a + _CHUNK].T
            # neighbouring windows share words, so each word's gates are added up once
            last = int(part.max()) + 1
            first = int(np.where(part < 0, last, part).min())
            word, head, tail = keys[:, first:last]
            gates = self.words[:, np.append(word, WORDS)]
            gates[:, :-1] += self.affixes[:, head]
            gates[:, :-1] += self.affixes[:, tail]
            scores[a : a + _CHUNK] = _forward(self.net, gates[:, np.where(part < 0, -1, part - first)], part.T >= 0)[0]
        return scores

    def highest(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text's highest window."""
        keys, counts = words_of(texts)
        at, text = windows(counts)
        return np.maximum.reduceat(self.windows(keys, at), np.searchsorted(text, np.arange(len(texts))))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        found = [self.highest(block) for _, block in blocks(texts)]
        slope, intercept = self.net.scale
        return _sigmoid(slope * np.concatenate(found).astype(float) + intercept) if found else np.zeros(0)


def _weights(texts: list[bytes], truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word bucket: documents that have it, and how much it speaks for toxicity."""
    seen = np.zeros((2, WORDS))
    for first, block in blocks(texts):
        keys, counts = words_of(block)
        pairs = np.unique(np.repeat(np.arange(len(block)), counts) * WORDS + keys[0])
        np.add.at(seen, (truth[first + pairs // WORDS], pairs % WORDS), 1)
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    prior = 10 * np.array([1 - share, share])[:, None]
    odds = (seen + prior) / prior / (1 + np.bincount(truth, minlength=2) / prior[:, 0])[:, None]
    return seen.sum(0), np.log(odds[1] / odds[0])


def fit(texts: list[str], toxic: list[int], epochs: int = 6, seed: int = 7) -> Network:
    """Train on labelled texts.

    A toxic text's label holds for its most telling window, at first by word
    weights and then by the network's own scores; the other texts give their
    highest window and a random one. Last, the step from the highest window to
    the text's probability is fitted on the same texts.
    """
    rng = np.random.default_rng(seed)
    truth = np.array(toxic, np.int64)
    data = [t.encode() for t in texts]

    def spread(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[-2]), shape)

    documents, weight = _weights(data, truth) if data else (np.zeros(WORDS), np.zeros(WORDS))
    common = np.flatnonzero(documents >= MIN_DOCUMENTS)
    known = np.zeros(WORDS, np.int64)
    known[common] = np.arange(1, len(common) + 1)
    words = rng.normal(0, 0.1, (len(common) + 1, WIDTH))
    words[0] = 0
    words[1:, 0] = weight[common]
    net = Network(
        words, rng.normal(0, 0.05, (AFFIXES, WIDTH)), known, spread(2, WIDTH, 3 * HIDDEN), spread(2, HIDDEN, 3 * HIDDEN),
        np.zeros((2, 1, 3 * HIDDEN)), rng.normal(0, 0.3, 2 * HIDDEN), rng.normal(0, 0.3, 2 * HIDDEN), np.array([1.0, -2.0]),
    )
    if len(set(toxic)) < 2:
        net.scale = np.array([0.0, 6.0 * truth.mean() - 3 if len(truth) else -3.0])
        return net
    read = [words_of(block) for _, block in blocks(data)]
    keys, counts = (np.concatenate(part, axis=-1) for part in zip(*read))
    at, text = windows(counts, TRAINING_STEP)
    first = np.searchsorted(text, np.arange(len(data)))
    offset = np.log(truth.mean() / (1 - truth.mean()))
    scores = np.where(at < 0, 0, np.maximum(weight, 0)[keys[0, at]]).sum(1)
    moments: dict[str, np.ndarray] = {}
    for epoch in range(epochs):
        if epoch:
            scores = Scorer(net).windows(keys, at)
        # the highest window of each text, and a random one of each text that isn't toxic
        order = np.lexsort((-scores, text))
        chosen = np.concatenate([order[first], rng.integers(first, np.append(first[1:], len(text)))[truth == 0]])
        for batch in np.array_split(rng.permutation(chosen), len(chosen) // 256 + 1):
            _learn(net, keys, at[batch], truth[text[batch]], offset, moments, 0.02 / (1 + epoch))
    scorer = Scorer(net)
    best = np.concatenate([scorer.highest(block) for _, block in blocks(data)])
    net.scale = _calibrate(best.astype(float), truth)
    return net


def _learn(net, keys, at, truth, offset, moments, rate) -> None:
    """One step of gradient descent with a scale for each weight (Adagrad)."""
    trace: list = []
    there = at >= 0
    scores, states, look, worth = _forward(net, _gates(net, keys, at), there, trace)
    error = (_sigmoid(scores + offset) - truth) / len(truth)
    focused = look * (worth - scores) * error
    valued = look * error
    slope = {
        "focus": np.concatenate([np.einsum("tb,tbh->h", focused, s) for s in states]),
        "out": np.concatenate([np.einsum("tb,tbh->h", valued, s) for s in states]),
        "states": np.zeros_like(net.states),
    }
    length = at.shape[1]
    into = np.stack(
        [
            focused[..., None] * net.focus[k * HIDDEN : (k + 1) * HIDDEN]
            + valued[..., None] * net.out[k * HIDDEN : (k + 1) * HIDDEN]
            for k in (0, 1)
        ]
    )
    gates = np.zeros((2, length, len(at), 3 * HIDDEN))
    down = np.zeros((2, len(at), HIDDEN))
    for t in range(length - 1, -1, -1):
        back = length - 1 - t
        h, z, r, c, u = trace[t]
        down = down + np.stack([into[0, t], into[1, back]])
        dc = down * (1 - z) * (1 - c * c)
        dz = down * (h - c) * z * (1 - z)
        dr = dc * u * r * (1 - r)
        x = np.concatenate([dz, dr, dc], axis=2)
        gates[0, t], gates[1, back] = x
        x = np.concatenate([dz, dr, dc * r], axis=2)
        slope["states"] += np.einsum("dbh,dbj->dhj", h, x)
        down = down * z + np.einsum("dbj,dhj->dbh", x, net.states)
    rows = np.where(there, net.known[keys[0, at]], 0)
    x = net.words[rows] + net.affixes[keys[1, at]] + net.affixes[keys[2, at]]
    slope["inputs"] = np.einsum("bti,dtbj->dij", x, gates)
    slope["bias"] = gates.sum((1, 2))[:, None]
    dx = np.einsum("dtbj,dij->bti", gates, net.inputs) * there[..., None]
    for name, indices in (("words", (rows,)), ("affixes", (keys[1, at], keys[2, at]))):
        slope[name] = np.zeros_like(getattr(net, name))
        for index in indices:
            np.add.at(slope[name], index, dx)
    slope["words"][0] = 0
    for name, value in slope.items():
        total = moments.setdefault(name, np.full_like(value, 1e-8))
        total += value**2
        weights = getattr(net, name)
        weights -= 3 * rate * value / np.sqrt(total)


def _calibrate(best: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Slope and intercept of the logistic curve from highest window to label."""
    x = np.stack([best, np.ones_like(best)], 1)
    w = np.array([1.0, -1.0])
    for _ in range(30):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (truth - p) - 0.1 * (w - [1, 0]))
    return np.array([max(w[0], 0.0), w[1]])


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on a bounded sample of ``labels.toxic``, in the labels' own shares."""
    return fit(*labelled_texts(docs, labels, "toxic", sample, balanced=False))


def score(docs: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for each row.

    All windows of the whole text are read. A null or empty text is scored as
    one window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = scorer.score(batch.column(1).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, score double, predicted int"
    )
