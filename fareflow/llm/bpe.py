"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Each prefix of a word has one encoding, so one last token. An automaton finds
all tokens that end at a position by its suffix links; the one whose predecessor,
the last token of the prefix before it, may stand beside it is stored. Following
the stored tokens backwards gives the ids that merging pairs by rank would give,
without merging anything.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

CACHED_WORDS = 250_000

#: Unicode's white space, and runs of text that no token crosses.
_WHITE = r"\t-\r \x85\xa0  -     　"
_RUNS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: The words of a run of Latin letters, where all versions of Unicode agree.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_LATIN_END = "\u0250"


#: Longer runs without a space hardly return, and would fill the memory.
CACHED_CHARS = 64


class WordCache(dict):
    """Results by word, computed on first use; keeps the shorter words of late."""

    def __init__(self, compute: Callable[[str], bytes], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
            if len(word) > CACHED_CHARS:
                return found
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class PrefixEncoder:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.ranks: dict[tuple[int, int], int] = {}
        #: For each token: its rank and the two tokens it is merged from.
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.ranks[pair] = rank
            self.parts.setdefault(vocab[left + right], (rank, *pair))
        letters = byte_letters()
        back = {c: b for b, c in letters.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.automaton = ahocorasick.Automaton()
        content: dict[int, bytes] = {}
        for token, i in vocab.items():
            if token not in self.special:
                content[i] = bytes(back[c] for c in token)
                if len(token) == 1 or i in self.parts:
                    self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        content |= {i: t.encode() for t, i in self.special.items()}
        self.content = np.frombuffer(b"".join(content[i] for i in sorted(content)), np.uint8)
        self.sizes = np.array([len(content.get(i, b"")) for i in range(max(content) + 1)])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.letters = "".join(letters[b] for b in range(256))
        self.splits = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = ByteLevel(add_prefix_space=False)
        self.allowed: dict[int, bool] = {}
        self.known = WordCache(lambda word: array("I", self.word_ids(word)).tobytes())
        self.cache = WordCache(self._run)

    def compatible(self, left: int, right: int) -> bool:
        """Would merging by rank leave these two tokens side by side?

        Undoes the merges that made them, latest first. At each moment the two
        pieces at the boundary must not form a pair that merges before the next
        merge on either side; of equal ranks the one further left merges first.
        """
        until, tie_merges = float("inf"), False
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and (rank < until or rank == until and tie_merges):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if b and (not a or b[0] >= a[0]):
                until, right, tie_merges = b[0], b[1], True
            elif a:
                until, left, tie_merges = a[0], a[2], False
            else:
                return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's letters."""
        size = len(word)
        tokens, sizes = [-1] * size, [0] * size
        allowed = self.allowed
        for end, (token, length) in self.automaton.iter(word):
            if tokens[end] < 0:
                if length <= end:
                    before = tokens[end - length]
                    if before < 0:
                        continue
                    pair = before << 32 | token
                    fits = allowed.get(pair)
                    if fits is None:
                        if len(allowed) > CACHED_WORDS:
                            allowed.clear()
                        fits = allowed[pair] = self.compatible(before, token)
                    if not fits:
                        continue
                tokens[end] = token
                sizes[end] = length
        ids, at = [], size - 1
        while at >= 0:
            if tokens[at] < 0:
                raise ValueError(f"the vocabulary has no tokens for {word!r}")
            ids.append(tokens[at])
            at -= sizes[at]
        return ids[::-1]

    def _run(self, run: str) -> bytes:
        if run.isascii() or max(run) < _LATIN_END:
            words = _WORDS.findall(run)
            if not run.isascii() or not run.isprintable():
                words = [w.encode().decode("latin-1").translate(self.letters) for w in words]
            elif run[0] == " ":
                words[0] = words[0].replace(" ", self.letters[32])
        else:
            words = [word for word, _ in self.words.pre_tokenize_str(run)]
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.special and self.splits.search(text):
            return b"".join(
                array("I", [self.special[part]]).tobytes()
                if part in self.special
                else b"".join(map(self.cache.__getitem__, _RUNS.findall(part)))
                for part in self.splits.split(text)
            )
        return b"".join(map(self.cache.__getitem__, _RUNS.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.sizes[tokens]
        shift = self.offsets[tokens] - (np.cumsum(sizes) - sizes)
        at = np.repeat(shift, sizes)
        at += np.arange(len(at))
        return self.content[at].tobytes().decode("utf-8", "replace")


_ENCODERS: dict[str, PrefixEncoder] = {}


def encoder(path: str) -> PrefixEncoder:
    """The encoder of a vocabulary file, built once in each process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PrefixEncoder(path)
    return _ENCODERS[path]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as 32-bit integers in a binary, for each row.

    A null text counts as empty and has no ids. ``vocabulary`` must be readable
    on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for rows in batch_slices(batch):
                ids = [bpe.encode(t.as_py() or "") for t in rows.column(1)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, ids binary")


def batch_slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in slices, for results as large as the texts themselves."""
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each text, decode it again and return digests of both.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256, same``; ``same`` says whether
    decoding gave the text back. Ids stay in the task, as they outweigh the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            sizes, coded, decoded, same = [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                ids = bpe.encode(text)
                back = bpe.decode(ids)
                sizes.append(len(ids) // 4)
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(back.encode()).hexdigest())
                same.append(back == text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(coded, pa.string()),
                    pa.array(decoded, pa.string()),
                    pa.array(same, pa.bool_()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "same"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, same boolean"
    )
