"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut; all pieces are then packed by online
best fit with a fixed number of open sequences. A bitset holds one bit for each
amount of free space that an open sequence has, so the tightest fit is its
lowest bit from the piece's length on. When too many are open, the fullest closes.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm.bpe import WordCache, byte_letters
from fareflow.workspace import materialize

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Open sequences of a task. Those that close are nearly full, so more save next to none.
OPEN_SEQUENCES = 256
#: Tokens packed by one task. A task leaves at most a few sequences half empty.
TASK_TOKENS = 100_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Ids by a byte-level tokenizer that drops white space and case.

    Words are coded on their own and kept. Plain words, by far the most, skip
    the tokenizer's normalizing and splitting, which leave them as they are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = "".join(byte_letters()[b] for b in range(256))
        self.stops = {c: self._any(c) for c in ".,"}
        self.plain = WordCache(self._plain)
        self.words = WordCache(self._word)

    def _any(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        stop = self.stops.get(word[-1], b"")
        stem = word[:-1] if stop else word
        if stem.isalpha() and max(stem) < "\u0100":
            return self.plain[stem.lower()] + stop
        return self._any(word)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and then one end-of-text id, so that a null or empty
    text is one piece of one token. Only longer documents than ``size`` are cut.
    """
    end = array("I", [END_OF_TEXT]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _TOKENIZERS:
            _TOKENIZERS[vocabulary] = WordTokenizer(vocabulary)
        tokenizer = _TOKENIZERS[vocabulary]
        for batch in batches:
            rows: list[tuple] = []
            names = batch.column(0).to_pylist()
            for name, text in zip(names, batch.column(1)):
                ids = memoryview(tokenizer.encode(text.as_py() or "") + end)
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((name, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


class BestFit:
    """Online best fit into at most ``limit`` open sequences."""

    def __init__(self, size: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES):
        self.size, self.limit = size, limit
        self.bits = 0  # bit f is set while an open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.opened = self.closed = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence, counted from 0, and the offset in it that a piece gets."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.opened - self.closed >= self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
                self.closed += 1
            free, sequence = self.size, self.opened
            self.opened += 1
        left = free - length
        if left:
            if not self.by_free[left]:
                self.bits |= 1 << left
            self.by_free[left].append(sequence)
        else:
            self.closed += 1
        return sequence, self.size - free


def pack(
    found: DataFrame, size: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES, task_tokens: int = TASK_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; read ``found`` twice, so store it first.

    Each task packs its own share of the pieces, dealt by a hash, one after another.
    Rows that repeat are pieces of their own. An empty table gives no rows.
    """
    total = found.agg(F.sum("length")).first()[0] or 0
    parts = max(1, ceil(total / task_tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, part = BestFit(size, limit), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if part is None:
                part = batch.column("part")[0].as_py()
            placed = [fit.place(n) for n in batch.column("length").to_pylist()]
            sequence, offset = np.array(placed, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array((part << 40) + sequence), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    # the key is the partition's own number, so that ids stay unique without a second pass
    dealt = found.repartition(parts, F.xxhash64("doc_id", "piece", "start")).withColumn("part", F.spark_partition_id())
    return dealt.sortWithinPartitions("doc_id", "piece", "start").mapInArrow(
        run, f"{PIECES}, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack all documents; one row for each piece."""
    return pack(materialize(pieces(docs, vocabulary, size), "pieces"), size)
