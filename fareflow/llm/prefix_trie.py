"""How conversations share their beginnings: the trie of their turns, with totals.

A conversation becomes a path: one key of fixed width for each turn. Sorted by path,
conversations are dealt to shards of consecutive ones, so a common beginning may span
several shards, however many share it. Each shard packs its turns into a double array:
the child of node s by turn t is at BASE[s] + t, if CHECK says s there. Walking it
gives the totals of all nodes. Only nodes on a shard's first and last path can occur
in other shards: those are merged over all shards and added up last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.broadcast import broadcast_if_small
from fareflow.workspace import materialize

#: Characters of a turn's key: a digest, and the length of its text.
DIGEST_CHARS, KEY_CHARS = 32, 40
#: Turns after which a shard is closed.
SHARD_TURNS = 1_000_000
#: Consecutive ids of conversations whose equal paths are listed in one row.
ID_BLOCK = 4096

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_PART = f"{_NODE}, node string, parent string, chars long"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """A key that is equal for turns of equal role and text; a null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.length(text)), KEY_CHARS - DIGEST_CHARS, "0"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the keys of its turns in order, from one row for each turn.

    Turns are ordered by ``turn``, null first, and equal ones by their key. Rows that
    repeat are turns of their own. Rows without ``conv_id`` belong to no conversation.
    """
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("t")
    )
    return keyed.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list("t"))["key"], "").alias("path"))


class DoubleArray:
    """A trie whose nodes are places in two arrays; node 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1)
        self.check[0] = 0
        self.free_from = self.wide_from = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def _free(self, start: int, n: int) -> np.ndarray:
        """The first ``n`` free places from ``start`` on."""
        window = 4 * n + 64
        while True:
            if start + window > len(self.check):
                self._reserve(start + window)
            free = np.flatnonzero(self.check[start : start + window] < 0)
            if len(free) >= n:
                return free[:n] + start
            window *= 4

    def _room(self, turns: np.ndarray) -> int:
        """A base at which the places of all ``turns`` are free."""
        offsets, start, n = turns - turns[0], self.wide_from, 16
        while True:
            first = self._free(start, n)
            self._reserve(int(first[-1] + offsets[-1]) + 1)
            fits = np.ones(len(first), bool)
            for chunk in np.array_split(offsets, len(offsets) // 64 + 1):
                fits[fits] = (self.check[first[fits][:, None] + chunk] < 0).all(1)
            if fits.any():
                return int(first[fits][0] - turns[0])
            # too crowded for several children: the gaps are left to nodes with a single one
            start = self.wide_from = int(first[-1]) + 1
            n = min(2 * n, 1024)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children, grouped by parent; no parent may have any yet."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            children = np.sort(turns[start : start + size])
            base = self._room(children)
            self.base[parents[start]] = base
            self.check[base + children] = parents[start]
        only = starts[sizes == 1]
        if len(only):
            places = self._free(self.free_from, len(only))
            self.free_from = int(places[-1]) + 1
            self.base[parents[only]] = places - turns[only]
            self.check[places] = parents[only]

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by each turn; -1 if it has none."""
        at = self.base[nodes] + turns
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == nodes), at, -1)


def _numbers(keys: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense numbers for turns, and the text length of each number.

    Turns are numbered level by level, so that siblings mostly get neighbouring
    numbers, which pack well.
    """
    order = np.argsort(depth, kind="stable")
    known: dict[bytes, int] = {}
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = [known.setdefault(key, len(known)) for key in keys[order].tolist()]
    return numbers, np.array([int(key[DIGEST_CHARS:], 16) for key in known], np.int64)


def _shared(path: bytes) -> list[str]:
    """Names for the nodes of a path that are the same in every shard; the root's is empty."""
    names = [""]
    for at in range(0, len(path), KEY_CHARS):
        names.append(hashlib.blake2b(names[-1].encode() + path[at : at + KEY_CHARS], digest_size=16).hexdigest())
    return names


def shard_nodes(paths: list[bytes], members: list[int], first: list[int], ends: list[str]) -> pd.DataFrame:
    """All nodes of a shard's distinct, sorted paths.

    For each path: its conversations, the smallest id and the digest of their ids.
    Nodes with a name in ``node`` may continue in other shards. Their totals leave out
    themselves and other such nodes.
    """
    lengths = np.array([len(p) // KEY_CHARS for p in paths])
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    turns, chars_of = _numbers(np.frombuffer(b"".join(paths), f"S{KEY_CHARS}"), depths)
    members, first = np.array(members, np.int64), np.array(first, np.int64)

    trie = DoubleArray()
    at = np.zeros(len(paths), np.int64)
    levels, walks = [np.zeros(1, np.int64)], [(np.arange(len(paths)), at.copy())]
    chars = [np.zeros(1, np.int64)]
    for depth in range(int(lengths.max(initial=0))):
        on = np.flatnonzero(lengths > depth)
        parents, by = at[on], turns[starts[on] + depth]
        new = np.flatnonzero((np.diff(parents, prepend=-1) != 0) | (np.diff(by, prepend=-1) != 0))
        trie.add(parents[new], by[new])
        at[on] = trie.child(parents, by)
        levels.append(at[on[new]])
        chars.append(chars_of[by[new]])
        walks.append((on, at[on]))

    size = len(trie.check)
    n_convs, n_children, n_leaves, saved = (np.zeros(size, np.int64) for _ in range(4))
    least = np.full(size, np.iinfo(np.int64).max)
    for on, nodes in walks:
        np.add.at(n_convs, nodes, members[on])
        np.minimum.at(least, nodes, first[on])
    names: dict[int, str] = {}
    for i in {0, len(paths) - 1}:
        walked = [0]
        for turn in turns[starts[i] : starts[i] + lengths[i]]:
            walked.append(int(trie.child(np.array(walked[-1:]), np.array([turn]))[0]))
        names |= zip(walked, _shared(paths[i]))
    shared = np.zeros(size, bool)
    shared[list(names)] = True

    for nodes, length in zip(levels[:0:-1], chars[:0:-1]):
        whole = ~shared[nodes]
        nodes, length = nodes[whole], length[whole]
        n_leaves[nodes] += n_children[nodes] == 0
        saved[nodes] += (n_convs[nodes] - 1) * length
        parents = trie.check[nodes]
        np.add.at(n_children, parents, 1)
        np.add.at(n_leaves, parents, n_leaves[nodes])
        np.add.at(saved, parents, saved[nodes])

    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    last = dict(zip(at.tolist(), ends))
    return pd.DataFrame(
        {
            "conv_id": least[nodes],
            "depth": np.repeat(np.arange(len(levels)), [len(x) for x in levels]),
            "parent_conv_id": pd.array(np.where(shared[parents], 0, least[parents]), "Int64"),
            "n_convs": n_convs[nodes],
            "n_children": n_children[nodes],
            "n_leaves": n_leaves[nodes],
            "saved_tokens": saved[nodes],
            "ends_sha256": [last.get(n) for n in nodes.tolist()],
            "node": [names.get(n) for n in nodes.tolist()],
            "parent": [names.get(p) if n else None for n, p in zip(nodes.tolist(), parents.tolist())],
            "chars": np.concatenate(chars),
        }
    )


def _tries(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pd.DataFrame]:
    """Cut a task's sorted paths into shards and yield the nodes of each."""
    paths: list[bytes] = []
    members: list[int] = []
    first: list[int] = []
    digests: list = []
    turns = 0
    for batch in batches:
        for path, n, conv_id, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if paths and path == paths[-1]:
                members[-1] += n
                first[-1] = min(first[-1], conv_id)
                digests[-1].update(b"," + ids)
                continue
            if turns >= shard_turns:
                yield shard_nodes(paths, members, first, [d.hexdigest() for d in digests])
                paths, members, first, digests, turns = [], [], [], [], 0
            paths.append(path)
            members.append(n)
            first.append(conv_id)
            digests.append(hashlib.sha256(ids))
            turns += len(path) // KEY_CHARS + 1
    if paths:
        yield shard_nodes(paths, members, first, [d.hexdigest() for d in digests])


def _add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the totals of the nodes that shards share, from the deepest up."""
    found = [frame for frame in frames if len(frame)]
    if not found:
        return
    nodes = pd.concat(found)
    rows = {row["node"]: row for row in nodes.sort_values("depth", ascending=False).to_dict("records")}
    for row in rows.values():
        row["n_leaves"] += row["n_children"] == 0
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        row["parent_conv_id"] = None
        if row["parent"] is not None:
            above = rows[row["parent"]]
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    yield pd.DataFrame(list(rows.values())).astype({"parent_conv_id": "Int64"})[nodes.columns]


def trie_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie of all conversations, from ``conv_id`` and ``path``.

    A node is a distinct beginning of ``depth`` turns, from the root at depth 0. It is
    named by ``conv_id``, its smallest member, and ``parent_conv_id``, that of the node
    above. ``n_convs`` are its members, ``n_children`` the nodes below, ``n_leaves``
    the childless nodes of its subtree, itself included. ``saved_tokens`` are the
    characters that needn't be processed again if each node of the subtree is cached:
    its members but one, times the length of its last text. ``ends_sha256`` is the
    digest of the ids, in order and joined by commas, of the conversations that end here.

    ``conv_id`` must be unique and not null. An empty path is a conversation without
    turns and ends at the root. Without any conversation there are no nodes. A
    conversation's own turns must fit in a task.
    """
    listed = (
        paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "block", "n", "first", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )
    ordered = (
        listed.repartitionByRange("path")
        .sortWithinPartitions("path", "block")
        .select(F.col("path").cast("binary"), "n", "first", F.col("ids").cast("binary"))
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in _tries(batches, shard_turns):
            yield pa.RecordBatch.from_pandas(nodes, preserve_index=False)

    parts = materialize(ordered.mapInArrow(build, _PART), "trie-parts")
    merged = (
        parts.where("node is not null")
        .groupBy("node")
        .agg(
            *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "ends_sha256", "parent", "chars")],
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
        .select(*parts.columns)
    )
    # one task: as many rows as the shards' first and last paths have turns
    upper = materialize(merged.coalesce(1).mapInPandas(_add_up, _PART), "trie-upper")
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    lower = (
        parts.where("node is null")
        .join(broadcast_if_small(above), "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    )
    names = [part.split()[0] for part in _NODE.split(", ")]
    return lower.select(*names).unionByName(upper.select(*names)).fillna(NO_ENDS, ["ends_sha256"])
