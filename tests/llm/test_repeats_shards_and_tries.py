"""Periodic runs, shards and the conversation trie against brute-force versions.

All texts and chat turns written out here are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from fareflow.llm import jobs, periodic, prefix_trie, sharding


def _runs(words):
    """Every run, by comparing the words at every lag."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive_text(rng):
    words = []
    while len(words) < rng.choice([0, 5, 60, 500]):
        if rng.random() < 0.5:
            words += [rng.randrange(4) for _ in range(rng.randint(1, 20))]
        else:
            unit = [rng.randrange(9) for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 32, 33]))]
            words += (unit * 9)[: int(len(unit) * rng.choice([3.9, 4, 4.1, 7.5]))]
    return " ".join(map(str, words))


def test_runs_of_all_periods_are_found(spark):
    rng = random.Random(3)
    texts = [_repetitive_text(rng) for _ in range(300)]
    texts += [None, "", " \t\n", "one", "a b\x0bc\fd\r\ne\x1cf g", "ha " * 5000, "x " + "long unit of words " * 4]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    # an id twice, one missing, and extra columns named like the results
    docs = spark.createDataFrame([*rows, rows[-1], (None, "no id", "x", 1)], "doc_id long, text string, runs string, n_runs int")
    found = periodic.periodic_runs(docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in docs.collect())
    for r in found:
        if r["doc_id"] is None:
            continue
        words = [w for w in (texts[r["doc_id"]] or "").encode().split()]
        runs = _runs(words) if len(words) < 2000 else [(0, 5000, 1)]
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic.periodic_runs(docs.where("false")).count() == 0


def test_run_report_shows_the_run_with_most_periods(spark):
    docs = spark.createDataFrame(
        [(1, "a b a b a b a b a x c c c c c c c"), (2, "nothing repeats here"), (3, None)], "doc_id long, text string"
    )
    rows = {r["doc_id"]: r for r in periodic.run_report(docs).collect()}
    assert tuple(rows[1])[:6] == (1, 2, 10, 7, 1, 7000)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,9,2\n10,7,1\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b x c").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[3]["collapsed_sha256"] == rows[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def _check_shards(dealt, shards, rows):
    slots = defaultdict(list)
    for r in dealt.select("shard", "slot").collect():
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_equal_whatever_the_keys(spark):
    keys = {
        "different": F.col("id"),
        "hot": F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")),
        "one": F.lit("same"),
        "none": F.lit(None).cast("string"),
    }
    for name, key in keys.items():
        rows = spark.range(5003).withColumn("key", key).withColumn("Shard", F.lit("old"))
        dealt = sharding.deal(rows, "key", 7)
        assert dealt.columns == ["id", "key", "shard", "slot"], name
        assert dealt.select("id").distinct().count() == 5003, name
        _check_shards(dealt, 7, 5003)
    _check_shards(sharding.deal(spark.range(3), "id", 7), 7, 3)
    assert sharding.deal(spark.range(0), "id", 7).count() == 0


def test_growing_moves_few_rows(spark):
    def shards(rows, n):
        return {r["id"]: r["shard"] for r in sharding.deal(rows, "id", n).collect()}

    rows = spark.range(20000)
    before = shards(rows, 20)
    grown, more = shards(rows, 21), shards(spark.range(20400), 20)
    moved = sum(before[i] != grown[i] for i in before) / len(before)
    assert 1 / 21 <= moved < 2.5 / 21
    assert sum(before[i] != more[i] for i in before) < 0.05 * len(before)


def test_overflow_goes_to_the_next_shard_with_room():
    counts = np.random.default_rng(2).multinomial(9001, np.random.default_rng(3).dirichlet(np.full(1 << sharding.CELL_BITS, 0.01)))
    taken = sharding.share_out(counts.tolist(), 9)
    cells, owners = sharding.ring(9)
    assert [sum(n for _, n in t) for t in taken] == counts.tolist()
    full = Counter()
    for shares in taken:
        full.update(dict(shares))
    assert max(full.values()) - min(full.values()) <= 1
    at_home = sum(n for c, t in enumerate(taken) for s, n in t if s == owners[np.searchsorted(cells, c) % len(cells)])
    home = Counter()
    for c, n in enumerate(counts.tolist()):
        home[int(owners[np.searchsorted(cells, c) % len(cells)])] += n
    assert at_home == sum(min(home[s], 9001 // 9 + (s < 9001 % 9)) for s in range(9))


def test_shards_are_written_whole(spark, scratch):
    dealt = sharding.deal(spark.range(1000), "id", 3)
    sharding.write_shards(dealt, f"{scratch}/shards", file_rows=100)
    _check_shards(spark.read.parquet(f"{scratch}/shards"), 3, 1000)


def test_documents_are_stored_whole_in_their_shards(spark, scratch, monkeypatch):
    folder = f"{scratch}/shards"
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: folder)
    texts = [None, "", "né\n two", *[f"text {i % 90}" for i in range(500)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = jobs.sharded_documents(spark, scratch)
    _check_shards(found, 40, len(texts))
    stored = {(r["doc_id"], r["shard"], r["slot"]): r["text"] for r in spark.read.parquet(folder).collect()}
    assert {i: text for (i, _, _), text in stored.items()} == dict(enumerate(texts))
    for r in found.collect():
        data = (stored[r["doc_id"], r["shard"], r["slot"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))


def _trie(conversations):
    """All nodes of the trie, from every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(ids) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        above = min(members[node[:-1]]) if node else -1
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), above, len(ids), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows)


def _found(nodes):
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


def test_trie_of_conversations(spark):
    rng = random.Random(4)
    texts = ["hi", "hi there", "", "Größe 😀", "go on", "stop", "x" * 500]
    conversations = {
        i: [(rng.choice(["user", "", "bot"]), rng.choice(texts[: 1 + i % 7])) for _ in range(rng.randint(1, 6))]
        for i in range(400)
    }
    # one beginning that most share, and one conversation that thousands hold
    conversations |= {i: [("user", "hello"), ("bot", str(i % 50)), ("user", str(i))] for i in range(400, 900)}
    conversations |= {i: [("user", "hello"), ("bot", "bye")] for i in range(900, 6000)}
    conversations[6000] = [("user", str(i % 3)) for i in range(3000)]
    rows = [(c, i or None, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "in no conversation")], "conv_id long, turn long, role string, text string")
    paths = prefix_trie.conversation_paths(turns)
    paths = paths.unionByName(spark.createDataFrame([(7000, "")], "conv_id long, path string"))
    wanted = _trie(conversations | {7000: []})
    assert _found(prefix_trie.trie_nodes(paths)) == wanted
    # many small shards, whose shared nodes are merged
    assert _found(prefix_trie.trie_nodes(paths, shard_turns=40)) == wanted
    assert prefix_trie.trie_nodes(paths.where("false")).count() == 0


def test_turns_differ_by_role_and_text(spark):
    turns = [("a", "bc"), ("ab", "c"), ("", "abc"), ("abc", ""), ("1:a", "b"), ("1", "a:b")]
    keys = spark.createDataFrame(turns, "role string, text string").select(prefix_trie.turn_key(F.col("role"), F.col("text")))
    assert len({r[0] for r in keys.collect()}) == len(turns)
    assert {len(r[0]) for r in keys.collect()} == {prefix_trie.KEY_CHARS}


def test_double_array_finds_every_child_and_no_other():
    rng = np.random.default_rng(5)
    trie, wanted = prefix_trie.DoubleArray(), {}
    level = np.zeros(1, np.int64)
    for _ in range(4):
        pairs = [(p, t) for p in level.tolist() for t in rng.choice(60, rng.integers(0, 12), replace=False).tolist()]
        parents, turns = np.array(pairs, np.int64).T
        trie.add(parents, turns)
        level = trie.child(parents, turns)
        assert (level > 0).all() and len(set(level.tolist())) == len(level)
        wanted |= dict(zip(pairs, level.tolist()))
    for parent in {p for p, _ in wanted}:
        found = trie.child(np.full(60, parent), np.arange(60))
        assert found.tolist() == [wanted.get((parent, t), -1) for t in range(60)]
