"""The conversation trie against a plain dictionary of all prefixes. All turns are made up for the tests."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfscan.llm import prefixes
from shelfscan.llm.prefixes import NODE, Trie, prefix_trie, two_fattest

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same rows from every prefix of every conversation, one by one."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def below(node):
        parts = [below(child) for child in children[node]]
        words = len(node[-1][1].split()) if node else 0
        return sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[node]) - 1) * words

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node))
            for node, m in list(members.items())}


def random_conversations(seed: int, count: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    return {conv: [(rng.choice("ab"), rng.choice(["", "yes", "no no", "one two three"])) for _ in range(rng.randrange(longest))]
            for conv in rng.sample(range(10 * count), count)}


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_places_in_a_trie():
    for seed in range(60):
        paths = {c: [(0, 0), *((hash(tuple(t[:d])), d) for d in range(1, len(t) + 1))] for c, t in random_conversations(seed, 40, 12).items()}
        trie, known = Trie(), set()
        for conv, path in paths.items():
            if known:
                edge, depth = trie.find(path)
                assert depth == max(d for d, prefix in enumerate(path) if prefix in known)
                assert path[depth] == edge.prefixes[depth - edge.first]
            trie.add(conv, path, [0] * len(path))
            known |= set(path)
        assert sorted(row[:2] for row in trie.expand()) == sorted(known)


def test_trie_equals_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "TRIE_SIZE", 50)
    shared = [("user", f"turn {k}") for k in range(30)]
    conversations = random_conversations(1, 150, 5) | {5000 + k: shared[:k] for k in range(31)} | {6000 + k: shared for k in range(5)}
    rows = [(conv, turn, role or None, text or None) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a turn of no conversation")], TURNS).withColumn("depth", F.lit("clash"))
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert {tuple(r) for r in trie.nodes.select(COLUMNS).collect()} == plain_trie(conversations)
    ends = trie.ends.withColumnRenamed("conv_id", "own").join(trie.nodes, NODE).select("own", "depth").collect()
    assert {r.own: r.depth for r in ends} == {c: len(t) for c, t in conversations.items()}


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == 0
