"""How conversations branch: the trie of their common openings.

A prefix of a conversation is known by the combined hash of its turns. Each task inserts
its conversations, batch by batch, into a compacted trie whose nodes are found by the
prefix at their two-fattest depth (a z-fast trie; Belazzougui, Boldi and Vigna, 2010), so
a conversation's place takes a number of look-ups that grows with the logarithm of its
length. The tries' edges are then expanded to one row per prefix and the tasks' counts
are summed, so that an opening that very many conversations share is one row per task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.mixing import word_count
from shelfscan.session import stage

#: Prefixes that a task's trie may hold before it is handed on and a new one begins.
TRIE_SIZE = 1 << 18
NODE = ["high", "low"]
EXPANDED = "high long, low long, depth long, words long, conv_id long, n_convs long, longest long"
Prefix = tuple[int, int]


@dataclass(eq=False)
class Edge:
    """A node of the compacted trie with the prefixes on the edge that leads to it, from depth ``first`` on."""

    above: Edge | None
    first: int
    prefixes: list[Prefix]
    words: list[int]
    convs: int = 0
    least: int | None = None
    longest: int = 0

    @property
    def last(self) -> int:
        return self.first + len(self.prefixes) - 1

    @property
    def handle(self) -> Prefix:
        return self.prefixes[two_fattest(self.first - 1, self.last) - self.first]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high if low < 0 else high & (-1 << ((low ^ high).bit_length() - 1))


class Trie:
    """A z-fast trie of conversations, each given by its prefixes from depth 0 on."""

    def __init__(self) -> None:
        self.root: Edge | None = None
        self.by_handle: dict[Prefix, Edge] = {}
        self.by_first: dict[Prefix, Edge] = {}
        self.size = 0

    def _enter(self, edge: Edge) -> Edge:
        self.by_handle[edge.handle] = self.by_first[edge.prefixes[0]] = edge
        return edge

    def find(self, path: list[Prefix]) -> tuple[Edge, int]:
        """The edge where a conversation leaves the trie, and how deep it agrees with it."""
        edge, low, high = self.root, self.root.last, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.by_handle.get(path[middle])
            if found:
                edge, low = found, found.last
            else:
                high = middle - 1
        end = len(path) - 1
        if edge.last < end and path[edge.last] == edge.prefixes[-1]:
            edge = self.by_first.get(path[edge.last + 1], edge)
        low, high = edge.first, min(edge.last, end)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == edge.prefixes[middle - edge.first] else (low, middle - 1)
        return edge, low

    def add(self, conv: int, path: list[Prefix], words: list[int]) -> None:
        if self.root is None:
            self.root = self._enter(Edge(None, 0, path[:1], words[:1]))
        edge, shared = self.find(path)
        if shared < edge.last:
            edge = self._split(edge, shared)
        if shared < len(path) - 1:
            edge = self._enter(Edge(edge, shared + 1, path[shared + 1:], words[shared + 1:]))
            self.size += len(edge.prefixes)
        edge.convs += 1
        edge.least = conv if edge.least is None else min(edge.least, conv)
        edge.longest = len(path) - 1

    def _split(self, lower: Edge, depth: int) -> Edge:
        """Cut an edge below ``depth``; returns the upper part."""
        del self.by_handle[lower.handle]
        cut = depth + 1 - lower.first
        upper = Edge(lower.above, lower.first, lower.prefixes[:cut], lower.words[:cut])
        lower.above, lower.first, lower.prefixes, lower.words = upper, depth + 1, lower.prefixes[cut:], lower.words[cut:]
        self._enter(lower)
        return self._enter(upper)

    def expand(self) -> Iterator[tuple]:
        """One row per prefix, as in ``EXPANDED``."""
        for edge in sorted(self.by_first.values(), key=lambda e: -e.first):
            for k, (prefix, words) in enumerate(zip(edge.prefixes, edge.words)):
                yield (*prefix, edge.first + k, words, edge.least, edge.convs, edge.longest)
            above = edge.above
            if above:
                above.convs += edge.convs
                above.least = edge.least if above.least is None else min(above.least, edge.least)
                above.longest = max(above.longest, edge.longest)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert conversations, whose prefixes arrive in order, and hand on the expanded tries."""
    names = [column.split()[0] for column in EXPANDED.split(", ")]
    trie, conv, path, words = Trie(), None, [], []

    def expanded() -> Iterator[pa.RecordBatch]:
        columns = [pa.array(c, pa.int64()) for c in zip(*trie.expand())]
        if columns:
            yield from pa.table(columns, names).to_batches(max_chunksize=1 << 16)

    for batch in batches:
        for own, depth, high, low, count in zip(*(c.to_pylist() for c in batch.columns)):
            if depth == 0:
                if path:
                    trie.add(conv, path, words)
                if trie.size > TRIE_SIZE:
                    yield from expanded()
                    trie = Trie()
                conv, path, words = own, [], []
            path.append((high, low))
            words.append(count)
    if path:
        trie.add(conv, path, words)
    yield from expanded()


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, high, low, words, ends): every prefix of every conversation, the empty one included.

    ``high`` and ``low`` are a 128-bit hash of the prefix, ``words`` the number of words in
    its last text, and ``ends`` tells the whole conversation.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("real"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    starts = ids.distinct().select("conv_id", F.lit(0).alias("real"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    order = Window.partitionBy("conv_id").orderBy("real", "turn", "role", "text")
    numbered = turns.unionByName(starts).select("conv_id", "real", "turn", "role", "text", (F.row_number().over(order) - 1).cast("long").alias("depth"))
    turn = ["depth", "role", "text"]
    hashed = numbered.select("conv_id", "depth", word_count(F.col("text")).alias("words"), F.when(F.col("real") == 1, F.xxhash64(*turn)).otherwise(0).alias("high"),
                             F.when(F.col("real") == 1, F.xxhash64(F.lit("low"), *turn)).otherwise(0).alias("low"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each turn is hashed with its place, so the hashes of a prefix can be combined in any order.
    return hashed.select("conv_id", "depth", F.bit_xor("high").over(so_far).alias("high"), F.bit_xor("low").over(so_far).alias("low"),
                         "words", F.lead("depth").over(by_depth).isNull().alias("ends"))


@dataclass
class PrefixTrie:
    """``nodes``: a row per distinct prefix. ``ends``: the node (high, low) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all prefixes of conversations (conv_id, turn, role, text).

    A node's row: high and low (its key), conv_id (the smallest that begins with the
    prefix), depth, parent_conv_id (that of the prefix without its last turn), n_convs,
    n_children, n_leaves (prefixes below or here that nothing continues) and saved_tokens
    (words below and here that need not be read again if every prefix is read once).
    ``conversations`` may name ids (conv_id) that have no turns. Turns are ordered by turn
    (null first), then role and text; a null role or text is empty. Rows without a conv_id
    are left out; repeated rows are turns of their own. Other columns are ignored.
    """
    steps = stage(prefixes(turns, conversations), "prefixes")
    paths = steps.select("conv_id", "depth", *NODE, "words").repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    nodes = stage(paths.mapInArrow(_tries, EXPANDED).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.max("longest").alias("longest")), "prefix-nodes")
    # The nodes whose smallest conversation is c are c's prefixes from some depth on: a branch. So each node is on one
    # branch, and a sum over all nodes below a node is one over the rest of its branch and over the branches further down.
    saved = (F.col("n_convs") - 1) * F.col("words")
    leaf = (F.col("longest") == F.col("depth")).cast("long")
    branches = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum(saved).alias("branch_saved"),
                                            F.max(leaf).alias("branch_leaf"))
    above = steps.join(branches, ["conv_id"]).where(F.col("depth") < F.col("top"))
    below = above.groupBy(*NODE).agg(F.sum("branch_saved").alias("below_saved"), F.sum("branch_leaf").alias("below_leaves"),
                                     F.sum((F.col("depth") == F.col("top") - 1).cast("long")).alias("branching"))
    parents = (above.where(F.col("depth") == F.col("top") - 1).select("conv_id", *NODE)
               .join(nodes.select(*NODE, F.col("conv_id").alias("parent")), NODE).select("conv_id", "parent"))
    rest = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (nodes.withColumn("rest_saved", F.sum(saved).over(rest)).join(branches, ["conv_id"]).join(parents, ["conv_id"], "left")
            .join(below, NODE, "left"))
    zero = F.lit(0).cast("long")
    nodes = rows.select(
        *NODE, "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs",
        (F.coalesce("branching", zero) + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        (F.coalesce("below_leaves", zero) + F.col("branch_leaf")).alias("n_leaves"),
        (F.coalesce("below_saved", zero) + F.col("rest_saved")).alias("saved_tokens"))
    return PrefixTrie(nodes, steps.where("ends").select("conv_id", *NODE))
