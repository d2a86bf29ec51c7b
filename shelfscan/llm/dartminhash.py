"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the set of its runs of five words. All weigh the same, however often
they occur, so signatures estimate the likeness that is checked. DartMinHash (Christiani, 2020) throws hashed
darts at the weight of each element: a dart is a rank in time, a position within
the weight and one of ``SIGNATURE`` coordinates, all drawn from the element's own
hash. A coordinate keeps the earliest dart that lands within the weight. Two
documents keep the same dart with a probability equal to their similarity, and only about ``SIGNATURE * log(SIGNATURE)`` darts are looked at per
document, however long it is.

All documents that agree on a band of coordinates are compared by signature. What
this connects is a group, and within a group all documents are compared exactly by
their sets of runs. Large groups are compared block by block inside the workers,
which return counts and the links that connect a block, not every pair. Links join
documents into classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import bitmap_of, in_bitmap, map_slices, mixed, shingle_hashes, string_hashes, words_of
from shelfscan.operators.graph import connected_components
from shelfscan.session import stage

SHINGLE = 5
SIMILARITY = 0.8
SIGNATURE = 128
BAND = 5
#: Up to this size the members of a bucket are paired by a join; those of a larger one are compared inside a worker.
SMALL_BUCKET = 8
#: A block has about so many documents, or so many runs, at most.
BLOCK_DOCUMENTS, BLOCK_RUNS = 1000, 2_000_000
#: Signatures are this much below the threshold, at least, for a pair to be left without an exact check (four deviations).
MARGIN = 0.15
_HASH_BITS = np.uint64(40)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) for the distinct five-word runs of each text, in order of text and shingle."""
    words = words_of(texts)
    text, shingle = shingle_hashes(words, SHINGLE, string_hashes(words.vocabulary))
    packed = np.sort((text.astype(np.uint64) << _HASH_BITS) | (shingle >> (np.uint64(64) - _HASH_BITS)))
    first = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]]) if len(packed) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(packed)])
    packed = packed[first]
    return (packed >> _HASH_BITS).astype(np.int64), packed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), count


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int,
                    size: int = SIGNATURE) -> np.ndarray:
    """The earliest dart of each coordinate, one row per text (zeros for a text without elements)."""
    out = np.zeros((texts, size), np.uint32)
    total = np.bincount(text, weight, texts)
    open_texts, darts = total > 0, size * (np.log(size) + 2)
    while open_texts.any():
        until = np.where(open_texts, darts / np.maximum(total, 1e-300), 0.0)
        best = np.full(texts * size, np.iinfo(np.uint64).max)
        mine = open_texts[text]
        # The weight is cut into cells of one unit; the last cell may be cut short.
        cells = np.ceil(weight[mine]).astype(np.int64)
        of = np.repeat(text[mine], cells)
        number = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
        seed = mixed(np.repeat(element[mine], cells) * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64))
        room = np.repeat(weight[mine], cells) - number
        rank = np.zeros(len(of))
        throw = 0
        while len(of):
            throw += 1
            dart = mixed(seed + np.uint64(throw * 0xD1B54A32D192ED03 % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            stay = rank <= until[of]
            of, seed, room, rank, dart = of[stay], seed[stay], room[stay], rank[stay], mixed(dart[stay] + np.uint64(1))
            lands = (dart >> np.uint64(44)).astype(np.float64) * 2.0**-20 < room
            at = of[lands] * size + ((dart[lands] >> np.uint64(32)) % np.uint64(1 << 12) % np.uint64(size)).astype(np.int64)
            early = rank[lands].view(np.uint64) >> np.uint64(32) << np.uint64(32)
            np.minimum.at(best, at, early | (dart[lands] & np.uint64(0xFFFFFFFF)))
        best = best.reshape(texts, size)
        full = open_texts & (best != np.iinfo(np.uint64).max).all(axis=1)
        out[full] = (best[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        open_texts = open_texts & ~full
        darts *= 2  # some coordinate is still empty: throw for longer
    return out


def signed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: two hashes of its whole set, its signature (a byte of each dart) and a hash of each band."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        of, element, _ = shingle_counts(batch.column(1))
        n = batch.num_rows
        sketch = dart_signatures(of, element, np.ones(len(of)), n)
        whole = [np.zeros(n, np.uint64) for _ in range(2)]
        for k, sums in enumerate(whole):
            np.add.at(sums, of, mixed(element * np.uint64(2 * k + 3) + np.uint64(7 * k + 1)))
        bands = sketch[:, :SIGNATURE // BAND * BAND].reshape(n, -1, BAND).astype(np.uint64)
        key = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (n, 1))
        for k in range(BAND):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
        rows = lambda a: pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * a.shape[1], a.ravel())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(w.view(np.int64)) for w in whole), pa.array(np.bincount(of, minlength=n) > 0),
             pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()), rows(key.view(np.int64))],
            ["id", "set_a", "set_b", "has_words", "sketch", "bands"])

    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return map_slices(chosen, sign, f"id {kind}, set_a long, set_b long, has_words boolean, "
                                    "sketch binary, bands array<long>")


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Deal the members of each ``bucket`` into blocks and repeat them so that every two blocks meet once, as ``one`` and ``two``."""
    dealt = members.withColumn("_blocks", blocks.cast("int")).withColumn("part", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.withColumns({"one": F.least("part", "_other"), "two": F.greatest("part", "_other")}).drop("_blocks", "_other")


def _compare(part: np.ndarray, alike: Callable[[int], np.ndarray]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many others each member is alike to, and the links that connect the same members as all links do.

    ``alike(x)`` tells it for all members after x. Of two blocks only members of
    different ones are compared, since each block also meets itself.
    """
    count, label, links = np.zeros(len(part), np.int64), np.arange(len(part)), []
    across = part.min() != part.max()
    for x in range(len(part) - 1):
        like = alike(x)
        if across:
            like = like & (part[x + 1:] != part[x])
        like = np.flatnonzero(like) + x + 1
        count[x] += len(like)
        count[like] += 1
        for old, at in zip(*np.unique(label[like], return_index=True)):
            if old != label[x]:
                links.append((x, int(like[at])))
                label[label == old] = label[x]
    return count, links


def _agreeing(one: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    return (one == others).sum(axis=1) >= (similarity - MARGIN) * SIGNATURE


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def close_pairs(distinct: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that connect all documents which share a band and have signatures alike."""
    kind = distinct.schema["id"].dataType.simpleString()
    rows = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage(rows.join(shared, ["bucket"]), "buckets")
    sketch = distinct.select("id", "sketch")
    small = members.where(F.col("n") <= SMALL_BUCKET).select("bucket", "id")
    met = (small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), ["bucket"])
           .where("a < b").select("a", "b").distinct()
           .join(sketch.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), ["a"])
           .join(sketch.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), ["b"])
           .select("a", "b", "sketch_a", "sketch_b"))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _agreeing(_sketches(batch.column(2)), _sketches(batch.column(3)), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def connect(group: pa.Table) -> pa.Table:
        sketches = _sketches(group["sketch"])
        _, links = _compare(group["part"].to_numpy(), lambda x: _agreeing(sketches[x], sketches[x + 1:], similarity))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": group["id"].take(pa.array(a)), "b": group["id"].take(pa.array(b))})

    large = members.where(F.col("n") > SMALL_BUCKET).join(sketch, ["id"])
    led = (_in_blocks(large, F.ceil(F.col("n") / BLOCK_DOCUMENTS)).select("bucket", "one", "two", "part", "id", "sketch")
           .groupBy("bucket", "one", "two").applyInArrow(connect, f"a {kind}, b {kind}"))
    return met.mapInArrow(agree, f"a {kind}, b {kind}").unionByName(led).distinct()


def similar_texts(docs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Rows (id, links, others): how many texts have a set of five-word runs at least ``similarity`` alike (exact Jaccard).

    ``others`` are some of them, enough to connect all that are alike. A document
    can have several rows, whose ``links`` add up.
    """
    close = stage(close_pairs(distinct, similarity), "close-pairs")
    groups = stage(connected_components(close.select(F.explode(F.array("a", "b")).alias("node")),
                                        close.select(F.col("a").alias("src"), F.col("b").alias("dst")))
                   .select(F.col("node").alias("id"), F.col("label").alias("bucket")), "groups")
    marks = bitmap_of(groups.withColumn("mark", F.xxhash64("id")), "mark")

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        batch = batch.filter(pa.array(in_bitmap(marks, batch.column(2).to_numpy())))
        if not batch.num_rows:
            return None
        of, element, _ = shingle_counts(batch.column(1))
        ends = np.r_[0, np.cumsum(np.bincount(of, minlength=batch.num_rows))].astype(np.int32)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, element.view(np.int64))], ["id", "runs"])

    def compare(group: pa.Table) -> pa.Table:
        lists = group["runs"].combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        _, code, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Runs of a single text are in no intersection.
        common = seen[code] > 1
        ends = np.r_[0, np.cumsum(common)][np.r_[0, np.cumsum(size)]]
        code, mine = code[common], np.zeros(len(seen), bool)

        def alike(x: int) -> np.ndarray:
            own = code[ends[x]:ends[x + 1]]
            mine[own] = True
            running = np.r_[0, np.cumsum(mine[code[ends[x + 1]:]])]
            mine[own] = False
            both = np.diff(running[ends[x + 1:] - ends[x + 1]])
            return both >= similarity * (size[x] + size[x + 1:] - both)

        count, links = _compare(group["part"].to_numpy(), alike)
        others = [[] for _ in count]
        ids = group["id"].to_pylist()
        for a, b in links:
            others[a].append(ids[b])
        return pa.table({"id": group["id"], "links": count, "others": pa.array(others, pa.list_(group["id"].type))})

    kind = docs.schema["id"].dataType.simpleString()
    sets = stage(map_slices(docs.select("id", "text", F.xxhash64("id").alias("mark")), runs, f"id {kind}, runs array<long>")
                 .join(groups, ["id"]).dropDuplicates(["id"]), "runs")
    weight = F.sum(F.greatest(F.size("runs") / BLOCK_RUNS, F.lit(1 / BLOCK_DOCUMENTS)))
    sizes = sets.groupBy("bucket").agg(F.ceil(weight - 1e-9).alias("blocks"))
    return (_in_blocks(sets.join(sizes, ["bucket"]), F.col("blocks")).select("bucket", "one", "two", "part", "id", "runs")
            .groupBy("bucket", "one", "two").applyInArrow(compare, f"id {kind}, links long, others array<{kind}>")
            .where("links > 0"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``copies`` and ``links``.

    Documents with the same set of five-word runs are copies; ``copies`` counts
    them. ``links`` counts the different texts found to be at least ``similarity``
    alike. A class is what copies and links connect. Texts without words (null,
    empty, white space) are copies of each other. A document without an id is in no
    class (null) and is compared with none; repeated rows stay repeated.
    """
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    every = stage(signed(plain, "id"), "signatures")
    known = every.where(F.col("id").isNotNull())
    copies = known.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copies = stage(copies, "copies")
    distinct = stage(known.where("has_words").join(copies.select(F.col("first_id").alias("id")), ["id"], "left_semi")
                     .select("id", "sketch", "bands").dropDuplicates(["id"]), "distinct-texts")
    similar = stage(similar_texts(plain, distinct, similarity), "links")
    ends = similar.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(ends, similar.select(F.col("id").alias("src"), F.explode("others").alias("dst")))
    linked = classes.join(ends, ["node"])
    named = (copies.join(linked, copies.first_id == linked.node, "left")
             .select("set_a", "set_b", F.coalesce("label", "first_id").alias("class_id"), "copies",
                     F.coalesce("links", F.lit(0)).alias("links")))
    found = every.select("id", F.when(F.col("id").isNotNull(), F.col("set_a")).alias("set_a"), "set_b")
    return found.join(named, ["set_a", "set_b"], "left").select(F.col("id").alias(doc_id), "class_id", "copies", "links")
