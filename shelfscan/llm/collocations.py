"""Word sequences that occur together more often than their parts would by chance.

Each shard of texts gets an FM-index over word ids: the Burrows-Wheeler transform of
its words, ordered by the next ``LONGEST`` words. All occurrences of a phrase are then
one interval of rows. Extending every interval by one word on the left finds all phrases
of the next length with their counts, in a few array operations. Counts are summed over
shards. Phrases that may be frequent are found by their hashes first, from single words
on, and tell which longer ones are worth a look; only they are sent as text.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.words import BITMAP_BITS, LARGE_ROWS, map_slices, mixed, string_hashes, words_of
from shelfscan.session import stage

LONGEST = 5
#: Lengths at which rare phrases are left out before longer ones are looked at; few are left after that.
FILTERED = (1, 2, 3)
BREAKS = "[.,;:!?\n\x0b\x0c\r]"
#: Bytes of text in a shard.
SHARD = 8 << 20
#: Bits of a hash that tell rare phrases of a group apart. Equal ones only let a rare phrase pass.
KEY_BITS = 26
#: Rows of counts that a task holds back to add up those of several shards.
HELD = 2_000_000
INDEX = "langs array<string>, words array<string>, lang_of_word binary, rows binary"


def order_rows(symbols: np.ndarray, size: int) -> np.ndarray:
    """The Burrows-Wheeler transform of ``symbols`` (below ``size``): what stands before each place, ordered by the ``LONGEST`` symbols from there."""
    bits = max(int(size - 1).bit_length(), 1)
    follow = np.r_[symbols, np.zeros(LONGEST, np.int64)]
    keys, left = [np.zeros(len(symbols), np.int64)], 63
    for k in range(LONGEST):
        if left < bits:
            keys, left = [*keys, np.zeros(len(symbols), np.int64)], 63
        keys[-1] = keys[-1] << bits | follow[k:k + len(symbols)]
        left -= bits
    return np.roll(symbols, 1)[np.lexsort(keys[::-1])]


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard: its languages and words, and the transformed rows. Symbol 0 is a break, which no phrase crosses."""

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column(1).cast(pa.string()), "")), BREAKS, " . ")
        words = words_of(pc.binary_join_element_wise(texts, ".", " "), lower=False)
        langs = batch.column(0).dictionary_encode()
        # Equal words of different languages are different symbols.
        both = words.code + langs.indices.to_numpy()[words.text_of_word].astype(np.int64) * len(words.vocabulary)
        both[words.code == pc.index(words.vocabulary, ".").as_py()] = -1
        used, symbols = np.unique(np.r_[-1, both], return_inverse=True)
        rows = order_rows(symbols[1:], len(used))
        lang, word = np.divmod(used[1:], len(words.vocabulary))
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (langs.dictionary, words.vocabulary.take(pa.array(word)))]
        numbers = [pa.array([v.astype("<i4").tobytes()]) for v in (lang, rows)]
        return pa.RecordBatch.from_arrays([*lists, *numbers], ["langs", "words", "lang_of_word", "rows"])

    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return map_slices(docs, build, INDEX, size=SHARD)


def phrase_hashes(word_hashes: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase from the hashes of its words."""
    out = word_hashes[0]
    for hashes in word_hashes[1:]:
        out = mixed(out) + hashes
    return mixed(out)


def place(hashes: np.ndarray) -> np.ndarray:
    """Where a bitmap of fixed size marks a hash, by the upper bits of its lower half."""
    return (hashes.astype(np.uint32) >> np.uint32(32 - BITMAP_BITS)).astype(np.int32)


def bitmap(places: DataFrame) -> np.ndarray:
    """Marks of phrases that may be frequent. More phrases than it has places let others pass, which only costs time."""
    marks = np.zeros(1 << BITMAP_BITS, bool)
    marks[places.distinct().toArrow().column(0).to_numpy()] = True
    return marks


@dataclass
class Shard:
    """A stored index, read back."""

    langs: pa.Array
    words: pa.Array
    lang_of_word: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each symbol's word and language."""
        if not len(self.words):
            return np.zeros(1, np.uint64)
        return np.r_[np.uint64(0), mixed(string_hashes(self.words) ^ mixed(string_hashes(self.langs)[self.lang_of_word]))]

    def phrases(self, longest: int, marks: dict[int, np.ndarray]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """(symbols of the first words, of the second ones, ...), counts and hashes of all phrases of one word, then of two, and so on.

        All intervals of the index are extended to the left by one word at a time.
        ``marks`` has bitmaps by length: other phrases of that length, and longer ones that
        hold them, are left out.
        """
        # Row ``after[j]`` continues row j by one word: the step that extends an interval to the left, read backwards.
        after = np.argsort(self.rows, kind="stable")
        first, hashes = self.rows[after], self.hashes()
        change = np.r_[True, first[1:] != first[:-1]][:len(first)]
        new, alive = change, first > 0
        for length in range(1, longest + 1):
            if length > 1:
                interval = np.cumsum(new)[after]
                new = change | np.r_[True, interval[1:] != interval[:-1]][:len(first)]
                alive = alive & alive[after]
            at = np.flatnonzero(new)
            counts, living = np.diff(np.r_[at, len(first)]), alive[at]
            spelled, step = [], at[living]
            for _ in range(length):
                spelled.append(first[step])
                step = after[step]
            own = phrase_hashes([hashes[s] for s in spelled])
            if length in marks:
                good = marks[length][place(own)]
                living[living] = good
                alive = np.repeat(living, counts)
                spelled, own = [s[good] for s in spelled], own[good]
            yield spelled, counts[living], own


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Shard(*(batch.column(c)[k].values for c in (0, 1)), *(np.frombuffer(batch.column(c)[k].as_buffer(), "<i4") for c in (2, 3)))
            pa.default_memory_pool().release_unused()


def bucket_count(index: DataFrame) -> int:
    """Counts are summed in so many groups that each gets about what eight shards send."""
    return max(index.count() // 8, 1)


def blocks(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For values in the order of their buckets: each bucket that has any, and where its values start and end."""
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
    return bucket[start].astype(np.int64), start, np.r_[start, len(bucket)][1:]


def packed(values: np.ndarray) -> bytes:
    """Ascending or mostly equal numbers, compressed as differences, byte by byte."""
    return zlib.compress(np.diff(values.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(values: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zlib.decompress(values), np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def table_bytes(table: pa.Table) -> bytes:
    """A small table, compressed."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def added_up(parts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Sum ``count`` over equal rows of successive tables, so that a phrase of many shards is sent about once per task.

    At most ``HELD`` rows and one more table are kept at a time.
    """

    def total(tables: list[pa.Table]) -> pa.Table:
        both = pa.concat_tables(tables)
        return both.group_by([c for c in both.column_names if c != "count"]).aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})

    held: list[pa.Table] = []
    for part in parts:
        held.append(part)
        if sum(t.num_rows for t in held) > HELD:
            held = [total(held)]
            if held[0].num_rows > HELD // 2:
                yield held.pop()
    if held:
        yield total(held)


def worth_counting(index: DataFrame, length: int, least: int, marks: dict[int, np.ndarray]) -> np.ndarray:
    """A bitmap of the phrases of ``length`` words that may occur ``least`` times.

    Most phrases are rare, so at first only counts of their hashes are summed.
    """
    buckets = np.uint64(bucket_count(index))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (deque(shard.phrases(length, marks), maxlen=1).pop() for shard in shards(batches))
        for sent in added_up(pa.table({"hash": hashes, "count": np.minimum(counts, least)}) for _, counts, hashes in found):
            hashes, counts = sent["hash"].to_numpy(), sent["count"].to_numpy()
            bucket, keys = (hashes >> np.uint64(32)) % buckets, hashes.astype(np.uint32) >> np.uint32(32 - KEY_BITS)
            order = np.lexsort((keys, bucket))
            keys, counts = keys[order], np.minimum(counts, least)[order]
            own, start, end = blocks(bucket[order])
            yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array([packed(c[a:b]) for a, b in zip(start, end)], pa.binary()) for c in (keys, counts))],
                                             ["bucket", "keys", "counts"])

    def total(sent: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([unpacked(v) for v in sent[c].to_pylist()]) for c in ("keys", "counts"))
        keys, which = np.unique(keys, return_inverse=True)
        return pa.table({"place": (keys[np.bincount(which, counts, len(keys)) >= least] >> np.uint32(KEY_BITS - BITMAP_BITS)).astype(np.int32)})

    return bitmap(index.mapInArrow(deal, "bucket long, keys binary, counts binary").groupBy("bucket").applyInArrow(total, "place int"))


def count_phrases(index: DataFrame, marks: dict[int, np.ndarray]) -> DataFrame:
    """(lang, phrase, n_words, count) of all phrases that ``marks`` lets pass, summed over shards. The phrase of no words counts all words."""
    buckets = np.uint64(bucket_count(index))

    def spelled_out(shard: Shard) -> pa.Table:
        used = shard.rows[shard.rows > 0] - 1
        lang, phrase = [shard.langs], [pa.array([""] * len(shard.langs), pa.string())]
        counts, hashes = [np.bincount(shard.lang_of_word[used], minlength=len(shard.langs))], [string_hashes(shard.langs)]
        for spelled, own, marked in shard.phrases(LONGEST, marks):
            if len(own):
                lang.append(shard.langs.take(pa.array(shard.lang_of_word[spelled[0] - 1])))
                phrase.append(pc.binary_join_element_wise(*(shard.words.take(pa.array(s - 1)) for s in spelled), " "))
                counts.append(own)
                hashes.append(marked)
        return pa.table({"bucket": np.concatenate(hashes) % buckets, "lang": pa.concat_arrays(lang), "phrase": pa.concat_arrays(phrase),
                         "count": np.concatenate(counts)})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sent in added_up(map(spelled_out, shards(batches))):
            sent = sent.sort_by([("bucket", "ascending"), ("phrase", "ascending")]).combine_chunks()
            own, start, end = blocks(sent["bucket"].to_numpy())
            sent = sent.drop_columns("bucket")
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([table_bytes(sent[a:b]) for a, b in zip(start, end)], pa.binary())], ["bucket", "phrases"])

    def total(sent: pa.Table) -> pa.Table:
        flat = pa.concat_tables(pa.ipc.open_stream(part.as_buffer()).read_all() for part in sent["phrases"])
        return flat.group_by(["lang", "phrase"]).aggregate([("count", "sum")]).rename_columns(["lang", "phrase", "count"])

    dealt = index.mapInArrow(deal, "bucket long, phrases binary")
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return dealt.groupBy("bucket").applyInArrow(total, "lang string, phrase string, count long").withColumn("n_words", n_words)


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """All phrases of up to ``LONGEST`` words that occur at least ``least`` times in their language, with exact counts.

    The phrase of no words is there for every language and counts all its words.
    """
    index = stage(build_index(docs), "phrase-index", compression="zstd", **LARGE_ROWS)
    marks: dict[int, np.ndarray] = {}
    for length in FILTERED:
        marks[length] = worth_counting(index, length, least, marks)
    counted = count_phrases(index, marks)
    return stage(counted.where((F.col("count") >= least) | (F.col("n_words") == 0)), "frequent-phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much more often they occur than by chance.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts), n
    (all words of the language) and score = floor(1000 * a * n / (l * r)), for the cut
    into two parts that scores lowest (of equal ones the first). Phrases that occur only
    inside one longer phrase are left out. Case of A-Z does not count; phrases end at
    punctuation and line breaks. A null language is ``und``; a null text has no words;
    each row counts, also repeated ones. Other columns are ignored.
    """
    phrases = frequent_phrases(docs, least)
    counts = phrases.select("lang", "phrase", "count")
    # A phrase inside a longer one of equal count is also inside one that is a single word longer.
    shorter = F.expr("explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))")
    inside = phrases.where("n_words > 2").select("lang", shorter.alias("phrase"), "count")
    inside = inside.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = phrases.where("n_words > 1").join(inside, ["lang", "phrase"], "left").where("longer is null or longer < count")
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    parts = (kept.select("lang", "phrase", F.col("count").alias("a"), cut)
             .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
             .withColumn("tail", F.expr("substr(phrase, length(head) + 2)")))
    for part, name in (("head", "l"), ("tail", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    total = phrases.where("n_words = 0").select("lang", F.col("count").alias("n"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    scored = (parts.join(total, ["lang"]).withColumn("above", exact["a"] * 1000 * exact["n"]).withColumn("below", exact["l"] * exact["r"])
              .withColumn("score", F.expr("above div below")))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
