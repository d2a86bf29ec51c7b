"""Document likelihood over all ways to cut words into subwords.

An existing subword vocabulary gives the pieces. A word can be cut into them in
many ways; a forward recursion over the lattice of all cuts adds up their
probabilities, so a word gets its marginal probability and not that of one chosen
cut. Piece probabilities start from the order of the vocabulary and are re-estimated
from the different words of all documents to learn from (expectation maximisation).
A word that was seen in learning is one more path through its own lattice, weighted
by its discounted count; what the discount leaves goes to the subwords.

A word's probability does not depend on its neighbours, so each different word of
the corpus is priced once. Documents are kept as blocks of a few megabytes with
their own list of different words: only those lists, not the running words, are
joined with the corpus-wide counts and prices, and they return to their block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import LARGE_ROWS, map_slices, mixed, words_of
from shelfscan.session import stage

ROUNDS = 3
#: Text per block: in a larger one, more words repeat, so fewer travel; a worker holds one block at a time.
BLOCK_BYTES = 10 << 20
#: The most frequent words go to every worker with their counts and prices, some 6 MB. Only other words are joined.
FREQUENT = 1 << 18
_MARK, _SMOOTH, _CHARACTERS = "▁", 0.1, 2.0**-20
_BITS = np.uint64(44)


def read_vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model that can stand in lower-case words, most frequent first."""
    import sentencepiece  # only needed where no pieces are given

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = (model.id_to_piece(i) for i in sorted(normal, key=model.get_score, reverse=True))
    return [p for p in pieces if _MARK not in p[1:] and not any("A" <= c <= "Z" for c in p)]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class Lattice:
    """Pieces and their probabilities; the last two entries are an unknown character and the end of a word.

    The pieces that begin a word have a distribution of their own.
    """

    def __init__(self, pieces: list[str]) -> None:
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(_code_points(p)) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.may = np.zeros(1 << 20, bool)
        self.may[self.hashes >> _BITS] = True
        self.begins = np.array([p[0] == _MARK for p in pieces] + [False, False])
        self.set_weights(1 / np.arange(10.0, len(pieces) + 12))

    def set_weights(self, weights: np.ndarray) -> None:
        self.p = weights / np.where(self.begins, weights[self.begins].sum(), weights[~self.begins].sum())

    @staticmethod
    def _hash(points: np.ndarray) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for c in points:
            total = mixed(total * np.uint64(31) + c)
        return total[0]

    def edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """(start, end, piece) of all pieces in all words, and the length of each word."""
        points = _code_points("".join(_MARK + w for w in words))
        size = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        first = np.cumsum(size) - size
        offset = np.arange(len(points)) - np.repeat(first, size)
        room = np.repeat(size, size) - offset
        found, hashes, at = [], np.zeros(len(points), np.uint64), np.arange(len(points))
        for length in range(1, self.longest + 1):
            fits = room[at] >= length
            at, hashes = at[fits], hashes[fits]
            hashes = mixed(hashes * np.uint64(31) + points[at + length - 1])
            maybe = np.flatnonzero(self.may[hashes >> _BITS])
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[maybe]
            found.append((at[maybe[hit]], np.full(hit.sum(), length), self.order[place[hit]]))
            if length == 1:
                unknown = np.ones(len(points), bool)
                unknown[found[0][0]] = False
                unknown = np.flatnonzero(unknown)
                found.append((unknown, np.ones(len(unknown), np.int64), np.full(len(unknown), len(self.order))))
        start, length, piece = (np.concatenate(x) for x in zip(*found))
        return start, start + length, piece, size

    def _sums(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The forward recursion over whole words, in natural logarithms.

        Where no piece spans a place of a word, all its cuts meet there: the sums of
        the parts on both sides multiply. Parts are summed side by side, so only the
        longest one sets the number of steps.
        """
        start, end, piece, size = self.edges(words)
        n = int(size.sum())
        spanned = np.cumsum(np.bincount(start + 1, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n]
        first = np.flatnonzero(spanned == 0)
        part = np.repeat(np.arange(len(first)), np.diff(np.r_[first, n]))[start]
        # Every part has a node before each character and one at its end.
        begin, finish = start + part, end + part
        p = np.log(self.p[piece]) + np.where(piece == len(self.order), np.log(_CHARACTERS), 0.0)
        forward = np.zeros(n + len(first))
        _add_paths(forward, begin, finish, p, end - first[part])
        last = np.r_[first[1:], n] + np.arange(len(first))
        word = np.searchsorted(np.cumsum(size), first, "right")
        return forward, last, word, begin, finish, p, piece, part, start - first[part]

    def price(self, words: list[str]) -> np.ndarray:
        """log10 of each word's probability."""
        if not words:
            return np.zeros(0)
        forward, last, word, *_ = self._sums(words)
        return np.bincount(word, forward[last], len(words)) / np.log(10) + np.log10(self.p[-1])

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in the words."""
        if not words:
            return np.zeros(len(self.p))
        forward, last, _, begin, finish, p, piece, part, step = self._sums(words)
        backward = np.zeros(len(forward))
        _add_paths(backward, finish, begin, p, step.max() - step)
        found = np.bincount(piece, np.exp(forward[begin] + p + backward[finish] - forward[last][part]), len(self.p))
        found[-1] += len(words)
        return found


def _add_paths(total: np.ndarray, source: np.ndarray, target: np.ndarray, p: np.ndarray, step: np.ndarray) -> None:
    """Set ``total`` of each target to the log of the summed probabilities of its edges, in the order of ``step``."""
    order = np.argsort(step * len(total) + target)
    source, target, p = source[order], target[order], p[order]
    groups = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    edges = np.r_[0, np.cumsum(np.bincount(step))]
    bounds = np.searchsorted(groups, edges)
    for low, high, a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if high > low:
            into = groups[a:b]
            total[target[into]] = np.logaddexp.reduceat(total[source[low:high]] + p[low:high], into - low)


def _blocks(docs: DataFrame) -> DataFrame:
    """One row per few megabytes of text: the documents, their words as numbers, and the different words with their counts."""

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column(1))
        learn = np.repeat(batch.column(2).to_numpy(zero_copy_only=False).astype(bool), np.diff(words.starts))
        counts = np.bincount(words.code, learn, len(words.vocabulary)).astype(np.int64)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        sizes = pa.array(np.diff(words.starts), pa.int64())
        return pa.RecordBatch.from_arrays(
            [one(batch.column(0)), one(batch.column(2)), one(sizes), one(pa.array(words.code.astype(np.int32))),
             one(words.vocabulary.cast(pa.string())), one(pa.array(counts))],
            ["ids", "learn", "sizes", "codes", "words", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = map_slices(docs, block, f"ids array<{kind}>, learn array<boolean>, sizes array<long>, codes array<int>, "
                                   "words array<string>, counts array<long>", size=BLOCK_BYTES)
    return stage(rows.withColumn("block", F.monotonically_increasing_id()), "text-blocks", **LARGE_ROWS)


def _learn(counts: DataFrame, pieces: list[str], rounds: int) -> Lattice:
    lattice = Lattice(pieces)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.p))
            for batch in batches:
                total += lattice.expected(batch.column(0).to_pylist())
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "expected"])

        found = (counts.where("count > 0").select("word").mapInArrow(expect, "piece long, expected double")
                 .groupBy("piece").agg(F.sum("expected").alias("expected")).toArrow())
        total = np.full(len(lattice.p), _SMOOTH)
        total[found["piece"].to_numpy()] += found["expected"].to_numpy()
        lattice.set_weights(total)
    return lattice


def score_documents(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text",
                    pieces: list[str] | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Per document, its log10 probability under the subword model and under plain word counts.

    Learns from the documents where ``learn_from`` holds. Tokens are the words
    between ASCII white space, with A-Z in lower case, and one end per text.
    Returns ``doc_id``, ``learned`` (the condition), ``n_tokens``, ``n_known``
    (tokens seen in learning), ``train_tokens``, ``base_score`` (word counts with
    half a count added) and ``score``. Null and empty texts are just an end;
    repeated rows count each.
    """
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    blocks = _blocks(plain)
    counts = stage(blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.words", "w.counts")
                   .groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("count")), "word-counts")
    ends = blocks.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    once, twice = (F.count(F.when(F.col("count") == n, 1)) for n in (1, 2))
    seen = counts.where("count > 0").agg(F.count(F.lit(1)), F.sum("count"), once, twice).first()
    tokens, kinds = (seen[1] or 0) + ends, seen[0] + (ends > 0)
    # Absolute discounting; one is added for a new word and one for an end, so that neither is impossible.
    discount = min(0.95, max(0.05, seen[2] / max(seen[2] + 2 * seen[3], 1)))
    new = np.log((discount * seen[0] + 1) / (tokens + 2))
    end = np.log10((ends + 1) / (tokens + 2))
    lattice = _learn(counts, pieces or read_vocabulary(), rounds)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = new + lattice.price(batch.column(0).to_pylist()) * np.log(10)
            count = np.maximum(batch.column(1).to_numpy() - discount, 1e-300)
            price = np.logaddexp(cut, np.log(count / (tokens + 2))) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(price, pa.float32())], ["word", "count", "price"])

    priced = stage(counts.mapInArrow(price, "word string, count long, price float"), "word-prices")
    usual = stage(priced.orderBy(F.desc("count"), "word").limit(FREQUENT), "frequent-words")
    common, common_count, common_price = (pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in usual.toArrow().columns)
    lists = (blocks.select("block", F.posexplode("words").alias("at", "word")).join(F.broadcast(usual.select("word")), ["word"], "left_anti").join(priced, ["word"])
             .groupBy("block").agg(F.collect_list(F.struct("at", "count", "price")).alias("known")))
    whole = np.log10(tokens + 0.5 * (kinds + 1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            ids, learn, sizes, codes, words, known = (row.column(k).flatten() for k in range(6))
            place = pc.index_in(words, common)
            usual = place.drop_null()
            at = np.r_[np.flatnonzero(place.is_valid()), known.field(0).to_numpy(zero_copy_only=False)]
            count, price = (np.r_[c.take(usual), known.field(k).to_numpy(zero_copy_only=False)] for k, c in ((1, common_count), (2, common_price)))
            table = np.zeros((3, len(words)))
            table[:, at] = np.log10(count + 0.5) - whole, price, count > 0
            sizes, codes = sizes.to_numpy(), codes.to_numpy()
            text = np.repeat(np.arange(len(sizes)), sizes)
            base, score, seen = (np.bincount(text, t[codes], len(sizes)) for t in table)
            yield pa.RecordBatch.from_arrays(
                [ids, learn, pa.array(sizes + 1), pa.array(seen.astype(np.int64) + int(ends > 0)),
                 pa.array(base + np.log10(ends + 0.5) - whole), pa.array(score + end)],
                ["id", "learned", "n_tokens", "n_known", "base_score", "score"])
            pa.default_memory_pool().release_unused()

    kind = plain.schema["id"].dataType.simpleString()
    scored = (blocks.select("block", "ids", "learn", "sizes", "codes", "words").join(lists, ["block"], "left")
              .select("ids", "learn", "sizes", "codes", "words", F.coalesce("known", F.expr("cast(array() as array<struct<at:int,count:bigint,price:float>>)")).alias("known"))
              .mapInArrow(add_up, f"id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(doc_id), "learned", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score")
