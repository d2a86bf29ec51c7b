"""Packing of documents into training sequences whose lengths are powers of two.

A document's tokens are cut into pieces as its length is written in binary: as many
pieces of the longest length as fit, then one for each power of two in what is left.
Every piece is a sequence of its own, so no sequence crosses documents and none needs
padding. Batches are made of sequences of one length (Pouransari et al., 2024), which
``write_buckets`` stores together.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import map_slices, words_of

LONGEST = 4096
#: Words whose tokens a worker remembers (some 200 MB); it starts afresh beyond that.
REMEMBERED = 1 << 20
#: Bits of a sequence id below the length's place: enough for 2^25 tasks of 2^33 sequences each.
ID_BITS = 58
SIMPLE = re.compile("([A-Za-z]+)([.,;:!?]*)").fullmatch
SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"


class WordTokens:
    """The token ids of words, remembered from one call to the next. Place 0 holds the id that ends a text."""

    def __init__(self, definition: str, end: int):
        from tokenizers import Tokenizer  # only packing needs it

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        # Most words are letters with a mark after them. Where a tokenizer takes both apart and in lower case, its model
        # alone gives their ids, much faster.
        self.part = lru_cache(1 << 18)(lambda part: [token.id for token in self.tokenizer.model.tokenize(part)])
        probe = ascii_uppercase + ".,;:!?"
        self.simple = self.whole([probe]) == [self.parts(SIMPLE(probe))]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.size = np.array([self.end], np.uint32), np.ones(1, np.int64)

    def whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def parts(self, match: re.Match) -> list[int]:
        letters, marks = match.groups()
        return self.part(letters.lower()) + self.part(marks) if marks else self.part(letters.lower())

    def tokenize(self, words: list[str]) -> list[list[int]]:
        simple = [self.simple and SIMPLE(w) for w in words]
        others = iter(self.whole([w for w, match in zip(words, simple) if not match]))
        return [self.parts(match) if match else next(others) for match in simple]

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word's ids are: ``size[place]`` of them in ``ids``."""
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > REMEMBERED:
            self.forget()
            new = words
        found = self.tokenize(new)
        self.place.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.size = np.r_[self.size, sizes]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())]
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))


_word_tokens = lru_cache(maxsize=1)(WordTokens)


def text_tokens(texts: pa.Array, definition: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each followed by the id ``end``, and how many each text has."""
    words, known = words_of(texts, lower=False), _word_tokens(definition, end)
    place = np.insert(known.places(words.vocabulary.to_pylist())[words.code], words.starts[1:], 0)
    size, first = known.size[place], (np.cumsum(known.size) - known.size)[place]
    stop = np.cumsum(size)
    stream = known.ids[np.repeat(first - stop + size, size) + np.arange(size.sum())]
    return stream, np.diff(np.r_[0, stop][np.r_[0, words.starts[1:] + np.arange(1, len(texts) + 1)]])


def binary_pieces(counts: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """(text, length) of each piece of texts with ``counts`` tokens, long pieces first; ``longest`` is a power of two."""
    sizes = longest >> np.arange(longest.bit_length())
    times = (counts[:, None] & sizes) // sizes
    times[:, 0] = counts // longest
    return np.repeat(np.arange(len(counts)), times.sum(1)), np.repeat(np.tile(sizes, len(counts)), times.ravel())


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int, longest: int = LONGEST) -> DataFrame:
    """Cut every document into sequences of power-of-two length, at most ``longest`` tokens.

    ``tokenizer_file`` defines a tokenizer that never joins text across white space;
    ``end`` is the id that closes a document. A row per sequence: doc_id, ``start`` (the
    document's tokens before it), length, doc_tokens, tokens (unsigned 32-bit ids,
    little-endian), sequence_id and offset, which is 0: nothing stands before a piece.
    Sequence ids are unique, and ascending ids go from bucket to bucket of equal lengths.
    A null or empty text is one sequence with only ``end``. Each row counts by itself,
    whatever its id. Other columns are ignored.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = Path(tokenizer_file).read_text()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        stream, counts = text_tokens(batch.column(1), definition, end)
        text, length = binary_pieces(counts, longest)
        stop = np.cumsum(length)
        start = stop - length - (np.cumsum(counts) - counts)[text]
        at = pa.py_buffer(np.r_[0, stop * 4].astype(np.int32))
        tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, at, pa.py_buffer(stream.astype("<u4"))])
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(start), pa.array(length),
                                           pa.array(counts[text]), tokens], ["doc_id", "start", "length", "doc_tokens", "tokens"])

    pieces = map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut, SCHEMA)
    bucket = F.shiftleft(F.log2("length").cast("long"), ID_BITS)
    return pieces.select("doc_id", "start", "length", "doc_tokens", "tokens",
                         bucket.bitwiseOR(F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences with those of equal length in one folder, from which training draws its batches."""
    sequences.write.partitionBy("length").parquet(path)
