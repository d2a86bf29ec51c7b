"""Arrow and numpy helpers shared by the text operators.

Texts reach Python in Arrow batches and are handled in slices of a few
megabytes, so that a worker's memory does not depend on the number of documents
or on how Spark cut the batches. Within a slice, work is done per array, not per
word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
#: How to store tables whose rows are megabytes each: in row groups of few rows, as a reader holds a whole one.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
               text: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of rows that hold about ``size`` bytes of text each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index(text), size):
                out = function(part)
                if out is not None and out.num_rows:
                    yield out
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def columns_ddl(df: DataFrame) -> str:
    """The columns of a table as a schema string, for functions that pass them on."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields)


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch by the size of its texts; a longer single text makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(int(start), int(end - start))


#: Positions of a bitmap that tells which hashes can be in a table at all: 4 million, however large the table.
BITMAP_BITS = 22


def bitmap_of(table: DataFrame, hashes: str) -> np.ndarray:
    """Mark the first bits of a column of 64-bit hashes. Workers use it to leave most other rows out before a join."""
    bits = table.select(F.shiftrightunsigned(hashes, 64 - BITMAP_BITS).cast("int").alias("bit")).distinct().toArrow()["bit"]
    marks = np.zeros(1 << BITMAP_BITS, bool)
    marks[bits.to_numpy()] = True
    return marks


def in_bitmap(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return marks[hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)]


@dataclass
class Words:
    """The words of several texts: ``code`` indexes ``vocabulary``; text i owns the words from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts at ASCII white space, with A-Z in lower case unless told otherwise; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        real = code != empty
        counts = np.diff(np.r_[0, np.cumsum(real)][np.r_[0, np.cumsum(counts)]])
        code = code[real]
    return Words(np.r_[0, np.cumsum(counts)].astype(np.int64), code, encoded.dictionary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_powers = np.ones((2, 1), np.uint64)


def _powers_to(size: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2^64, kept for the next call."""
    global _powers
    if _powers.shape[1] <= size:
        table = np.empty((2, max(size + 1, 1 << 16)), np.uint64)
        table[:, 0], table[0, 1:], table[1, 1:] = 1, _ODD, _INVERSE
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``symbols``, equal for equal spans wherever they stand."""
    powers, inverse = _powers_to(len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + _INVERSE) * powers[:len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings of an array without nulls, and where each string starts (and the last ends)."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string of an array without nulls."""
    raw, at = string_bytes(strings)
    return span_hashes(raw, at[:-1], at[1:])


def shingle_hashes(words: Words, length: int, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``length`` words; a shorter text that has words is one run."""
    total = len(words.code)
    counts = np.diff(words.starts)
    hashes = word_hashes[words.code]
    spans = np.maximum(counts - length + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), spans)
    first = words.starts[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans)
    last = words.starts[1:][text]
    out = np.zeros(len(text), np.uint64)
    for k in range(length):
        at = first + k
        inside = at < last
        out = out * _ODD + np.where(inside, hashes[np.minimum(at, total - 1)], np.uint64(0)) if total else out
    return text, mixed(out)
