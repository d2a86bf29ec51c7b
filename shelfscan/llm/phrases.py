"""Fingerprints of texts from their Lempel-Ziv phrases.

A Lempel-Ziv (1978) parse cuts a text into phrases, each the shortest one not seen
before. Texts that compress well together share phrases. The set of phrases is
hashed, and the smallest hashes form a signature; comparing two signatures
estimates how much of their phrases two texts share (Raff and Nicholas, 2017).
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import columns_ddl, map_slices, mixed, span_hashes

SIGNATURE = 128
#: Short phrases are in nearly every text and say little about likeness. Each character more, up to so many, makes a phrase
#: weigh eight times as much.
TELLING = 4


def phrases(text: str, start: int = 0, seen: set[str] | None = None) -> tuple[list[int], set[str]]:
    """Where the phrases of a text from ``start`` on end, and all phrases; what is left at the end was seen before."""
    seen = set() if seen is None else seen
    add, ends, phrase = seen.add, [], ""
    out = ends.append
    for at, character in enumerate(text[start:], start + 1):
        phrase += character
        if phrase not in seen:
            add(phrase)
            out(at)
            phrase = ""
    return ends, seen


def _shared(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def versions(texts: list[str]) -> list[list[int]]:
    """Phrase ends of several versions of a text; each continues the parse of the one before where they part."""
    out, text, ends, seen = [], "", [], set()
    for version in texts:
        keep = int(np.searchsorted(ends, _shared(text, version), "right"))
        seen.difference_update([text[a:b] for a, b in zip(([0, *ends])[keep:], ends[keep:])])
        more, seen = phrases(version, ends[keep - 1] if keep else 0, seen)
        text, ends = version, ends[:keep] + more
        out.append(ends)
    return out


def signatures(texts: list[str], ends: list[list[int]]) -> np.ndarray:
    """One row per text: for each of ``SIGNATURE`` parts of the hash range the smallest weighted phrase hash, in 16 bits.

    A part without a phrase borrows from the next one that has one; a text without phrases has zeros.
    """
    n = len(texts)
    counts = np.fromiter(map(len, ends), np.int64, n)
    text = np.repeat(np.arange(n), counts)
    size = np.fromiter(map(len, texts), np.int64, n)
    begin = (np.cumsum(size) - size)[text]
    stop = np.fromiter(chain.from_iterable(ends), np.int64, len(text))
    start = np.where(np.r_[True, text[1:] != text[:-1]], 0, np.r_[0, stop[:-1]]) if len(text) else stop
    lighter = (3 * np.minimum(stop - start - 1, TELLING - 1)).astype(np.uint64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = span_hashes(points, begin + start, begin + stop)
    place, hashes = (hashes >> np.uint64(57)).astype(np.int64), (hashes & np.uint64((1 << 57) - 1)) >> lighter
    none = np.iinfo(np.uint64).max
    smallest = np.full((n, SIGNATURE), none)
    np.minimum.at(smallest, (text, place), hashes)
    for _ in range(SIGNATURE):
        empty = smallest == none
        if not empty.any(axis=None) or not (empty.any(1) & ~empty.all(1)).any():
            break
        smallest = np.where(empty & (np.roll(smallest, -1, 1) != none), np.roll(smallest, -1, 1) + np.uint64(1), smallest)
    return np.where(smallest == none, 0, mixed(smallest) >> np.uint64(48)).astype(np.uint16)


def add_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add a fingerprint (hexadecimal) for each text column; ``names`` maps text columns to new columns.

    Equal texts have equal fingerprints; null counts as empty. Versions of a text
    in one row share the work up to where they part.
    """
    at = [df.columns.index(text) for text in names]

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [[t or "" for t in batch.column(k).to_pylist()] for k in at]
        ends = list(zip(*map(versions, zip(*texts))))
        marks = [pa.array([row.tobytes().hex() for row in signatures(t, e)], pa.string()) for t, e in zip(texts, ends)]
        return pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, *names.values()])

    schema = [columns_ddl(df), *(f"`{name}` string" for name in names.values())]
    return map_slices(df, sign, ", ".join(schema), next(iter(names)), size=1 << 18)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal places of two fingerprints, from 0 to 1; 0 if one is null."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    places = F.sequence(F.lit(0), F.lit(SIGNATURE - 1))
    same = F.filter(places, lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / SIGNATURE).otherwise(F.lit(0.0))
