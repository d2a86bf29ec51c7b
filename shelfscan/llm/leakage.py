"""Benchmark leaks found by template: also when numbers, names or units were changed.

A text becomes a template: numbers, names and units turn into typed placeholders
and the rest into plain lower-case words. Five-word windows of the templates are
joined by hash. A benchmark item that shows with other parameters then still
matches; to tell it from a text that merely has the same shape, the values behind
the placeholders are compared: along one copy, equal values of the item must stay
equal in the document. Windows of the plain words are joined as well, so an item that
is copied word for word is found whatever it is made of, also if it is short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import SLICE_BYTES, bitmap_of, in_bitmap, map_slices, mixed, string_hashes, words_of
from shelfscan.session import stage

WINDOW = 5
#: Items of fewer words are too short to tell a copy from chance.
SHORTEST = 3
#: A window needs so many plain words to say something.
PLAIN_WORDS = 3
COVERAGE = 0.8
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonnes "
         "pound pounds ounce ounces ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years cent cents dollar dollars euro euros percent degrees watt watts volt "
         "volts amp amps joule joules newton newtons km/h mph m/s").split()
_NUMBER, _UNIT, _NAME = 1, 2, 3


def _kinds(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its kind (0: plain), the hash of its plain form, whether it has no letter or digit, and whether it ends a sentence."""
    test = lambda words, pattern: pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
    plain = pc.utf8_lower(pc.replace_substring_regex(vocabulary, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    kind = np.where(test(vocabulary, r"^[^\p{L}\p{N}]*\p{Lu}\p{L}*\p{Ll}"), _NAME, 0)
    kind[pc.is_in(plain, pa.array(UNITS)).to_numpy(zero_copy_only=False)] = _UNIT
    kind[test(plain, r"^\d[\d.,:/]*(\p{L}{1,3})?$")] = _NUMBER
    return kind, string_hashes(plain), pc.equal(plain, "").to_numpy(zero_copy_only=False), test(vocabulary, r"[.!?:][\"')\]]*$")


def template_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """(text, position, hash, values, is_slot) of the template windows of each text.

    ``values`` and ``is_slot`` have one array per word of the window. A capitalised
    word is a name; at the start of a sentence only if a name follows. Names in a row
    within a sentence are one name, known by its last word, and a unit belongs to the
    number before it.
    """
    words = words_of(texts, lower=False)
    kind, hashes, blank, ends = _kinds(words.vocabulary)
    text, code = words.text_of_word, words.code
    first = np.ones(len(code), bool)
    first[1:] = (text[1:] != text[:-1]) | ends[code[:-1]]
    real = ~blank[code]
    text, code, first = text[real], code[real], first[real]
    kind, value = kind[code], hashes[code]
    doubtful = np.flatnonzero(first & (kind == _NAME))
    kind[doubtful] = 0
    followed = np.r_[(kind[1:] == _NAME) & (text[1:] == text[:-1]), False][doubtful]
    kind[doubtful[followed]] = _NAME
    joined = np.zeros(len(code), bool)
    joined[1:] = (text[1:] == text[:-1]) & ((kind[1:] == _NAME) & (kind[:-1] == _NAME) & ~first[1:] | (kind[1:] == _UNIT) & (kind[:-1] == _NUMBER))
    keep = np.flatnonzero(~joined)
    last = np.r_[keep[1:], len(code)][:len(keep)] - 1
    value = value[np.where(kind[keep] == _NAME, last, keep)]
    text, kind = text[keep], kind[keep]
    symbol = mixed(np.where(kind > 0, kind.astype(np.uint64), value))
    n = max(len(keep) - WINDOW + 1, 0)
    whole = text[:n] == text[WINDOW - 1:]
    told = sum((kind[k:n + k] == 0).astype(int) for k in range(WINDOW)) if n else np.zeros(0)
    at = np.flatnonzero(whole & (told >= PLAIN_WORDS))
    combined = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        combined = mixed(combined * np.uint64(31) + symbol[at + k])
    begins = np.searchsorted(text, np.arange(len(texts)))
    return text[at], at - begins[text[at]], combined, [value[at + k] for k in range(WINDOW)], [kind[at + k] > 0 for k in range(WINDOW)]


def plain_windows(texts: pa.Array, sizes: list[int], items: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash, size) of the runs of ``sizes`` words, in lower case and without marks.

    ``items`` have runs of one size each: ``WINDOW`` words, or all if they have fewer.
    """
    words = words_of(texts, lower=False)
    _, hashes, blank, _ = _kinds(words.vocabulary)
    real = ~blank[words.code]
    text, symbol = words.text_of_word[real], mixed(hashes[words.code[real]])
    count = np.bincount(text, minlength=len(texts))
    begins, found = np.cumsum(count) - count, []
    for size in sizes:
        fits = text[:max(len(text) - size + 1, 0)] == text[size - 1:]
        if items:
            fits &= np.minimum(count, WINDOW)[text[:len(fits)]] == size
        at = np.flatnonzero(fits)
        combined = np.full(len(at), size, np.uint64)
        for k in range(size):
            combined = mixed(combined * np.uint64(31) + symbol[at + k])
        found.append((text[at], at - begins[text[at]], combined, np.full(len(at), size)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _windows(df: DataFrame, sizes: list[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """Rows (id, window, position, form, slots) of a table (id, text), only those that ``bitmap`` lets through.

    ``form`` is 0 for a window of the template and else the number of plain words.
    Without a bitmap, the texts are benchmark items.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, position, window, values, is_slot = template_windows(batch.column(1))
        plain = plain_windows(batch.column(1), sizes, bitmap is None) if sizes else None
        if bitmap is not None:
            may = np.flatnonzero(in_bitmap(bitmap, window))
            text, position, window = text[may], position[may], window[may]
            values, is_slot = [v[may] for v in values], [s[may] for s in is_slot]
            plain = plain and tuple(c[in_bitmap(bitmap, plain[2])] for c in plain)
        used = np.column_stack(is_slot)
        counts, form = used.sum(1), np.zeros(len(text), np.int64)
        if plain:
            text, position, window, form = (np.concatenate(c) for c in zip((text, position, window, form), plain))
            counts = np.r_[counts, np.zeros(len(plain[0]), np.int64)]
        slots = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), np.column_stack(values)[used].view(np.int64))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(window.view(np.int64)),
                                           pa.array(position), pa.array(form), slots], ["id", "window", "position", "form", "slots"])

    return map_slices(df, find, f"id {df.schema['id'].dataType.simpleString()}, window long, position long, form long, slots array<long>", size=SLICE_BYTES // 4)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Rows (``doc_id``, ``item_id``, ``covered``, ``changed``): the items that documents hold.

    ``covered`` is the share of the item's windows found, at least ``coverage``, in its
    plain words or in its template. ``changed`` tells that only the template is there, as
    a number, name or unit differs from the benchmark's. Null and empty texts, items of
    fewer than ``SHORTEST`` words, and rows without an id give nothing. Rows with one id
    count as parts of one document; a repeated row gives the same result once.
    """
    items = stage(_windows(benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
                           .where(F.col("id").isNotNull()), list(range(SHORTEST, WINDOW + 1)))
                  .select(F.col("id").alias("item"), "window", "form", F.col("position").alias("item_position"),
                          F.col("slots").alias("item_slots")).distinct(), "benchmark-windows")
    bitmap = bitmap_of(items, "window")
    sizes = sorted(r.form for r in items.where("form > 0").select("form").distinct().collect())  # at most three
    found = (_windows(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull()), sizes, bitmap)
             .drop("form").join(items, ["window"])
             .withColumn("copy", F.col("position") - F.col("item_position")))
    found = stage(found.select("id", "item", "form", "copy", "item_position",
                               F.when(F.size("slots") > 0, F.arrays_zip("item_slots", "slots")).alias("slots")), "benchmark-matches")
    pairs = (found.where("slots is not null").select("id", "item", "copy", F.explode("slots").alias("pair"))
             .groupBy("id", "item", "copy", F.col("pair.item_slots").alias("was"))
             .agg(F.min("pair.slots").alias("low"), F.max("pair.slots").alias("high")))
    copies = pairs.withColumn("form", F.lit(0)).groupBy("id", "item", "form", "copy").agg(F.bool_or(F.col("low") != F.col("high")).alias("mixed_up"),
                                                    F.bool_or(F.col("low") != F.col("was")).alias("changed"))
    fits = found.join(copies, ["id", "item", "form", "copy"], "left").where(~F.coalesce("mixed_up", F.lit(False)))
    windows = items.groupBy("item", "form").agg(F.count_distinct("item_position").alias("windows"))
    held = (fits.groupBy("id", "item", "form").agg(F.count_distinct("item_position").alias("seen"), F.coalesce(F.bool_or("changed"), F.lit(False)).alias("changed"))
            .join(windows, ["item", "form"]).where(F.col("seen") >= coverage * F.col("windows")))
    return (held.groupBy("id", "item").agg(F.max(F.col("seen") / F.col("windows")).alias("covered"), F.bool_and("changed").alias("changed"))
            .select(F.col("id").alias(doc_id), F.col("item").alias(item_id), "covered", "changed"))
