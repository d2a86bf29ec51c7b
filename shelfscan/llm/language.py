"""Languages of mixed texts: script ranges, then Viterbi over per-word scores.

The script of a word's letters narrows the languages that it can be in. Among
those, every word scores by its letter runs, as learned per language. Viterbi then
picks the best sequence of languages over the words of the text, where each change
of language costs a penalty, so a single foreign word does not start a new span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import map_slices, mixed, words_of

UNDETERMINED = "und"
#: At most about this many labelled documents are learned from.
FIT_DOCUMENTS = 8000
SWITCH_PENALTY = 8.0
_BUCKETS = 1 << 14
#: First code points of script ranges, and a name for each range.
SCRIPTS = [(0x41, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"),
           (0x900, "Devanagari"), (0x980, "Other Indic"), (0xE00, "Thai and Lao"), (0xF00, "Tibetan"), (0x1000, "Burmese"),
           (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x3040, "Kana"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFE70, "Arabic"), (0x20000, "Han")]
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


def _letters(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word, run) for the letter runs of each word, and each word's number of letters and script (-1 without a letter)."""
    text = " " + " ".join(vocabulary.to_pylist()) + " "
    low = "".join(c if len(c) == 1 else c[0] for c in map(str.lower, text)) if len(text.lower()) != len(text) else text.lower()
    points = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    kinds, back = np.unique(points, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds])[back]
    word = np.cumsum(points == 32) - 1
    at = np.flatnonzero(letter)
    shown = np.where(letter, points, 32).astype(np.uint64)
    before, here, after = shown[at - 1], shown[at], shown[at + 1]
    pair = mixed(here << np.uint64(21) | after)
    three = mixed(pair + (before << np.uint64(42)) + np.uint64(1))
    runs = np.concatenate([pair, three]) >> np.uint64(50)
    script = np.full(len(vocabulary), -1)
    script[word[at[::-1]]] = _SCRIPT[np.maximum(np.searchsorted(_STARTS, points[at[::-1]], "right") - 1, 0)]
    return np.tile(word[at], 2), runs.astype(np.int64), np.bincount(word[at], minlength=len(vocabulary))[:len(vocabulary)], script


def fit_languages(docs: DataFrame, learn_from: Column | None = None, documents: int = FIT_DOCUMENTS) -> dict:
    """Learn letter runs and scripts per language from ``text`` and ``lang`` of ``docs``.

    ``learn_from`` is a condition for the rows to learn from. Of more than
    ``documents`` labelled rows, an even share chosen by a hash of the text is used.
    Rows without text or language teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    share = min(1.0, documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text", "lang")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column(0))
        word, run, _, script = _letters(words.vocabulary)
        langs = batch.column(1).dictionary_encode()
        lang_of_word = langs.indices.to_numpy()[words.text_of_word]
        out = []
        for k in range(len(langs.dictionary)):
            times = np.bincount(words.code[lang_of_word == k], minlength=len(words.vocabulary))
            seen = np.bincount(run, times[word], _BUCKETS)
            scripts = np.bincount(script[script >= 0], times[script >= 0], len(_NAMES))
            both = np.r_[seen, scripts]
            used = np.flatnonzero(both)
            out.append((langs.dictionary.take(pa.array(np.full(len(used), k))), used, both[used]))
        return pa.RecordBatch.from_arrays([pa.concat_arrays([o[0] for o in out]).cast(pa.string()), pa.array(np.concatenate([o[1] for o in out])),
                                           pa.array(np.concatenate([o[2] for o in out]))], ["lang", "feature", "times"])

    found = (map_slices(chosen, count, "lang string, feature long, times double").groupBy("lang", "feature")
             .agg(F.sum("times").alias("times")).toArrow())
    langs = sorted(set(found["lang"].to_pylist()))
    table = np.zeros((len(langs), _BUCKETS + len(_NAMES)))
    place = {lang: k for k, lang in enumerate(langs)}
    table[[place[x] for x in found["lang"].to_pylist()], found["feature"].to_numpy()] = found["times"].to_numpy()
    runs, scripts = table[:, :_BUCKETS], table[:, _BUCKETS:]
    share = (runs + 0.1) / (runs.sum(1, keepdims=True) + 0.1 * _BUCKETS)
    return {"langs": langs, "runs": np.log(share).astype(np.float32).T.copy(),
            "allowed": scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)}


def _word_scores(vocabulary: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Per word and language, the score; languages that do not use the word's script are out if any other does."""
    word, run, letters, script = _letters(vocabulary)
    scores = np.column_stack([np.bincount(word, column[run], len(vocabulary)) for column in model["runs"].T]) / 2
    allowed = model["allowed"][:, script].T | (script < 0)[:, None]
    allowed |= ~allowed.any(1, keepdims=True)
    return np.where(allowed, scores - scores.max(1, keepdims=True), -50.0 * np.maximum(letters, 1)[:, None]), letters


def _viterbi(starts: np.ndarray, code: np.ndarray, scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; all texts advance together, word by word."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    first = starts[:-1][order]
    best = np.zeros((len(sizes), scores.shape[1]))
    came = np.empty((len(code), scores.shape[1]), np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        now = best[:n]
        top = now.argmax(1)
        other = now[np.arange(n), top] - penalty
        switch = now < other[:, None]
        at = first[:n] + t
        came[at] = np.where(switch, top[:, None], own)
        best[:n] = np.where(switch, other[:, None], now) + scores[code[at]]
    label = np.empty(len(code), np.int16)
    state = best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        label[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return label


def label_languages(docs: DataFrame, model: dict, doc_id: str = "doc_id", text: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists (lang, words) in the order of the text. ``lang_pred`` has the
    most letters; ``score`` is its share of them. A text that is null or has no
    letter is ``und`` with score 0 and no spans. Repeated rows stay repeated.
    """
    langs = np.array([*model["langs"], UNDETERMINED], object)

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column(1))
        n, count = batch.num_rows, len(langs) - 1
        scores, letters = _word_scores(words.vocabulary, model) if count else (np.zeros((len(words.vocabulary), 1)), np.zeros(len(words.vocabulary), int))
        labels, text = _viterbi(words.starts, words.code, scores, penalty).astype(np.int64), words.text_of_word
        share = np.bincount(text * max(count, 1) + labels, letters[words.code], n * max(count, 1)).reshape(n, -1)
        total = share.sum(1)
        best = np.where(total > 0, share.argmax(1), count)
        begin = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])]) if len(text) else np.zeros(0, int)
        size = np.diff(np.r_[begin, len(text)])
        begin, size = begin[total[text[begin]] > 0], size[total[text[begin]] > 0]
        ends = np.r_[0, np.cumsum(np.bincount(text[begin], minlength=n))].astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(langs[labels[begin]], pa.string()), pa.array(size, pa.int64())], ["lang", "words"])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs[best], pa.string()), pa.array(share.max(1) / np.maximum(total, 1)),
                                           pa.ListArray.from_arrays(ends, spans)], ["id", "lang_pred", "score", "spans"])

    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return map_slices(chosen, label, f"id {kind}, lang_pred string, score double, spans array<struct<lang:string,words:long>>").withColumnRenamed("id", doc_id)
