"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, while junk often fills just a part of one. So
a document is a bag of passages: every passage is encoded, gated attention (Ilse
et al., 2018) learns from the document labels how much each passage counts, and
the weighted passage representation is scored.

The network is small. It is fitted on the Spark driver from a bounded sample of
labelled documents, and its weights travel to the workers, which score all
documents in one pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.words import columns_ddl, map_slices, string_bytes, string_hashes, words_of

PASSAGE_WORDS = 64
#: At most about this many labelled documents are fitted on.
FIT_DOCUMENTS = 6000
_HASHED, _HIDDEN, _GATE = 32, 16, 8
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:?", "!", "|",
            "()[]{}<>\"'`", "#$%&*+-/=@\\^_~")
_STYLE = len(_CLASSES) + 8
FEATURES = _STYLE + _HASHED


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Per word: shares of character classes, and what the word is as a whole."""
    raw, at = string_bytes(vocabulary)
    kind = np.full(256, len(_CLASSES))
    for k, characters in enumerate(_CLASSES):
        kind[[ord(c) for c in characters]] = k
    word = np.repeat(np.arange(len(vocabulary)), np.diff(at))
    counts = np.bincount(word * (len(_CLASSES) + 1) + kind[raw], minlength=len(vocabulary) * (len(_CLASSES) + 1))
    counts = counts.reshape(len(vocabulary), -1)
    size = np.maximum(np.diff(at), 1)
    letters = counts[:, 0] + counts[:, 1] + counts[:, -1]
    return np.column_stack([counts / size[:, None], np.minimum(size, 40) / 10, letters == 0,
                            (counts[:, 0] > 1) & (counts[:, 1] == 0), counts[:, 7] > 1]).astype(np.float32)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(starts, features): passage rows of text i are starts[i] to starts[i + 1]; a text without words has one row of zeros."""
    words = words_of(texts, lower=False)
    counts = np.diff(words.starts)
    rows = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    starts = np.r_[0, np.cumsum(rows)]
    text = words.text_of_word
    row = starts[:-1][text] + (np.arange(len(text)) - words.starts[:-1][text]) // PASSAGE_WORDS
    total = starts[-1]
    size = np.maximum(np.bincount(row, minlength=total), 1)
    per_word = _word_features(words.vocabulary)[words.code]
    out = np.zeros((total, FEATURES), np.float32)
    for k in range(per_word.shape[1]):
        out[:, k] = np.bincount(row, per_word[:, k], total) / size
    for k, lag in enumerate((1, 2, 4)):
        same = np.zeros(len(row), bool)
        same[lag:] = (words.code[lag:] == words.code[:-lag]) & (row[lag:] == row[:-lag])
        out[:, per_word.shape[1] + k] = np.bincount(row, same, total) / size
    hashes = string_hashes(words.vocabulary)
    bucket, sign = (hashes % np.uint64(_HASHED)).astype(np.int64), np.where(hashes >> np.uint64(63), 1.0, -1.0)
    bag = np.bincount(row * _HASHED + bucket[words.code], sign[words.code], total * _HASHED).reshape(total, _HASHED)
    out[:, _STYLE:] = bag / np.sqrt(size)[:, None]
    return starts, out


def _forward(model: dict, x: np.ndarray, starts: np.ndarray) -> dict:
    bag = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    h = np.tanh(((x - model["mean"]) / model["scale"]) @ model["w"] + model["b"])
    t, g = np.tanh(h @ model["v"]), 1 / (1 + np.exp(-np.clip(h @ model["u"], -30, 30)))
    e = (t * g) @ model["a"]
    a = np.exp(e - np.maximum.reduceat(e, starts[:-1])[bag])
    a /= np.add.reduceat(a, starts[:-1])[bag]
    z = np.add.reduceat(h * a[:, None], starts[:-1])
    score = 1 / (1 + np.exp(-np.clip(z @ model["c"] + model["d"], -30, 30)))
    return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}


def fit(x: np.ndarray, starts: np.ndarray, label: np.ndarray, steps: int = 250, seed: int = 7) -> dict:
    """Fit the network to bags with labels 0 or 1 (Adam on all bags at once; the same input gives the same model)."""
    draw = np.random.default_rng(seed)
    mean, scale = x.mean(0), x.std(0) + 0.05
    model = {"w": draw.normal(0, FEATURES**-0.5, (FEATURES, _HIDDEN)), "b": np.zeros(_HIDDEN),
             "v": draw.normal(0, 0.3, (_HIDDEN, _GATE)), "u": draw.normal(0, 0.3, (_HIDDEN, _GATE)),
             "a": draw.normal(0, 0.3, _GATE), "c": draw.normal(0, 0.3, _HIDDEN), "d": np.zeros(1)}
    fixed = {"mean": mean, "scale": scale}
    model = {k: w.astype(np.float32) for k, w in model.items()}
    first, second = ({k: np.zeros_like(w) for k, w in model.items()} for _ in range(2))
    normal = (x - mean) / scale
    for step in range(1, steps + 1):
        f = _forward(model | fixed, x, starts)
        wrong = (f["score"] - label) / len(label)
        dz = wrong[:, None] * model["c"]
        da = (f["h"] * dz[f["bag"]]).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, starts[:-1])[f["bag"]])
        dt = de[:, None] * model["a"] * f["g"] * (1 - f["t"]**2)
        dg = de[:, None] * model["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz[f["bag"]] + dt @ model["v"].T + dg @ model["u"].T) * (1 - f["h"]**2)
        slope = {"w": normal.T @ dh, "b": dh.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
                 "a": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ wrong, "d": wrong.sum(keepdims=True)}
        for k in model:
            slope[k] = slope[k] + 1e-4 * model[k]
            first[k] = 0.9 * first[k] + 0.1 * slope[k]
            second[k] = 0.99 * second[k] + 0.01 * slope[k]**2
            model[k] = (model[k] - 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model | fixed


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                documents: int = FIT_DOCUMENTS) -> dict:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    ``learn_from`` is a condition on ``doc_id`` for the documents to learn from.
    When more than ``documents`` of them are labelled, an even share chosen by a
    hash of the id is fitted on. Null labels, null ids and labels of unknown
    documents are left out; without any label every document scores 0.5.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if learn_from is not None:
        marked = marked.where(learn_from)
    marked = marked.groupBy("doc_id").agg(F.max("quality").cast("float").alias("quality"))
    share = min(1.0, documents / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, x = passages(batch.column(0))
        rows = [x[a:b].astype(np.float16).tobytes() for a, b in zip(starts, starts[1:])]
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["quality", "passages"])

    bags = (map_slices(docs.select("doc_id", "text").join(chosen, ["doc_id"]).select("text", "quality"), encode,
                       "quality float, passages binary").toArrow().sort_by([("quality", "ascending"), ("passages", "ascending")]))
    if not bags.num_rows:
        bags = pa.table({"quality": pa.array([0.0, 1.0], pa.float32()),
                         "passages": pa.array([bytes(2 * FEATURES)] * 2, pa.binary())})
    x = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in bags["passages"].to_pylist()]
    return fit(np.concatenate(x).astype(np.float32), np.r_[0, np.cumsum([len(b) for b in x])], bags["quality"].to_numpy())


def score_quality(docs: DataFrame, model: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``passage``.

    ``passage`` is the number (from 0) of the passage with the most attention.
    Null and empty texts have one empty passage; repeated rows stay repeated.
    """
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, x = passages(batch.column(1))
        f = _forward(model, x, starts)
        order = np.lexsort((-f["a"], f["bag"]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(f["score"].astype(np.float64)), pa.array(order[starts[:-1]] - starts[:-1], pa.int64())],
            ["id", "score", "passage"])

    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return map_slices(chosen, score, f"id {chosen.schema['id'].dataType.simpleString()}, score double, passage long").withColumnRenamed("id", doc_id)


def keep_good(docs: DataFrame, model: dict, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    at = docs.columns.index(text)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, x = passages(batch.column(at))
        return batch.filter(pa.array(_forward(model, x, starts)["score"] >= least))

    return map_slices(docs, keep, columns_ddl(docs), text)
