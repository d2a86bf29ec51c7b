"""Packed sequences against the plain tokenizer, and their shape. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscan.llm.packing import binary_pieces, pack_documents, write_buckets

END = 2
TEXTS = [None, "", " \n\t", "It's 12345 o’clock; see <|endoftext|>code, x.y!", "Äpfel Ünïcode İstanbul　漢字 ̈x <|STARTOFTEXT|>",
         "x" * 20_000, "don't DON'T Word. WORD, word!?", " ".join(f"w{k % 700} Mark{k % 13}," for k in range(9000))]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_follow_the_binary_length():
    counts = np.array([1, 2, 3, 4095, 4096, 4097, 13_000, 8191])
    text, length = binary_pieces(counts)
    assert np.bincount(text, length).tolist() == counts.tolist()
    for n, own in zip(counts, (length[text == k] for k in range(len(counts)))):
        assert all(size & (size - 1) == 0 for size in own) and sorted(own, reverse=True) == own.tolist()
        assert len(own) == n // 4096 + bin(n % 4096).count("1")


def test_sequences_hold_every_token_once(spark, scratch, tokenizer_file):
    rows = [(k, text, 9) for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], 9), (None, "no id", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    packed = pack_documents(docs, tokenizer_file, END)
    write_buckets(packed, f"{scratch}/buckets")
    stored = spark.read.parquet(f"{scratch}/buckets")
    found = [r.asDict() for r in stored.collect()]
    assert len({r["sequence_id"] for r in found}) == len(found) and {r["offset"] for r in found} == {0}
    assert [r["length"] for r in sorted(found, key=lambda r: r["sequence_id"])] == sorted(r["length"] for r in found)
    plain = Tokenizer.from_file(tokenizer_file)
    for doc, text, _ in rows:
        own = sorted((r["start"], r["length"], r["tokens"], r["doc_tokens"]) for r in found if r["doc_id"] == doc)
        own = own[::2] if doc == 3 else own  # the repeated row has the same pieces again
        want = [*plain.encode(text or "", add_special_tokens=False).ids, END]
        assert np.frombuffer(b"".join(r[2] for r in own), "<u4").tolist() == want
        assert [r[0] for r in own] == [0, *np.cumsum([r[1] for r in own])[:-1]] and {r[3] for r in own} == {len(want)}


def test_no_documents(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, END).count() == 0
    with pytest.raises(ValueError):
        pack_documents(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), tokenizer_file, END, longest=1000)
