"""Every operator and pipeline stage on odd rows and on empty tables."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from shelfscan.llm.chat import format_conversations
from shelfscan.llm.dartminhash import near_duplicates
from shelfscan.llm.disclosure import find_disclosures
from shelfscan.llm.language import fit_languages, label_languages
from shelfscan.llm.lattice import score_documents
from shelfscan.llm.leakage import benchmark_leaks
from shelfscan.llm.licences import find_licences
from shelfscan.llm.mixing import mix_sources
from shelfscan.llm.phrases import add_fingerprints
from shelfscan.llm.quality import fit_quality, score_quality

LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"


def operators(spark, pieces):
    labels = spark.createDataFrame([(4, 1), (6, 0), (6, None), (None, 1), (99, 1), (2, 1)], LABELS)
    items = spark.createDataFrame([(1, None), (None, "a b c d e f"), (2, ""), (3, "The same text here, word for word.")], ITEMS)
    return {
        "likelihood": lambda d: score_documents(d, F.col("doc_id") != 6, pieces=pieces),
        "fingerprints": lambda d: add_fingerprints(d, {"text": "fingerprint"}),
        "languages": lambda d: label_languages(d, fit_languages(d)),
        "near duplicates": near_duplicates,
        "mixing": mix_sources,
        "personal data": find_disclosures,
        "quality": lambda d: score_quality(d, fit_quality(d, labels)),
    }, {"leaks": lambda d: benchmark_leaks(d, items), "licences": find_licences}


def test_every_row_gets_a_result(spark, odd_documents, pieces):
    each, some = operators(spark, pieces)
    ids = sorted(str(r.doc_id) for r in odd_documents.select("doc_id").collect())
    for name, operator in each.items():
        assert sorted(str(r.doc_id) for r in operator(odd_documents).collect()) == ids, name
    for name, operator in some.items():
        assert {str(r.doc_id) for r in operator(odd_documents).collect()} <= set(ids), name


def test_empty_tables(spark, no_documents, pieces):
    for group in operators(spark, pieces):
        for name, operator in group.items():
            assert operator(no_documents).count() == 0, name
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns).count() == 0


@pytest.mark.parametrize("rows", ["odd_documents", "no_documents"])
def test_pipeline_stages(spark, scratch, request, rows):
    docs = request.getfixturevalue(rows)
    spark.createDataFrame([(4, 1), (6, 1), (None, None)], LABELS).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, None), (2, "no such text in any document at all")], ITEMS).write.parquet(f"{scratch}/benchmark.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        out = function(spark, docs, scratch)
        assert out.columns == docs.columns, name
        assert out.count() <= docs.count(), name
    kept = {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, scratch).collect()}
    assert 7 not in kept and (not kept or {6, None} <= kept)


def test_stages_tell_rows_apart(spark, scratch):
    """Rows without an id, two texts with one id, and equal rows. Addresses and texts are made up for the test."""
    item = "Who wrote the long poem about winter?"
    rows = [(None, "Write to ann@mail.example today."), (1, "Write to bob@mail.example or to nobody."), (1, "A text of its own that names no one at all."),
            (2, "Equal rows are one document here, and one stays."), (2, "Equal rows are one document here, and one stays."),
            (None, f"A heading\n{item} Nobody knows.")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], ITEMS).write.parquet(f"{scratch}/benchmark.parquet")
    for name, function in corpus_pipeline.STAGES[1:-1]:
        docs = function(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in docs.collect()) == sorted((i, t, len(t)) for i, t in [
        (0, "Write to [email] today."), (1, "Write to [email] or to nobody."), (1, rows[2][1]), (2, rows[3][1])])
