"""Collocations against counts of every run of words. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfscan.llm import collocations as C

DOCS = "lang string, text string, phrase int, count string"


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, C.LONGEST + 1):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture()
def texts():
    rng = random.Random(5)
    words = ["a", "b", "c", "New", "York", "new", "é", "x ", "$", "\\", "zz"]
    made = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  "]) for _ in range(rng.randrange(60))))
            for _ in range(300)]
    return [*made, ("en", None), ("en", ""), (None, ".,;"), ("xx", " "), ("en", "a " * 500), ("de", "one two")]


@pytest.mark.parametrize("shard", [300, 8 << 20])
def test_equal_to_plain_counts(spark, monkeypatch, texts, shard):
    monkeypatch.setattr(C, "SHARD", shard)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in texts], DOCS).repartition(3)
    for least, top in ((3, 40), (1, 10_000)):
        assert sorted(map(tuple, C.collocations(docs, least, top).collect())) == plain_collocations(texts, least, top)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], DOCS)).count() == 0
