"""Results against plain versions, exact round trips and held-out accuracy. All texts are made up."""

import math
import random
import textwrap
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import chat, dartminhash, phrases
from shelfscan.llm.dartminhash import near_duplicates, shingle_counts
from shelfscan.llm.disclosure import DISCLOSURE, TEXTS, find_disclosures, sanitised
from shelfscan.llm.lattice import Lattice, score_documents
from shelfscan.llm.leakage import benchmark_leaks
from shelfscan.llm.licences import SENTENCES, find_licences
from shelfscan.llm.mixing import mix_sources
from shelfscan.llm.phrases import add_fingerprints, likeness
from shelfscan.llm.queries import document_languages, document_quality


def text_of(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [text_of(draw, 120) for _ in range(30)]
    for k in range(10):
        words = texts[k].split()
        for _ in range(3):
            copy = words[:]
            copy[draw.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[:5]
    texts += [f"{text} {text}" for text in texts[10:15]]
    of, shingle, _ = shingle_counts(pa.array(texts))
    sets = [set(shingle[of == k].tolist()) for k in range(len(texts))]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(label))


@pytest.mark.parametrize("block", [1000, 7])
def test_every_link_of_a_large_group_counts(spark, monkeypatch, block):
    """Each text is the same one with another word changed, so all are alike."""
    monkeypatch.setattr(dartminhash, "BLOCK_DOCUMENTS", block)
    texts = [" ".join("changed" if at == 2 * k else f"w{at}" for at in range(200)) for k in range(80)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.class_id, r.links) for r in found.collect()} == {k: (0, 79) for k in range(80)}


def test_lattice_adds_up_all_cuts():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba"]
    lattice = Lattice(pieces)

    def cuts(rest):
        if not rest:
            return lattice.p[-1]
        total = sum(lattice.p[k] * cuts(rest[len(p):]) for k, p in enumerate(pieces) if rest.startswith(p))
        return total + (0 if rest[0] in pieces else lattice.p[-2] * 2.0**-20 * cuts(rest[1:]))

    words = ["abab", "xa", "b", "aabbab", "é"]
    assert np.allclose(lattice.price(words), [math.log10(cuts("▁" + w)) for w in words])


def test_long_words_are_summed_whole(spark, pieces):
    """Made-up words: one with many cuts, and one of letters that no piece has."""
    lattice = Lattice(["▁", "a", "b", "ab", "▁a", "ba"])
    word, p = "ab" * 40, lattice.p
    sums = [1.0, p[0], p[4] + p[0] * p[1]]
    for at in range(1, len(word)):
        sums.append(sums[-1] * p[1 + at % 2] + sums[-2] * p[3 if at % 2 else 5])
    assert np.allclose(lattice.price([word]), math.log10(sums[-1]) + math.log10(p[-1]))
    unknown = "ກ" * 100
    assert np.allclose(lattice.price([unknown]), math.log10(p[0]) + 100 * math.log10(p[-2] * 2.0**-20) + math.log10(p[-1]))
    assert lattice.expected([unknown, word])[-2] == pytest.approx(100)
    docs = spark.createDataFrame([(1, f"the {unknown}"), (2, "the water")], "doc_id long, text string")
    assert all(math.isfinite(r.score) for r in score_documents(docs, F.col("doc_id") == 1, pieces=pieces).collect())


def test_base_score_by_hand(spark, pieces):
    docs = spark.createDataFrame([(1, "the The x"), (2, "the y")], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") == 1, pieces=pieces).collect()}
    share = lambda count: math.log10((count + 0.5) / (4 + 0.5 * 4))  # the, the, x and an end: 4 tokens of 3 kinds
    assert rows[2].base_score == pytest.approx(share(2) + share(0) + share(1))
    assert (rows[2].n_tokens, rows[2].n_known, rows[2].train_tokens) == (3, 2, 4)
    assert rows[1].score < 0


def test_phrases_of_versions_equal_separate_parses():
    def plain(text):
        seen, ends, start = set(), [], 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in seen:
                seen.add(text[start:end])
                ends.append(end)
                start = end
        return ends

    draw = random.Random(1)
    for _ in range(500):
        text = "".join(draw.choice("abc") for _ in range(draw.randrange(40)))
        other = text[:draw.randrange(len(text) + 1)] + "".join(draw.choice("abc") for _ in range(9))
        assert phrases.versions([text, other, text]) == [plain(text), plain(other), plain(text)]


def test_fingerprints_tell_edits_from_other_texts(spark):
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(300)) for _ in range(3)]
    cut = len(texts[0]) // 4
    row = (texts[0], texts[0][:-cut] + texts[1][:cut], texts[2])
    marked = phrases.add_fingerprints(spark.createDataFrame([row], "a string, b string, c string"), {"a": "fa", "b": "fb", "c": "fc"})
    same, edited, other = marked.select(phrases.likeness("fa", "fa"), phrases.likeness("fa", "fb"), phrases.likeness("fa", "fc")).first()
    assert same == 1 and edited > 0.35 > 0.15 > other


def test_chat_round_trip():
    draw = random.Random(4)
    parts = ["<", "|", "\\", "<|im_end|>", "\n", "<|im_start|>", "a", "é"]
    for _ in range(3000):
        role, text = ("".join(draw.choice(parts) for _ in range(draw.randrange(n))) for n in (3, 7))
        rendered, start, end = chat.render_turn(role, text)
        assert chat.parse(rendered) == [(role, text)]
        assert chat.unescape(rendered[start:end]) == text


def test_chat_turns_are_ordered_and_masked(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "hi"), (1, 0, None, None), (2, None, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    rows = sorted(map(tuple, chat.format_conversations(turns).collect()))
    assert [r[:2] for r in rows] == [(1, 0), (1, 1), (2, 0)]
    assert rows[1][2][rows[1][3]:rows[1][4]] == "hi" and rows[0][3] is None


def test_reparameterised_questions(spark):
    item = "Today Alice Smith buys 12 apples and 3 kg of pears for Bob because Alice Smith likes fruit pies."
    docs = [(1, f"Some words before. {item}"), (2, "Then Carol Jones buys 17 apples and 5 pounds of pears for Dan because Carol Jones likes fruit pies."),
            (3, "Then Carol Jones buys 17 apples and 5 pounds of pears for Dan because Eve Brown likes fruit pies."), (4, text_of(random.Random(1), 90))]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.changed) for r in found.collect()} == {(1, False), (2, True)}


def test_mix_meets_every_target(spark):
    draw = random.Random(5)
    docs = spark.createDataFrame([(i, " \n".join("x" * draw.randrange(40)), draw.choice(["a", "b", "c", "d", None])) for i in range(400)],
                                 "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2, 3, 1)))
    full = set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in sizes if s not in full and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for s in sizes:
        assert target[s] == pytest.approx(2 * sizes[s] if s in full else level * weight[s])
        assert abs(taken[s] - target[s]) <= 0.5
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_personal_data_equals_plain_patterns(spark):
    """Invented addresses and numbers, some of them broken on purpose."""
    texts = ["a@b.c_d@e.f", "x.y@-", "1.2.3.4.5.6.7.8 and 1.2.3.400", "é 4111 1111 1111 1111 +1 (555) 555-1234 𝄞 a.b@c.de", "1" * 5000, "a@" + "b." * 3000 + "c"]
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return (True, all(int(p) < 256 for p in value.split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and doubled % 10 == 0, 10 <= len(digits) <= 15)[kind]

    found = find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, texts[row.doc_id]) if valid(k, m[0]))
        assert [tuple(s)[:3] for s in row.spans] == want


def test_words_that_disclose_personal_data_go_too(spark):
    """One name for one address, and one phrase for ever new ones, against a plain count. All of it is made up for the test."""
    draw = random.Random(8)
    rows = [(i, f"{text_of(draw, 6)} Zimmermann writes from zim@x.example about things") for i in range(12)]
    rows += [(20 + i, f"{text_of(draw, 9)}, my mailbox: n{i}@host{i}.example or +1 555 000 00{i + 10} {text_of(draw, 5)}") for i in range(14)]
    rows += [(100 + i, f"{text_of(draw, 30)} writes about things from here") for i in range(150)] + [(300, rows[0][1])]
    words = lambda text: set(re.findall(r"[^\W\d_][^\W_]{2,}", text.lower()))
    base = r"[a-z0-9]+@[a-z0-9.]+|\+[0-9 ]+[0-9]"
    entities = {}
    for i, text in rows:
        found = re.findall(base, text)
        entities[i] = {*found, *("phone" if v[0] == "+" else "email" for v in found), *("@" + v.split("@")[1] for v in found if "@" in v)}
    once = dict((text, i) for i, text in reversed(rows)).values()
    bare = {i: words(re.sub(base, " ", text)) for i, text in rows}
    telling = set()
    for entity in set().union(*entities.values()):
        with_entity = sum(entity in entities[i] for i in once)
        for term in set().union(*(bare[i] for i in once if entity in entities[i])):
            both, with_term = sum(entity in entities[i] and term in bare[i] for i in once), sum(term in words(text) for _, text in rows)
            if both >= TEXTS and math.log(both * len(rows) / with_term / with_entity) >= DISCLOSURE * math.log(len(rows) / with_entity):
                telling.add((entity, term))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in find_disclosures(docs).collect():
        text = dict(rows)[row.doc_id]
        own = {term for entity, term in telling if entity in entities[row.doc_id]} & bare[row.doc_id]
        assert {text[s.start:s.end].lower() for s in row.spans if s.rank == 4} == own
    assert {("zim@x.example", "zimmermann"), ("email", "mailbox"), ("phone", "mailbox")} <= telling
    clean = docs.join(find_disclosures(docs), "doc_id").where("doc_id in (0, 100)").select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("text"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "[term] writes from [email] about things" in texts[0] and texts[100] == dict(rows)[100]


def test_verbatim_items_of_any_kind(spark):
    """Items inside longer texts with titles, short ones and rows of numbers, against a plain search. Made up for the test."""
    draw = random.Random(4)
    items = ["Who wrote Hamlet?", "12 + 30 = 42, 17 + 5 = 22, 9 + 9 = 18", "Paris", None, "One two three four",
             "How many apples does The Old Farmer sell? The farmer has 12 apples. He gives Mary Jones 5 kg of them. How many does he keep?"]
    docs = [f"The How And Why Of Farmers\n{text_of(draw, 40)} {item} {text_of(draw, 40)}" for item in items]
    docs += ["Who, then, wrote Hamlet?", "Who wrote", "who wrote hamlet", "How many apples are there? The farmer has 12 of them."]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    plain = lambda text: " ".join(w for w in (re.sub(r"^\W+|\W+$", "", w).lower() for w in text.split()) if w)
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if item and len(plain(item).split()) > 2 and f" {plain(item)} " in f" {plain(text)} "}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) == 5


def test_phrases_of_any_length_count(spark):
    """A text in short phrases stays alike when a longer phrase comes in. Made up for the test."""
    draw = random.Random(2)
    text = "".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(2500))
    docs = spark.createDataFrame([(text, text[:1200] + text[:8] * 3 + text[1200:], text_of(draw, 500))], "a string, b string, c string")
    marked = add_fingerprints(docs, {"a": "fa", "b": "fb", "c": "fc"}).select(likeness("fa", "fb"), likeness("fa", "fc")).first()
    assert marked[0] > 0.85 and marked[1] < 0.1


def test_licence_sentences_in_order(spark):
    docs = [(1, "Some words.\nReleased under the MIT License. More"), (2, "released under the mit"),
            (3, "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.")]
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.licences for r in found.collect()} == {1: ["MIT"], 3: ["Apache-2.0"]}


def test_licences_and_versions_are_told_apart(spark):
    free = "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public\nLicense as published by " \
           "the Free Software\nFoundation{} either version {} of the License, or\n(at your option) any later version.\n"
    mit = (f"{SENTENCES['mit-title-2']}\n\nCopyright (c) 2020 Ann Example\n\n{textwrap.fill(SENTENCES['mit-grant'], 60)}\n\n"
           f"{textwrap.fill(SENTENCES['mit-condition'], 60)}\n")
    bsd = f"{SENTENCES['bsd-grant']}\n\n3. {SENTENCES['bsd-endorse'].replace('the copyright holder', 'Example Labs')}"
    texts = {
        free.format("program", ":", "", ",", "3"): ["GPL-3.0-or-later"], free.format("program", ";", "", ";", "2"): ["GPL-2.0-or-later"],
        free.format("program", ":", "Affero ", ",", "3"): ["AGPL-3.0-or-later"], free.format("library", ";", "Lesser ", ";", "2.1"): ["LGPL-2.1-or-later"],
        free.format("library", ":", "Lesser ", ",", "3"): ["LGPL-3.0-or-later"],
        "        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\nMore.\n\n" + free.format("program", ":", "", ",", "3"): ["GPL-3.0"],
        "This program is free software.": None, "This program is free software; you can sell it.": None,
        mit: ["MIT"], textwrap.indent(mit, "# ", lambda line: True): ["MIT"], "/*\n" + textwrap.indent(mit, " * ", lambda line: True) + " */": ["MIT"],
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy": ["MPL-2.0"],
        bsd: ["BSD-3-Clause"], SENTENCES["bsd-grant"]: ["BSD-2-Clause"], textwrap.fill(SENTENCES["isc-grant"], 50): ["ISC"],
        SENTENCES["0bsd-grant"]: ["0BSD"], "CC0 1.0 Universal\n\nText": ["CC0-1.0"], "                 Apache License\n        Version 2.0, January 2004\n": ["Apache-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": ["CC-BY-NC-4.0", "MIT"],
    }
    found = {r.doc_id: r.licences for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {text: found.get(k) for k, text in enumerate(texts)} == texts


def test_held_out_accuracy(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    langs = document_languages(spark, tables_small).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{tables_small}/labels.parquet")
    judged = document_quality(spark, tables_small).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
