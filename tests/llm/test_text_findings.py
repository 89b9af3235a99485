"""Personal data, benchmark passages, licenses and toxicity against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starline.llm import toxicity
from starline.llm.decontamination import phrase_matches, proximity_matches
from starline.llm.licenses import license_spans
from starline.llm.personal_data import find_personal_data, span_list
from starline.llm.toxicity import _threshold, fit_toxicity, score_toxicity, train

# Addresses and numbers below are made up for the test.
PERSONAL = [
    None, "", "no data",
    "mail a.b@x.example.com, c@d.e+f@g.h or x@y",
    "é𝄞 10.0.0.255 and 1.2.3.256 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112 call +49 (30) 1234-5678 now",
    "DE89 3704 0044 0532 0130 00 and DE88370400440532013000",
    "9" * 30_000, "a" * 30_000 + "@", "1." * 9_000,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans_of(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [f[2] for f in sorted(found)]


def test_personal_data(spark):
    texts = [t if t is None or len(t) < 20_000 or t[0] != "a" else t[:5_000] + "@" for t in PERSONAL]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit(1))
    found = {r.doc_id: r.spans.split(",") if r.spans else [] for r in
             find_personal_data(docs).select("doc_id", span_list(F.col("pii")).alias("spans")).collect()}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if not s.startswith("iban")] == spans_of(text)
    assert [s for s in found[6] if s.startswith("iban")] == ["iban:0:27"]


def test_near_passages_with_changed_words_and_copied_parts(spark):
    item = [f"w{k}" for k in range(48)]
    changed = [w if k % 8 else f"new{k}" for k, w in enumerate(item)]
    texts = [" ".join(changed), " ".join(["x"] * 9 + item[14:34]), " ".join(reversed(item)), "w1 w2 w3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join([*item, "unseen", "never"]))], "item_id long, text string")
    assert {r.doc_id for r in proximity_matches(docs, bench).collect()} == {0, 1}
    found = phrase_matches(docs, bench, near=True).collect()
    assert {r.doc_id: r.near_items for r in found} == {0: ["1"], 1: ["1"], 2: [], 3: [], 4: []}


def test_ibans_end_where_their_country_says(spark):
    # Account numbers made up for the test, or known from documentation.
    texts = {
        "DE89370400440532013000 Please": ["iban:0:22"],
        "DE89 3704 0044 0532 0130 00 BIC COBADEFF": ["iban:0:27"],
        "to GB29 NWBK 6016 1331 9268 19 12 May, NO93 8601 1117 947 OK": ["iban:3:30", "iban:39:57"],
        "AT61 DE89 3704 0044 0532 0130 00": ["iban:5:32"],
        "DE89370400440532013000X DE8937040044053201300": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = find_personal_data(docs).select("text", F.expr("filter(pii, s -> s.kind = 'iban')").alias("pii"))
    assert {r.text: [s for s in r.spans.split(",") if s] for r in found.select("text", span_list(F.col("pii")).alias("spans")).collect()} == texts


def plain(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def test_benchmark_phrases(spark):
    draw = random.Random(5)
    words = [draw.choice("abcdefgh") + draw.choice("xyzÉé") for _ in range(4000)]
    passage = words[100:125]
    texts = [None, "", "!!", " ".join(words), "So, " + "-".join(passage).upper().replace("É", "É") + "!", " ".join(passage[:9]),
             " ".join(passage * 3), "short one", "Short; one short ONE", " ".join(passage[:12] + ["zz"] + passage[12:])]
    items = [(1, " ".join(passage)), (2, "short one"), (3, None), (4, "..."), (5, " ".join(passage[5:20])), (5, "never seen")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = plain(text)
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        w, hit, found = plain(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected[i] = (len(w), len(hit), sorted(found))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_matches(docs, bench).collect()} == expected
    near = {(r.doc_id, r.item_id) for r in proximity_matches(docs, bench.limit(1)).collect()}
    assert (9, 1) in near and (7, 1) not in near
    assert phrase_matches(docs.limit(0), bench).count() == 0
    assert phrase_matches(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_license_notices(spark):
    texts = [None, "", "license", "Released under the MIT License.", "MIT license MIT-license", "GNU general, public license and mit",
             "general public", "All rights reserved", "permission is hereby granted free of charge to any kind person obtaining a copy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.id, r.label, r.exact, r.start) for r in license_spans(docs.union(docs)).collect()}
    assert found == {(3, "mit", True, 3), (4, "mit", True, 0), (4, "mit", True, 2), (5, "gpl", True, 1),
                     (7, "proprietary", False, 0), (8, "mit", False, 0)}


def test_license_notices_in_usual_and_changed_forms(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc",
        "This work is licensed under the Creative Commons Attribution 4.0 International License": "cc",
        "See https://creativecommons.org/licenses/by/4.0/": "cc",
        "Licensed under an Apache License, Version 2.0": "apache",
        "This work is licensed under our creative commons": "",
        "all rights, all rights": "",
        "rights reserved, all rights": "",
        "all rights, all rights reserved": "proprietary",
    }
    found = license_spans(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string"))
    labels = {t: set() for t in texts}
    for row in found.where("not exact").collect():
        labels[row.id].add(row.label)
        assert row.score <= 1
    assert {t: ",".join(sorted(of)) for t, of in labels.items()} == texts


def test_toxicity_is_learned_from_words(spark):
    draw = random.Random(2)
    neutral = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):  # made-up texts; "grumble" words stand for insults
        words = draw.choices(neutral, k=30)
        if i % 4 == 0:
            words[draw.randrange(30)] = draw.choice(["grumble!", "Grumbler", "snarl,"])
        rows.append((i, " ".join(words), "en", int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None, 0), (901, "", "en", 0)], table.schema)
    scored = score_toxicity(table.where("doc_id >= 300").union(odd), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in scored]) >= 0.95
    assert all(0 <= r.toxicity <= 1 for r in scored)


def test_each_language_with_enough_labels_has_its_threshold(spark):
    draw = random.Random(3)
    rows = []
    for i in range(1500):  # made-up texts; "grumble" stands for an insult
        toxic = int(i % 3 == 0)
        lang = "en" if i % 10 < 6 else "de" if i % 10 < 9 else "fr"
        rows.append((i, " ".join(draw.choices("abcdefgh", k=5) + ["grumble"] * toxic), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert set(model.thresholds) == {None, "en", "de"}  # French has 40 toxic texts to learn from


def test_tasks_learn_together_from_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINER_ROWS", 100)
    # Made-up texts; each insult stands in the texts of few ids, so a task or a sample misses some.
    insults = [f"{c}{d}rumble" for c in "abcdefgh" for d in "xyz"]
    rows = [(i, f"some words {insults[i // 4 % 24] if i % 4 == 0 else 'neutral'} here", "en", int(i % 4 == 0)) for i in range(1200)]
    long = [(5000 + i, "word " * 20_000 + "lengthy", "en", 1) for i in range(12)]  # 100 kB each
    table = spark.createDataFrame(rows + long, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert (model.scores(pa.array(insults)) > 0.5).all()
    assert model.scores(pa.array(["lengthy"]))[0] > model.scores(pa.array(["neutral"]))[0]


def test_thresholds_come_from_all_labelled_texts(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(toxicity, "_threshold", lambda scores, toxic, texts: counted.append((texts.sum(), (toxic * texts).sum())) or 0.5)
    monkeypatch.setattr(toxicity, "STEPS", 1)
    learned = []
    monkeypatch.setattr(toxicity, "_train_together", lambda df, rows, train=toxicity._train_together: learned.append(df.count()) or train(df, rows))
    table = spark.range(500).selectExpr("id doc_id", "concat('word', id) text", "'en' lang", "int(id % 3 = 0) toxic")
    usable = table.where(~toxicity.held_out())
    fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert learned == [usable.count()]
    assert counted[0] == (usable.count(), usable.where("toxic = 1").count())


def test_toxicity_of_few_texts_is_learned_in_one_job(spark, monkeypatch):
    sent = []
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(1) or broadcast(self, value))
    table = spark.range(60).selectExpr("id doc_id", "concat('word', id) text", "'en' lang", "int(id % 3 = 0) toxic")
    fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert len(sent) <= 4  # the weights before training and the classifiers that score, not those of 30 rounds


def test_toxicity_without_labels():
    model = train(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    assert np.isfinite(model.scores(pa.array(["a b", None]))).all()


def test_threshold_is_the_most_precise_cut_if_none_is_precise_enough():
    scores, ones = np.array([0.2, 0.55, 0.6, 0.7, 0.8, 0.95]), np.ones(6)
    assert _threshold(scores, np.array([0, 0, 0, 1, 1, 0]), ones) == 0.7
    assert _threshold(scores, np.array([0, 0, 0, 1, 1, 1]), ones) == 0.7
    assert _threshold(scores[:1], ones[:1], ones[:1]) == 0.5
