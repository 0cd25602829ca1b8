"""Quality rules against a direct reading of each text, and the classifier's held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from latewatch.llm import quality_classifier
from latewatch.llm.quality_classifier import classify_quality, fit_quality_model
from latewatch.llm.quality_rules import STANDARD, Policy, filter_report, passes, rule_costs, rule_ledger
from latewatch.llm.words import WordCache
from tests.llm.corpus import SCHEMA, documents, words


def measured(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(runs)
    repeated = len({i + j for i, run in enumerate(runs) if counts[run] > 1 for j in range(8)})
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    few = len(found) < 20 or 100 * repeated > 30 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, few)


TEXTS = {
    1: " ".join(words(1, 200)), 2: None, 3: "", 4: " \n ", 5: "\x0ba\x0cb\rc\x1fd\x85e　f", 6: " ".join(["again"] * 60),
    7: "\n".join([*words(2, 30), " ", " ", *words(2, 30)]), 8: " ".join(f"{word}$%" for word in words(3, 50)),
    9: " ".join(words(4, 8) * 2 + words(5, 40)), 10: " ".join(words(6, 8)), 11: "É𝒳 " * 25, 12: " ".join(words(7, 30_000, 40)),
    13: " ".join(words(8, 30)).upper(),
}


def test_ledger_measures_whole_texts(spark):
    docs = documents(spark, TEXTS).withColumns({"words": F.lit(1), "lines": F.lit("x"), "id": F.lit(0)})
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in filter_report(docs).collect()}
    assert got == {i: measured(text) for i, text in TEXTS.items()}
    assert filter_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert rule_ledger(docs.union(docs)).count() == 2 * len(TEXTS)


def test_policies_and_costs_need_only_the_bits(spark):
    ledger = rule_ledger(documents(spark, TEXTS))
    kept = {r.doc_id for r in ledger.filter(passes(STANDARD)).collect()}
    without = Policy("symbols allowed", tuple(rule for rule in STANDARD.rules if rule != "many_symbols"))
    more = {r.doc_id for r in ledger.filter(passes(without)).collect()}
    costs = {r.rule: (r.failed, r.failed_alone) for r in rule_costs(ledger).collect()}
    assert more - kept == {8} and costs["many_symbols"] == (1, 1)
    assert 1 in kept and set(costs) == set(STANDARD.rules)


def test_classifier_on_held_out_documents(spark):
    rows, labels = [], []
    for i in range(900):  # made-up good, insulting and junk documents
        draw, text = random.Random(i), words(i, 60)
        kind = ("good", "good", "insult", "junk")[i % 4]
        if kind == "insult":
            text[draw.randrange(60)] = draw.choice(["nasty", "vile", "rotten"])
        rows.append((i, " ".join(f"{word.upper()}!!" if kind == "junk" else word for word in text), "en", "s1", 0, None))
        labels.append((i, int(kind == "good")))
    rows += [(2_000, None, None, None, None, 1), (2_001, "", "en", None, None, 1), (None, "some text", None, "s", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA + ", good int")
    known = spark.createDataFrame(labels, "doc_id long, good int")
    result = classify_quality(docs, known.filter("doc_id < 600").union(spark.createDataFrame([(None, 1), (5, None)], known.schema)))
    got = {r.doc_id: r.kept for r in result.collect()}
    right = [got[i] == bool(good) for i, good in labels if i >= 600]
    assert len(got) == len(rows) and sum(right) >= 0.95 * len(right)
    with pytest.raises(ValueError):
        fit_quality_model(docs, known.filter("good = 1"))


@pytest.fixture
def fitted_on(spark, monkeypatch):
    """The tables stored while fitting on 400 made-up documents in 8 partitions, 100 of them labelled, by name."""
    tables, store = {}, quality_classifier.stored

    def keep(df, name):
        tables[name] = (df.rdd.getNumPartitions(), store(df, name))
        return tables[name][1]

    monkeypatch.setattr(quality_classifier, "stored", keep)
    docs = documents(spark, [(i, " ".join([*words(i, 30), "fine" if i % 2 else "vile"])) for i in range(400)]).repartition(8)
    fit_quality_model(docs, spark.range(100).selectExpr("id as doc_id", "id % 2 as good"), training_rows=100)
    return tables


def test_texts_are_read_in_as_many_tasks_as_they_have_partitions(fitted_on):
    assert fitted_on["training_rows"][0] == 8


def test_every_document_without_a_label_takes_part_in_fitting(fitted_on):
    rows = fitted_on["training_rows"][1]
    assert rows.filter("good is null").count() == 300 and rows.count() == 400


def test_content_vectors_equal_those_of_hashing(spark):
    telling = np.unique(quality_classifier.content_features(" ".join(words(1, 300))))
    terms = spark.createDataFrame([(int(feature), [int(feature)]) for feature in telling], "feature int, terms array<int>")
    hashing = HashingTF(numFeatures=1 << 14, binary=True, inputCol="terms", outputCol="vector")
    places = {row.feature: int(row.vector.indices[0]) for row in hashing.transform(terms).collect()}
    texts = {1: " ".join(words(1, 300)), 2: " ".join(words(1, 20) + words(2, 20)), 3: None, 4: "unknown"}
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source")
    got = {r.doc_id: r.content for r in quality_classifier._views(docs, np.array([telling, [places[f] for f in telling]])).collect()}
    found = [(i, [int(f) for f in quality_classifier.content_features(text or "") if f in places]) for i, text in texts.items()]
    expected = hashing.transform(spark.createDataFrame(found, "doc_id int, terms array<int>"))
    assert got == {r.doc_id: r.vector for r in expected.collect()}


def test_documents_are_scored_without_reading_their_texts_again(spark):
    docs = documents(spark, [(i, " ".join([*words(i, 30), "fine" if i % 2 else "vile"])) for i in range(200)])
    labels = spark.range(100).selectExpr("id as doc_id", "id % 2 as good")
    result = classify_quality(docs, labels, rounds=0)
    assert "MapInArrow" not in result._jdf.queryExecution().executedPlan().toString()
    again = fit_quality_model(docs, labels, rounds=0).score(docs.withColumnRenamed("doc_id", "id"))
    assert {r.doc_id: round(r.score, 9) for r in result.collect()} == {r.id: round(r.score, 9) for r in again.collect()}


def test_word_cache_stops_growing():
    cache = WordCache(len, most=2)
    assert [cache[word] for word in ["a", "bb", "ccc", "ccc", "a"]] == [1, 2, 3, 3, 1]
    assert set(cache) == {"a", "bb"}
    quality_classifier.content_features(" ".join(map(str, range(quality_classifier._MOST_CACHED + 10))))
    assert len(quality_classifier._features) == quality_classifier._MOST_CACHED
    quality_classifier._features.clear()
