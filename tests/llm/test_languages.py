"""Language identification on texts made up from small vocabularies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from latewatch.llm import language_id
from latewatch.llm.language_id import identify_languages, learn_languages

ENDINGS = {"aa": ["ing", "ed", "the", "ou"], "bb": ["ung", "keit", "der", "sch"], "cc": ["ción", "ado", "el", "que"]}


def made_up_text(language: str, seed: int, count: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(ENDINGS[language] + ["an", "er"], k=draw.randint(1, 3))) for _ in range(count))


def labelled(spark, seeds):
    rows = [(i, made_up_text(language, i, 1 + i % 40), language) for i in seeds for language in ENDINGS]
    return spark.createDataFrame([*rows, (None, None, "dd"), (1, "12 -", "ee"), (2, "an", None)], "doc_id long, text string, lang string")


def test_held_out_texts(spark):
    model = learn_languages(labelled(spark, range(60)))
    assert model.languages == ["aa", "bb", "cc"]
    rows = [(i, made_up_text(language, i, 3), language) for i in range(100, 200) for language in ENDINGS]
    docs = spark.createDataFrame([(f"{lang}{i}", text, 1.0) for i, text, lang in rows], "doc_id string, text string, score double")
    found = identify_languages(docs, model).collect()
    assert len(found) == 300 and all(1 / 3 <= row["score"] <= 1 for row in found)
    assert sum(row["lang_pred"] == row["doc_id"][:2] for row in found) >= 290


def test_scores_are_sums_over_letter_groups(spark):
    model = learn_languages(labelled(spark, range(20)))
    texts = ["The KEIT, 5 ado!", None, "", "4?", "x", "ción que " * 50]
    scores = model.scores(pa.array(texts))
    for text, row in zip(texts, scores):
        letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
        letters = " " + " ".join(letters.split()) + " "
        if letters.isspace():
            assert np.isnan(row).all()
            continue
        by_hand = model.priors + sum(
            model.groups[:, buckets].sum(axis=1, dtype=float) for buckets in language_id.letter_groups(letters))
        assert np.allclose(row, by_hand)


def test_odd_texts(spark):
    model = learn_languages(labelled(spark, range(20)))
    texts = {1: None, 2: "", 3: "12 +-", 4: "der Schkeit", 5: "keitung " * 400_000, None: "der"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in identify_languages(docs, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "bb", 5: "bb", None: "bb"}
    nothing = learn_languages(docs.selectExpr("text", "string(null) as lang"))
    assert {row["lang_pred"] for row in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).collect() == []
