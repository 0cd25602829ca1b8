"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from latewatch.llm import components, near_duplicates
from latewatch.llm.components import connected_components
from latewatch.llm.near_duplicates import near_duplicate_classes
from latewatch.llm.repeated_passages import drop_repeated_passages
from latewatch.llm.words import hash_text, words_of
from tests.llm.corpus import SCHEMA, documents, edited, words


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def expected_classes(texts: dict) -> dict:
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_match_all_pairs(spark):
    texts: dict = {}
    for family in range(12):  # chains of edits: first and last of a family are often not linked directly
        base = words(family, 60 + 40 * family)
        for copy in range(8):
            texts[len(texts)] = " ".join(base)
            base = edited(base, 100 * family + copy, 1 + copy % 3 * len(base) // 60)
    texts |= {200: None, 201: "", 202: " \n\t", 203: "One two", 204: "one TWO", 205: "two one", 206: "é É", 207: "é é",
              208: " ".join(words(99, 60_000)), 209: " ".join(edited(words(99, 60_000), 1, 900)),
              210: "a a a a a a a a a", 211: "a a a a a"}
    docs = documents(spark, texts).withColumns({"id": F.lit("x"), "digest": F.lit(1), "component": F.lit(2)})
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_classes(docs).collect()}
    assert got == expected_classes(texts)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    base = words(1, 80)
    texts = {i: " ".join(edited(base, i, i % 5)) for i in range(90)}
    expected = expected_classes(texts)
    assert 1 < len({group for _, group, _ in expected.values()}) < 90
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == expected


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None)])
    got = sorted(map(str, near_duplicate_classes(docs).select("doc_id", "component_id", "kept").collect()))
    assert got == sorted(
        2 * ["Row(doc_id=5, component_id=3, kept=False)"] + ["Row(doc_id=3, component_id=3, kept=True)"]
        + ["Row(doc_id=None, component_id=3, kept=False)", "Row(doc_id=None, component_id=None, kept=True)"])
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_classes(docs, percent=60)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 7), (3, 2), (2, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {2: 2, 3: 2}


def expected_without_repeats(texts: dict, least: int = 50) -> dict:
    split = {i: (text or "").split() for i, text in texts.items()}
    first: dict = {}
    for i in sorted(split):
        for at in range(len(split[i]) - least + 1):
            first.setdefault(tuple(split[i][at : at + least]), i)
    kept = {}
    for i, found in split.items():
        gone = {place for at in range(len(found) - least + 1) if first[tuple(found[at : at + least])] < i
                for place in range(at, at + least)}
        kept[i] = ([word for place, word in enumerate(found) if place not in gone], len(gone))
    return kept


def test_a_round_of_components_shuffles_links_three_times(spark, monkeypatch):
    shuffles = []

    def stored(df, name):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return df.localCheckpoint()

    monkeypatch.setattr(components, "stored", stored)
    chain = spark.range(1, 40).selectExpr("id as a", "id - 1 as b")
    assert {r.component for r in connected_components(chain).collect()} == {0}
    assert len(shuffles) > 2 and max(shuffles) <= 3


def test_words_of_joined_texts_have_one_hash_each():
    texts = ["", " \t", "one two One", "\x00 \x1f\x85 a\u00a0b\tc\r\n\x0bd\x0c é", "ab ba aab aba " * 9_000, "x" * 70_000]
    hashes, starts = hash_text("\n".join(texts).encode())
    found = [word for text in texts for word in words_of(text)]
    pairs = set(zip(hashes.tolist(), found, strict=True))
    assert len(set(hashes.tolist())) == len(set(found)) == len(pairs)
    data = "\n".join(texts).encode()
    assert all(data.startswith(word, start) for word, start in zip(found, starts.tolist(), strict=True))


def test_passages_do_not_run_on_into_the_next_text(spark):
    passage = words(5, 70)
    texts = {1: " ".join(passage), 2: " ".join(passage[:40]), 3: " ".join(passage[40:]), 4: " ".join(passage[:49]),
             5: " ".join(passage[:50])}
    got = {r.doc_id: r.repeated_words for r in drop_repeated_passages(documents(spark, texts).coalesce(1)).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 50}


def test_only_texts_with_repetitions_are_rewritten(spark):
    plan = drop_repeated_passages(documents(spark, {1: "a"}))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"cut\(CASE WHEN isnotnull\(starts", plan)


def test_repeated_passages_match_brute_force(spark):
    passage, other = words(1, 50), words(2, 120)
    texts = {1: [*words(10, 30), *passage, *words(11, 30)], 2: [*words(12, 5), *passage], 3: [*passage[:49], *words(13, 90)],
             4: [*other, *words(14, 7), *other], 5: [*words(15, 80), *other[20:100], *words(16, 80), *passage],
             6: other, 7: ["a"] * 300, 8: ["a"] * 120, 9: words(17, 40_000), 10: words(17, 40_000)[500:]}
    texts = {i: " ".join(text) for i, text in texts.items()} | {11: None, 12: "", 13: "few words"}
    docs = documents(spark, texts).withColumns({"starts": F.lit(0), "id": F.lit("x"), "row": F.lit(1)})
    result = drop_repeated_passages(docs)
    got = {r.doc_id: ((r.text or "").split(), r.repeated_words) for r in result.collect()}
    assert got == expected_without_repeats(texts)
    assert result.columns == [*docs.columns, "repeated_words"]
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_in_other_partitions_count(spark):
    passage = words(1, 60)
    texts = {i: " ".join([*words(100 + i, 20), *passage]) for i in range(40)}
    earlier = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        got = {r.doc_id: r.repeated_words for r in drop_repeated_passages(documents(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", earlier)
    assert got == {i: 60 if i else 0 for i in texts}


def test_text_around_a_removed_passage_is_unchanged(spark):
    passage = " ".join(words(1, 55))
    texts = {1: passage, 2: f"  First line,\n\tsecond.\n{passage}\nLast  line. ", 3: "Left\n alone "}
    got = {r.doc_id: r.text for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert got == {1: passage, 2: "  First line,\n\tsecond.\nLast  line. ", 3: "Left\n alone "}


def test_texts_are_cut_once_when_the_result_is_filtered(spark):
    texts = {1: " ".join(words(1, 80)), 2: " ".join(words(1, 80)), 3: " ".join(words(2, 80))}
    result = drop_repeated_passages(documents(spark, texts)).filter("text != ''")
    assert result._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id for r in result.collect()} == {1, 3}
