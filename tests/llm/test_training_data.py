"""Mixing, packing and token counts: budgets, conflicts and exact round trips."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from latewatch.llm.jobs import packed_sequences
from latewatch.llm.sequence_packing import pack_sequences
from latewatch.llm.source_mixing import mix_sources, mixing_plan
from latewatch.llm.token_counts import apply_edits, build_tree, edit_tree, encoding, index_tokens
from tests.llm.corpus import SCHEMA, documents, edited, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, " ".join(words(i, 20)), "en", source, 0) for i, source in enumerate(["a"] * 800 + ["b"] * 150 + [None] * 50)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"epoch": F.lit(9), "whole": F.lit("x"), "of": F.lit(1)})


def test_mix_keeps_everything_within_the_repetition_limit(spark, sources):
    plan = {r.source: r for r in mixing_plan(sources, max_repeats=2.5).collect()}
    assert plan["a"].repeats == pytest.approx(1) and plan[None].repeats == pytest.approx(2.5, rel=1e-3)
    assert sum(r.weight for r in plan.values()) == pytest.approx(1)
    stream = mix_sources(sources, max_repeats=2.5, block_tokens=5_000)
    rows = stream.collect()
    reads = Counter(r.doc_id for r in rows)
    assert set(reads) == set(range(1_000)) and max(reads.values()) <= 3
    got = Counter(r.source for r in rows)
    assert all(got[s] == pytest.approx(plan[s].repeats * n, abs=2) for s, n in (("a", 800), ("b", 150), (None, 50)))
    assert stream.columns == [c for c in sources.columns if c != "epoch"] + ["epoch", "block", "position"]
    shares = defaultdict(list)
    for r in rows:
        shares[r.block].append(r.source == "a")
    assert all(abs(sum(x) / len(x) - got["a"] / len(rows)) < 0.12 for x in shares.values())


def test_mix_reaches_a_target_entropy(sources):
    weights = [r.weight for r in mixing_plan(sources, target_entropy=0.9, max_repeats=100).collect()]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-4)


def test_mix_of_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(documents(spark, [(1, None), (2, ""), (None, "a b"), (None, "a b")])).count() >= 4
    assert mix_sources(documents(spark, [(1, None), (2, "")])).count() == 2


def test_packing_loses_no_word_and_keeps_its_rules(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(words(i, draw.choice([3, 20, 90, 250])))) for i in range(400)]
    texts += [(1_000, "x\n" + "  y" * 950), (1_001, None), (1_002, " "), (None, "no id"), *[(2_000 + i, "the same text") for i in range(30)]]
    docs = documents(spark, texts).withColumn("pieces", F.lit(1))
    rows = pack_sequences(docs.coalesce(2), length=100, docs_at_once=150).collect()
    joined = defaultdict(list)
    for row in rows:
        assert row.n_words == sum(p.n_words for p in row.pieces) <= 100
        assert row.doc_ids == [p.doc_id for p in row.pieces]
        assert len({p.text for p in row.pieces}) == len(row.pieces)
        assert max(Counter((p.doc_id or 0) % 3 for p in row.pieces).values()) <= 4
        for p in row.pieces:
            joined[p.doc_id].append((p.first_word, p.text))
    assert {i: "".join(text for _, text in sorted(parts)) for i, parts in joined.items()} == {
        i: text for i, text in texts if text and text.strip()}
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert pack_sequences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    base = words(1, 200)
    copies = {i: " ".join(edited(base, i, 1)) for i in range(6)}
    rows = [*copies.items(), (None, " ".join(edited(base, 99, 1))), *[(100 + i, " ".join(words(100 + i, 200))) for i in range(20)]]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    packed = [row.doc_ids for row in packed_sequences(spark, str(tmp_path)).collect()]
    assert sorted(i or -1 for ids in packed for i in ids) == sorted(i or -1 for i, _ in rows)
    assert all(sum(i is None or i in copies for i in ids) <= 1 for ids in packed)


def test_token_sums_follow_every_edit():
    tokenizer, draw = encoding(RANKS), random.Random(3)
    letters = "ab cd  \n\n\t 12.,'s é　\xa0\x1c!"
    for size in (0, 1, 900, 6_000):
        text = "".join(draw.choice(letters) for _ in range(size))
        tree = build_tree(text, tokenizer)
        for _ in range(25):
            at, removed = draw.randint(0, len(text) + 3), draw.choice([0, 1, 3, 40, 2_000])
            inserted = "".join(draw.choice(letters) for _ in range(draw.choice([0, 1, 2, 30, 9_000])))
            want = text[:at] + inserted + text[at + removed :]
            tree, text, _ = edit_tree(tree, text, at, removed, inserted, tokenizer)
            assert text == want and tree.tokens == len(tokenizer.encode_ordinary(text))


def test_edited_table_equals_a_new_count(spark):
    long = " ".join(words(1, 20_000))
    rows = [(1, long, [(50_000, 3, "new words ")]), (2, None, [(0, 0, "now a text")]), (3, "as it was", None), (None, "", []),
            (3, "as it was", [(3, 99, None)])]
    docs = spark.createDataFrame(rows, "id long, text string, edits array<struct<at: int, removed: int, inserted: string>>")
    got = apply_edits(index_tokens(docs, RANKS), RANKS).collect()
    tokenizer = encoding(RANKS)
    assert all(r.n_tokens == len(tokenizer.encode_ordinary(r.text)) for r in got)
    assert sorted(r.text[:10] for r in got) == sorted([long[:10], "now a text", "as it was", "", "as "])
    assert next(r.encoded_chars for r in got if r.id == 1) < 5_000
