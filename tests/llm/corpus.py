"""Made-up texts for the corpus operators."""

from __future__ import annotations

import random


def words(seed: int, count: int, vocabulary: int = 5_000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def edited(text: list[str], seed: int, changes: int) -> list[str]:
    draw, out = random.Random(seed), list(text)
    for place in draw.sample(range(len(out)), changes):
        out[place] = f"changed{seed}x{place}"
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: dict[int | None, str | None] | list[tuple]):
    """A documents table from ids and texts."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, text, "en", f"s{(i or 0) % 3}", None if text is None else len(text)) for i, text in pairs], SCHEMA)
