"""Rule-based document filter kept as a ledger of failure bits.

Each rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a named set of rules, so a new policy,
or the question what a rule costs, needs only the stored bits and no text.
Everything is column expressions: texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 8

#: Rules in the order of their bits; each holds for a document that fails.
#: Appending a rule leaves the stored bits of earlier ones valid.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the filter: documents that fail any of ``rules`` are rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of 8 words that occur at least twice in the text."""

    def covered(places: Column) -> Column:
        spans = F.transform(places, lambda place, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span)

    def repeated(ordered: Column) -> Column:
        return F.sort_array(F.filter(F.transform(ordered, lambda run, i: F.when(
            (run["run"] == F.get(ordered, i - 1)["run"]) | (run["run"] == F.get(ordered, i + 1)["run"]), run["place"])),
            lambda place: place.isNotNull()))

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            _let(_let(ordered, repeated), covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    runs = _let(hashes, lambda each: F.transform(
        F.sequence(F.lit(1), F.size(each) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(each, i, WINDOW))))
    return F.when(F.size(words) > WINDOW, _let(runs, count)).otherwise(F.lit(0).cast("long"))


def rule_ledger(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and failure bits of every document, one row per row of ``docs``.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines`` (with a word in them),
    ``n_capitals`` (A-Z) and ``failures``, a BIGINT with one bit per rule.
    Words are runs of characters other than space and tab to carriage return.
    A null or empty text measures 0 throughout and so has too few words.
    Texts are read whole; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def characters(value: Column, among: str) -> Column:
        return (F.length(value) - F.length(F.translate(value, among, ""))).cast("long")

    measured = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .select("id", text.alias("text"), words.alias("words"), lines.alias("lines"))
        .select(
            F.col("id").alias(id_column),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            characters(F.col("text"), "#*$%&|<>").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            characters(F.col("text"), capitals).alias("n_capitals"))
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def rule_costs(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, failed_alone``.

    ``failed_alone`` counts the documents that the policy would keep without
    that rule.  Only counts per distinct failure pattern are shuffled.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(
        F.count("*").alias("documents"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
        for i, name in enumerate(RULES) if name in policy.rules]))
    return (
        patterns.select("bits", "documents", rules.alias("of"))
        .groupBy("of.rule").agg(
            F.coalesce(F.sum(F.when(F.expr("bits & of.bit != 0"), F.col("documents"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.expr("bits = of.bit"), F.col("documents"))), F.lit(0)).alias("failed_alone"))
    )


def filter_report(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with the verdicts of the base rules and of ``policy``."""
    return rule_ledger(docs).withColumns({"base_failed": ~passes(BASE), "kept": passes(policy) & passes(BASE)})
