"""Mix sources at tempered weights, as a stream of blocks that each hold every source's share.

A source with a share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``.  An exponent of 1 keeps the sources as they are, 0 makes
them equal.  The exponent is searched so that the mix reaches a target
entropy, or as far as a repetition limit allows.  The largest source is read
once and smaller ones more often, so no document is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from latewatch.llm.stored import stored

_SECTIONS = 64
_BUCKETS = 4096


def _mix_exponent(shares: DataFrame, target_entropy: float | None, max_repeats: float) -> float:
    """The largest exponent that reaches the entropy, but none under which a source is read over ``max_repeats`` times.

    Each pass evaluates 65 exponents at once and narrows the interval to one
    64th, so that three jobs over the table of sources find it.
    """
    low, high = 0.0, 1.0
    for _ in range(3):
        tried = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        weights = shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent")).withColumn(
            "weight", F.pow("share", "exponent"))
        measured = weights.groupBy("exponent").agg(
            (F.log(F.sum("weight")) - F.sum(F.col("weight") * F.log("weight")) / F.sum("weight")).alias("entropy"),
            F.pow(F.max("share") / F.min("share"), 1 - F.col("exponent")).alias("repeats")).orderBy("exponent").collect()
        # Entropy and repeats both fall as the exponent grows.
        fitting = [row.exponent for row in measured if row.repeats <= max_repeats * (1 + 1e-9)]
        floor = min(fitting, default=1.0)
        wanted = [row.exponent for row in measured if target_entropy is None or row.entropy >= target_entropy]
        best = max(floor, max(wanted, default=floor) if target_entropy is not None else floor)
        step = (high - low) / _SECTIONS
        low, high = max(0.0, best - step), min(1.0, best + step)
    return best


def mixing_plan(
    docs: DataFrame, *, source_column: str = "source", text_column: str = "text",
    target_entropy: float | None = None, max_repeats: float = 2.0,
) -> DataFrame:
    """Per source: ``source, tokens, share, weight`` and ``repeats``, how often its tokens are read.

    ``target_entropy`` is in nats over the weights; without one, the mix is
    made as even as ``max_repeats`` allows.  Documents without a source form
    a source of their own; sources without a word are read once.  A token is
    a word here.
    """
    tokens = F.size(F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), r"[ \t-\r]+"), ""))
    totals = stored(
        docs.select(F.col(source_column).alias("source"), tokens.cast("long").alias("tokens"))
        .groupBy("source").agg(F.sum("tokens").alias("tokens")),
        "source_tokens",
    )
    total = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("tokens") / F.lit(total))
    counted = shares.filter("tokens > 0")
    exponent = _mix_exponent(counted, target_entropy, max_repeats) if counted.take(1) else 1.0
    largest, norm = counted.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    return shares.withColumns({
        "weight": F.when(F.col("tokens") > 0, F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)).otherwise(0.0),
        "repeats": F.when(F.col("tokens") > 0, F.pow(F.lit(largest or 1.0) / F.col("share"), F.lit(1 - exponent))).otherwise(1.0),
    })


def mix_sources(
    docs: DataFrame, *, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
    target_entropy: float | None = None, max_repeats: float = 2.0, block_tokens: int = 5_000_000, seed: int = 0,
) -> DataFrame:
    """``docs`` as a training stream at the plan's weights.

    Returns the rows and columns of ``docs``, each row at least once, plus
    ``epoch`` (which reading of its source), ``block`` and ``position`` (its
    place in the stream, 0 to 1); they replace columns of those names.  Each
    source is read in a new random order per epoch.  Its last reading stops
    when its token budget is used up, to within a 4096th of its tokens or one
    document.  Positions advance through every source at the same pace, so
    each block of the stream has all sources in proportion.

    Null and empty texts keep their rows.  Identical rows share one place.
    """
    plan = stored(
        mixing_plan(docs, source_column=source_column, text_column=text_column, target_entropy=target_entropy,
                    max_repeats=max_repeats),
        "mixing_plan",
    )
    tokens = F.size(F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), r"[ \t-\r]+"), "")).cast("long")
    place = F.pmod(F.xxhash64(F.lit(seed), "last", "id"), F.lit(1 << 40))
    whole = F.floor("repeats").cast("int")

    # Where in the order of a source's last, partial reading its budget ends.
    amounts = (
        docs.select(F.col(source_column).alias("source"), F.col(id_column).alias("id"), tokens.alias("amount"))
        .join(plan.select(F.col("source").alias("name"), whole.alias("last")), F.expr("source <=> name"))
        .groupBy("source", F.floor(place / F.lit((1 << 40) // _BUCKETS)).alias("bucket")).agg(F.sum("amount").alias("amount"))
    )
    running = Window.partitionBy("source").orderBy("bucket")
    ends = (
        amounts.withColumn("before", F.sum("amount").over(running) - F.col("amount"))
        .join(plan.select(F.col("source").alias("name"), (F.col("tokens") * (F.col("repeats") - whole)).alias("budget")),
              F.expr("source <=> name"))
        .filter("before + amount / 2 < budget").groupBy("source").agg(F.max("bucket").alias("last_bucket"))
    )
    budgets = stored(
        plan.join(ends.withColumnRenamed("source", "name"), F.expr("source <=> name"), "left")
        .select(F.col("source").alias("of"), whole.alias("whole"), "repeats", F.coalesce("last_bucket", F.lit(-1)).alias("last_bucket")),
        "budgets",
    )
    stream_tokens = plan.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 1
    blocks = max(1, round(stream_tokens / block_tokens))

    spread = F.pmod(F.xxhash64(F.lit(seed), "epoch", "id"), F.lit(1 << 40))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    return (
        rows.join(budgets, F.expr("source <=> of"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
        .withColumn("within", spread)
        .filter((F.col("epoch") < F.col("whole"))
                | (F.floor(F.col("within") / F.lit((1 << 40) // _BUCKETS)) <= F.col("last_bucket")))
        .withColumn("position", F.least(
            F.lit(1 - 1e-12), (F.col("epoch") + F.col("within") / F.lit(float(1 << 40))) / F.greatest("repeats", "whole")))
        .withColumn("block", F.floor(F.col("position") * blocks).cast("int"))
        .repartition("block").sortWithinPartitions("block", "position")
        .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("epoch", "block", "position")],
                "epoch", "block", "position")
    )
