"""Mixing sources to target weights, to the word.

Every document gets a fixed pseudo-random key.  Sorted by key, each source is a
shuffled deck; the mix takes the deck as often as it fits in the source's budget,
then as many documents from its top as the rest of the budget holds, and cuts the
last one at the exact word.

The sort is never carried out whole.  Keys are spread evenly, so equal ranges of
keys hold equal shares of a source: sizes are summed by range, a running sum over
the ranges finds the one where the budget ends, and only that range is sorted.
The outcome is one key per source, which every document is compared with; texts
are not shuffled.  The keys depend on ids and texts alone, so reruns agree.

Null ids, texts and sources are values of their own, a null text has no words, and
documents without words are never taken.  Rows that repeat whole have the same key
and share what the mix takes of them evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.corpus import WHITE_SPACE, count_words, read_table, stored, unpack

RANGE_BITS = 10  # 1024 ranges of keys in each source


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code-point order, null last, take the ``weights`` in turn.  All
    words are shared by weight, but no source gives more than ``max_epochs``
    times its size; what it can't give is shared among the others by weight.

    The shares are then ``least(cap, level * weight)`` for one level.  With the
    sources ordered by ``cap / weight``, the level that results if exactly the
    first ``k`` are full is greatest at the right ``k``."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.select("source", "source_size", weight.alias("weight"), (F.lit(float(max_epochs)) * F.col("source_size")).alias("cap"))
    by_fullness = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    levelled = capped.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def source_cuts(sized: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Per source its target, how often it is taken whole (``epochs``), and the
    key where the last round ends: of the ``at_cut`` words there, ``part`` are taken."""
    ranges = stored(sized.groupBy("source", F.shiftright("key", 63 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    def ending(frame: DataFrame, order: str, name: str) -> DataFrame:
        """The row of each source within which the running sum reaches ``rest``."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size")
        return frame.withColumn(name, before).where((F.col(name) < F.col("rest")) & (F.col("rest") <= F.col(name) + F.col("size")))

    def with_source(left: DataFrame, right: DataFrame, how: str, also: str | None = None) -> DataFrame:
        right = right.withColumnsRenamed({c: f"_{c}" for c in ("source", also) if c})
        match = F.col("source").eqNullSafe(F.col("_source"))
        return left.join(right, match & (F.col(also) == F.col(f"_{also}")) if also else match, how).drop("_source", f"_{also}")

    last_range = ending(with_source(ranges, budgets.select("source", "rest"), "inner"), "range", "before").select("source", "range", "rest", "before")
    keys = with_source(sized.withColumn("range", F.shiftright("key", 63 - RANGE_BITS)), last_range, "inner", "range")
    keys = keys.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first(F.col("rest") - F.col("before")).alias("rest"))
    cut = ending(keys, "key", "before").select("source", F.col("key").alias("cut"), F.col("size").alias("at_cut"), (F.col("rest") - F.col("before")).alias("part"))
    return with_source(budgets.drop("rest"), cut, "left")


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, the source's ``target``
    and ``taken``: how many words the mix takes of the document, repeats
    counted.  Columns of ``docs`` with these names are replaced."""
    key = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text)), 1)
    rows = docs.select(F.col(source).alias("source"), key.alias("key"), count_words(F.col(text)).alias("size"), F.struct(*docs.columns).alias("row"))
    cuts = stored(source_cuts(stored(rows.drop("row"), "mix-sizes"), weights, max_epochs), "mix-cuts").withColumnRenamed("source", "_source")
    last_round = (
        F.when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"), F.round(F.col("size") * F.col("part") / F.col("at_cut")).cast("long"))
        .otherwise(0)
    )
    mixed = rows.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("taken", F.col("size") * F.col("epochs") + last_round)
    return unpack(mixed, docs.columns, "size", "source_size", "target", "taken")


def first_words(text, count):
    """The text up to the end of its word number ``count``."""
    pieces = F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={WHITE_SPACE})")
    return F.array_join(F.slice(pieces, 1, count), "")


def mixed_corpus(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by
    ``epoch`` from 1; the one where a source's budget ends is cut there.  A column of
    ``docs`` named ``epoch`` is replaced, all others stay as they are."""
    keys = {name: options.pop(name, name) for name in ("source", "doc_id")}
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("body"), *(F.col(c).alias(name) for name, c in keys.items()))
    mixed = mix_sources(whole, text="body", **options).where("taken > 0")
    rounds = mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = (F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    cut = F.when(left < F.col("size"), first_words(F.col("body"), left)).otherwise(F.col("body"))
    own = [c for c in docs.columns if c.lower() != "epoch"]
    return rounds.select(*(cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in own), "epoch")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighing 1, 2 and
    3 in turn and repeated at most three times."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
