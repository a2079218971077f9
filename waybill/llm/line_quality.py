"""Quality rules from lines that many documents of a host share.

Menus, banners and legal notes repeat across the pages of a host.  Lines are
normalised and hashed, the documents that hold each are counted by host, and lines
above the limit are removed; a document of which too little is left is rejected.
Documents that are too short or repeat themselves are rejected first.

Only hashes are shuffled for the counts, each line of a text once with the number of
its copies, and summed before that; a host or line with a third of all rows stays
spread out.

Null texts are empty and fail for shortness, a null host is a host of its own, and
every row counts as a document; rows that repeat whole get the same result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table, text_id, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def filled_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def line_hashes(text: Column) -> Column:
    """One hash per line with a word, equal for lines that differ in case, digits or
    white space only.  The text is normalised as a whole, then cut."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", "")
    return F.transform(F.filter(F.split(plain, "\n"), lambda line: line != ""), lambda line: F.xxhash64(line))


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of windows twice as long, from those ``step`` apart."""
    count = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, step + 1, count), lambda a, b: F.xxhash64(a, b))


def _neighbours(items: Column, each) -> Column:
    count = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, count), F.slice(items, 2, count), each)


def with_repeated_words(df: DataFrame, found: str, name: str) -> DataFrame:
    """Count the words of the array ``found`` that lie in an 8-word window which
    the array holds twice or more."""
    hashed = df.withColumn("windows_1", F.transform(found, lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("windows_2", _joined(F.col("windows_1"), 1)).withColumn("windows_4", _joined(F.col("windows_2"), 2)).withColumn("windows_8", _joined(F.col("windows_4"), 4))
    ordered = F.sort_array(F.transform("windows_8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = lambda s: F.flatten(_neighbours(s, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    places = F.sort_array(F.array_distinct(F.transform(F.array(ordered), again)[0]))
    covered = lambda p: F.aggregate(_neighbours(p, lambda a, b: F.least(F.lit(WINDOW), b - a)), F.lit(WINDOW), lambda total, n: total + n)
    count = F.when(F.size(F.array_distinct("windows_8")) < F.size("windows_8"), F.transform(F.array(places), covered)[0]).otherwise(0)
    return hashed.withColumn(name, count.cast("long")).drop("windows_1", "windows_2", "windows_4", "windows_8")


def score_lines(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_documents: int = 100,
    min_left_percent: int = 50,
) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``frequent`` (hashes of its lines
    that more than ``max_documents`` documents of the host hold), ``n_removed`` (their
    words) and ``kept``: false if the base rules fail or under
    ``min_left_percent`` of the words are left.  Columns of the same name are
    replaced."""
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "frequent", "n_removed", "base_failed", "kept")
    # Own names start with an underscore until the end, so none clashes and Spark drops
    # those nobody asks for, long texts above all, before the join.
    own = docs.toDF(*(f"_{c}" for c in docs.columns))
    rows = own.select("*", F.col(f"_{host}").alias("host"), text_id(F.col(f"_{text}")).alias("text_id"), F.coalesce(F.col(f"_{text}"), F.lit("")).alias("body"))
    held = rows.select("host", "text_id", F.explode(F.array_distinct(line_hashes(F.col("body")))).alias("line")).groupBy("host", "text_id", "line").agg(F.count("*").alias("copies"))
    held = held.where("copies > 0")  # always true; both uses of the counts stay equal, so Spark makes them once
    frequent = held.groupBy(F.col("host").alias("at_host"), F.col("line").alias("at_line")).agg(F.sum("copies").alias("documents")).where(F.col("documents") > max_documents)
    removed = (
        held.join(frequent, F.col("host").eqNullSafe(F.col("at_host")) & (F.col("line") == F.col("at_line")))
        .groupBy(F.col("host").alias("at_host"), F.col("text_id").alias("at_text"))
        .agg(F.collect_set("line").alias("frequent"))
    )
    counted = with_repeated_words(rows.withColumn("found", words(F.col("body"))), "found", "n_repeat_words").select(
        *own.columns,
        "host",
        "text_id",
        line_hashes(F.col("body")).alias("lines"),
        F.transform(filled_lines(F.col("body")), lambda x: F.size(words(x))).alias("sizes"),
        F.size("found").cast("long").alias("n_words"),
        F.length(F.array_join("found", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.transform(F.array(filled_lines(F.col("body"))), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    gone = F.zip_with("lines", "sizes", lambda line, n: F.when(F.array_contains("frequent", line), n).otherwise(0))
    judged = (
        counted.join(removed, F.col("host").eqNullSafe(F.col("at_host")) & (F.col("text_id") == F.col("at_text")), "left")
        .withColumn("frequent", F.coalesce("frequent", F.array().cast("array<bigint>")))
        .withColumn("n_removed", F.aggregate(gone, F.lit(0).cast("long"), lambda total, n: total + n))
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (100 * (F.col("n_words") - F.col("n_removed")) >= min_left_percent * F.col("n_words")))
    )
    return judged.select(*(F.col(f"_{c}").alias(c) for c in docs.columns if c.lower() not in added), *added)


def clean_lines(docs: DataFrame, host: str = "source", text: str = "text", **limits) -> DataFrame:
    """The documents that are kept, without the lines above the limit."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(host).alias("host"), F.col(text).alias("body"))
    scored = score_lines(whole, "host", "body", **limits).where("kept")
    left = F.filter(F.split("body", "\n"), lambda line: ~F.arrays_overlap("frequent", line_hashes(line)))
    clean = F.when(F.col("n_removed") > 0, F.array_join(left, "\n")).otherwise(F.col("body"))
    return scored.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    scored = score_lines(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed")
