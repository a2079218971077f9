"""Removal of passages that occur more than once in a corpus.

The corpus is its own reference: every text is looked up in an index of all texts.
This stands in for a greedy relative Lempel-Ziv parse, whose factors follow one
reference place each, while a window counts wherever its copy is.

1. *Index.*  Of each 35-word window, the 8-word phrase with the least hash is
   its anchor; windows with equal words have equal anchors, and neighbouring
   windows mostly share one, so the index has one entry per ten or so words.
   Each hash partition of the index is a reference block.
2. *Candidates.*  What is looked at further in a text are the stretches in which
   the anchor of every window is indexed elsewhere too.  What falls
   outside has no copy anywhere and is not looked at again.
3. *Check.*  Two phrases of a stretch may come from different places, so every
   window of it is looked up whole.  Windows found elsewhere are the
   duplicate spans.

Copies of a whole text are counted per text, and only one of them is parsed.
No step gathers the places of a phrase: counts are summed before they are
shuffled, however common the phrase.  Phrases and windows are compared by
64-bit fingerprints.

Null and empty texts have no words and lose none; rows that repeat whole are
repeated texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table, repeated_keys, stored, text_id, words
from waybill.llm.hashing import sliding_least, text_words, window_hashes

WINDOW = 35
PHRASE = 8


def window_anchors(phrases: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Per window, the least hash among the phrases inside it."""
    return sliding_least(phrases, window - phrase + 1)


def _anchor_rows(window: int, phrase: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, counts = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = text_words(text.as_py())[3]
                if len(found) < window:
                    continue
                phrases = window_hashes(found, phrase)
                anchors = np.unique(window_anchors(phrases, window, phrase))
                phrases.sort()
                ids.append(np.full(len(anchors), key, dtype=np.int64))
                hashes.append(anchors.view(np.int64))
                counts.append(np.searchsorted(phrases, anchors, "right") - np.searchsorted(phrases, anchors))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, hashes, counts)], ["text_id", "anchor", "n"])

    return rows


def _window_rows(window: int, phrase: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, places = [], [], []
            for key, text, indexed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found = text_words(text.as_py())[3]
                anchors = window_anchors(window_hashes(found, phrase), window, phrase)
                elsewhere = np.asarray(indexed.values, dtype=np.int64).view(np.uint64)
                inside = np.flatnonzero(np.isin(anchors, elsewhere))
                ids.append(np.full(len(inside), key, dtype=np.int64))
                hashes.append(window_hashes(found, window)[inside].view(np.int64))
                places.append(inside.astype(np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, hashes, places)], ["text_id", "window", "place"])

    return rows


def repeated_spans(texts: DataFrame, text: str, order: str, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``(text_key, copies, places)`` of every text, given rows with a ``text_key``.

    ``copies`` is the number of rows with that text; ``places`` lists the first
    words (from 0) of its repeated windows, null if it has none or is itself
    repeated, when all its windows are."""
    anchors = stored(texts.select("text_key", text).mapInArrow(_anchor_rows(window, phrase), "text_id LONG, anchor LONG, n LONG"), "anchors")
    factors = anchors.join(repeated_keys(anchors, "anchor", F.sum("n")), "anchor").groupBy("text_id").agg(F.collect_set("anchor").alias("indexed"))
    copies = texts.groupBy(F.col("text_key").alias("text_id")).agg(F.count("*").alias("copies"), F.min(order).alias("first"))
    parsed = (
        texts.join(copies.join(factors, "text_id"), F.col("text_key") == F.col("text_id"))
        .where(F.col("first").isNull() | (F.col(order) <= F.col("first")))
        .select("text_id", text, "indexed")
        .mapInArrow(_window_rows(window, phrase), "text_id LONG, window LONG, place INT")
    )
    again = parsed.join(repeated_keys(parsed, "window", F.count("*")), "window")
    places = again.groupBy("text_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    return copies.join(places, "text_id", "left").select("text_id", "copies", F.when(F.col("copies") == 1, F.col("places")).alias("places"))


def kept_words(found: Column, places: Column, window: int = WINDOW) -> Column:
    """The words left when the windows starting at the sorted ``places`` go.

    Between a window and the next one lies a gap; so do the words before the
    first and after the last."""
    ends = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + window))
    starts = F.concat(places, F.array(F.size(found)))
    gaps = F.filter(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda g: g["b"] > g["a"])
    return F.transform(F.array(found), lambda w: F.flatten(F.transform(gaps, lambda g: F.slice(w, g["a"] + 1, g["b"] - g["a"]))))[0]


def remove_repeated_passages(docs: DataFrame, text: str = "text", order: str = "doc_id", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` with two more columns: ``n_words`` and ``kept``, the words
    outside every repeated window.  ``order`` is any column to tell rows of the
    same text apart; it may be null or repeat.  Columns of ``docs`` named like
    the new ones are replaced."""
    # One shuffle of the texts serves both joins if both need the same columns.
    texts = docs.toDF(*(f"_{c}" for c in docs.columns)).withColumn("text_key", text_id(F.col(f"_{text}")))
    spans = repeated_spans(texts, f"_{text}", f"_{order}", window, phrase)
    found = texts.join(spans, F.col("text_key") == F.col("text_id"), "left").withColumn("found", words(F.col(f"_{text}")))
    kept = (
        F.when(F.size("found") < window, F.col("found"))
        .when(F.col("copies") > 1, F.array().cast("array<string>"))
        .when(F.col("places").isNull(), F.col("found"))
        .otherwise(kept_words(F.col("found"), F.col("places"), window))
    )
    own = [c for c in docs.columns if c.lower() not in ("n_words", "kept")]
    done = found.select(*(f"_{c}" for c in own), F.size("found").cast("long").alias("_n_words"), kept.alias("_kept"))
    return done.toDF(*own, "n_words", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in a repeated passage of 35 words
    or more, and a digest of the words that stay."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    left = remove_repeated_passages(docs)
    return left.select(
        "doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"), F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256")
    )
