"""Similarity join of texts on their word 5-grams, by MinHash banding.

Two texts are linked if the Jaccard similarity of their sets of 5-grams reaches the
threshold.  The sets' MinHash values are cut into bands; texts that agree in a whole
band are candidates.  The number of bands is chosen so that a pair right at the
threshold is a candidate with the target probability, and every candidate pair is then
verified on the full sets.

Texts with equal sets form one class, which is compared once, however many copies it
has.  Where many different texts agree in a band, they are dealt into blocks of bounded
size and each task compares two blocks.  A pair is counted only in the first band it
agrees in.  What leaves a task is a count and one edge per text, never the pairs, and
the groups are the connected components of these edges.

Words are taken as they are.  A text of under five words has one n-gram, all its words;
null texts and those without words are linked to nothing.  A group is named by its least
document id (null if it has none); rows that repeat whole are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.llm.corpus import read_table, repeated_keys, stored, text_id
from waybill.llm.hashing import mix, multipliers, text_words, window_hashes
from waybill.operators.graph import connected_components

GRAM = 5
THRESHOLD = 0.8
RECALL = 0.9995
MAX_HASHES = 100
BLOCK = 256  # texts of a block; a task compares two
SLICE = 4096  # n-grams compared at once


def choose_bands(threshold: float, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most rows per band, and so the fewest candidates,
    with which a pair at the threshold is found with probability ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        agree = threshold**rows
        bands = 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return best


def grams(text: str | None, size: int = GRAM) -> np.ndarray:
    """The distinct n-grams of a text, hashed and sorted."""
    words = text_words(text)[3]
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band."""
    factors = multipliers(10, 11)[: bands * rows, None]
    least = np.min([np.min(mix(found[i : i + SLICE]) * factors, axis=1) for i in range(0, len(found), SLICE)], axis=0)
    return window_hashes(least, rows)[::rows]


def _signatures(bands: int, rows: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, signed = [], []
            for text in batch.column(2):
                found = grams(text.as_py())
                sets.append(int(mix(np.sum(mix(found), keepdims=True)).view(np.int64)[0]) if len(found) else None)
                signed.append(signature(found, bands, rows).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.int64()), pa.array(signed, pa.list_(pa.int64()))], schema=schema)

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times[column] > 1
    number = np.cumsum(times > 1) - 1
    column, owners = number[column[common]], owners[common]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, int(number[-1]) + 1, SLICE):
        part = slice(*np.searchsorted(column, (first, first + SLICE)))
        held = np.zeros((len(sets), SLICE), dtype=np.float32)
        held[owners[part], column[part] - first] = 1
        total += held @ held.T
    return total


def _compare(threshold: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        band, low, high = (key[i].as_py() for i in (0, 2, 3))
        ids, keep = np.unique(table["set_id"].to_numpy(), return_index=True)
        table = table.take(keep)
        sets = [grams(t.as_py()) for t in table["body"]]
        signed = np.array(table["bands"].to_pylist(), dtype=np.int64).reshape(len(ids), -1)
        parts, copies = table["part"].to_numpy(), table["copies"].to_numpy()
        common, sizes = shared_counts(sets), np.array(list(map(len, sets)))
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= parts[:, None] != parts
        for earlier in range(band):
            linked &= signed[:, earlier, None] != signed[:, earlier]
        least = np.arange(len(ids))
        while True:  # every text takes the least label among its links
            lower = np.minimum(least, np.min(np.where(linked, least, len(ids)), axis=1))
            if np.array_equal(lower, least):
                break
            least = lower
        some = linked.any(axis=1)
        return pa.table({"set_id": ids[some], "links": (linked @ copies)[some].astype(np.int64), "peer": ids[least[some]]})

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``(doc_id, text_id, class_id, n_links)`` for every row of ``docs``: its group,
    and the number of other rows it is linked to.  ``text_id`` tells rows of the same
    id apart."""
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_id(F.col(text)).alias("text_id"), F.col(text).alias("body"))
    kind = texts.select("doc_id", "text_id", F.lit(None).cast("long").alias("set_id"), F.lit(None).cast("array<long>").alias("bands")).schema
    signed = stored(texts.mapInArrow(_signatures(bands, rows, to_arrow_schema(kind)), kind), "signatures")
    classes = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("text_id", "doc_id", "bands")).alias("one"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    classes = stored(classes, "text-classes")

    member = classes.select("set_id", "copies", F.col("one.text_id").alias("text_id"), F.col("one.doc_id").alias("doc_id"), F.col("one.bands").alias("bands"))
    agreed = classes.select("set_id", F.posexplode("one.bands").alias("band", "value")).select("set_id", "band", F.xxhash64("band", "value").alias("bucket"))
    candidates = stored(agreed.join(repeated_keys(agreed, "bucket", F.count("*")), "bucket"), "candidates")
    # A bucket whose members all agree in an earlier band too has no new pair.
    spread = [F.min(F.col("bands")[i]) == F.max(F.col("bands")[i]) for i in range(bands)]
    buckets = candidates.join(member.select("set_id", "bands"), "set_id").groupBy((-F.col("bucket")).alias("negated"), "band").agg(F.count("*").alias("n"), F.array(*spread).alias("same"))
    buckets = buckets.where(~F.exists(F.slice("same", 1, F.col("band")), lambda same: same) | (F.col("band") == 0))
    buckets = buckets.select((-F.col("negated")).alias("bucket"), F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    places = (
        candidates.select("set_id", "bucket", "band")
        .join(buckets, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("band", "bucket", "part", "parts")).alias("places"))
    )
    needed = member.join(places, "set_id").withColumnsRenamed({"text_id": "_text_id", "doc_id": "_doc_id"})
    bodies = texts.join(needed, (F.col("text_id") == F.col("_text_id")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    spread_out = bodies.select("set_id", "copies", "bands", "body", F.explode("places").alias("at")).select("*", "at.*")
    spread_out = spread_out.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    compared = spread_out.groupBy("band", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).applyInArrow(
        _compare(threshold), "set_id LONG, links LONG, peer LONG"
    )
    compared = stored(compared, "links")

    groups = connected_components(compared.select(F.col("set_id").alias("src"), F.col("peer").alias("dst")))
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    grouped = classes.select("set_id", "first_id", "copies").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = grouped.join(names, "component").select("set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_id", "set_id").join(named, "set_id", "left").select(
        "doc_id",
        "text_id",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group: the one with the least id.  Documents without
    words stay, rows without an id stay if their whole group has none."""
    found = near_duplicates(docs, doc_id, text, **options)
    stay = found.where(F.col("class_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("_id"), text_id(F.col(text)).alias("_text"))
    kept = rows.join(stay, F.col("_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text") == F.col("_text_id"))).dropDuplicates(["_id", "_text"])
    return kept.select("row.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its group of near copies and its number of links."""
    return near_duplicates(read_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")
