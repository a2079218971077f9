"""Reading corpus tables, and shared-storage copies of intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import scratch_path
from waybill.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: the lineage ends
    there, and a lost executor costs no recomputation of what led to it.
    Unlike a checkpoint the copy is compressed and can be read by column."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+"), lambda w: w != "")


def count_words(text: Column) -> Column:
    """The number of words of a text, from the number of breaks between them."""
    pieces = F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+")
    blank_ends = (pieces[0] == "").cast("long") + ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("long")
    return F.size(pieces).cast("long") - blank_ends


def text_id(text: Column) -> Column:
    """A 64-bit fingerprint that equal texts share; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def unpack(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The ``columns`` packed in the struct ``row``, then the ``added`` ones; an
    added column replaces one of the same name."""
    names = [c for c in columns if c.lower() not in {a.lower() for a in added}]
    return df.select(*(F.col("row")[c].alias(c) for c in names), *added)


def repeated_keys(rows: DataFrame, key: str, count: Column) -> DataFrame:
    """The distinct values of the long column ``key`` whose ``count`` adds up to
    more than 1, to be joined with ``rows`` again.

    They are grouped by the negated key, so the join has to deal out both of its
    sides itself.  Only such joins are split by adaptive execution, which a key that
    a large share of the rows has in common needs."""
    totals = rows.groupBy((-F.col(key)).alias("negated")).agg(count.alias("n")).where("n > 1")
    return totals.select((-F.col("negated")).alias(key))
