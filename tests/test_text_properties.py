"""Property tests: the text helpers agree with plain Python on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waybill.functions.text import attribute_marker, blob_attribute, contains_any

MARKER = attribute_marker("vendor_tracking_id")
PIECES = st.sampled_from([MARKER, '"', "A1", "x", "{", "}", ",", "é", " ", MARKER[:10], "vendor_tracking_id"])
TEXTS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


def expected_attribute(text: str | None) -> str | None:
    if text is None or MARKER not in text:
        return None
    rest = text.rsplit(MARKER, 1)[1]
    return rest.split('"', 1)[0] if '"' in rest else None


@settings(max_examples=15, deadline=None)
@given(texts=TEXTS)
def test_blob_attribute_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t STRING")
    got = [r.v for r in df.select(blob_attribute(F.col("t"), "vendor_tracking_id").alias("v")).collect()]
    assert got == [expected_attribute(t) for t in texts] + [None]


@settings(max_examples=15, deadline=None)
@given(texts=TEXTS)
def test_contains_any_matches_python(spark, texts):
    needles = ["A1", "x{"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t STRING")
    got = [r.v for r in df.select(contains_any(F.col("t"), needles).alias("v")).collect()]
    assert got == [any(n in t for n in needles) for t in texts] + [False]
