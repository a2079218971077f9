"""Neighbours, runs and medians within hot keys, against plain Python."""

from __future__ import annotations

import random
import statistics
from itertools import groupby

from pyspark.sql import functions as F

from waybill.operators.aggregates import exact_median
from waybill.operators.sequence import runs_within_key, with_previous


def _rows(seed: int = 5) -> list[tuple]:
    """One key holds most rows; values repeat within and across the buckets of ten."""
    rng = random.Random(seed)
    return [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.choice(["x", "x", "x", "y", None]) if i % 60 > 30 else "x") for i in range(500)]


def _by_key(rows):
    keys = sorted({r[0] for r in rows}, key=str)
    return {k: [r for r in rows if r[0] == k] for k in keys}


def test_previous_row_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key STRING, at INT, value STRING").repartition(4)
    got = {r["at"]: r["previous"] for r in with_previous(df, "key", ["at"], F.floor(F.col("at") / 10), ["at", "value"]).collect()}
    for own in _by_key(rows).values():
        assert got[own[0][1]] is None
        assert all(tuple(got[b[1]]) == a[1:] for a, b in zip(own, own[1:]))


def test_runs_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key STRING, at INT, value STRING").repartition(4)
    found = runs_within_key(df, "key", ["at"], F.floor(F.col("at") / 10), F.col("value")).collect()
    for key, own in _by_key(rows).items():
        runs = [list(g) for _, g in groupby(own, key=lambda r: r[2])]
        want = [(i + 1, run[0][1], len(run), runs[i + 1][0][1] if i + 1 < len(runs) else None) for i, run in enumerate(runs)]
        got = sorted((r["run"], r["at"], r["rows"], r["next"]["at"] if r["next"] else None) for r in found if r["key"] == key)
        assert got == want


def test_exact_median_by_bins(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([3, 3, 7, 250, rng.randrange(10**6)])) for k in range(30) for _ in range(k + 1)]
    df = spark.createDataFrame(rows, "k INT, v BIGINT")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", 100).collect()}
    assert got == {k: statistics.median(v for x, v in rows if x == k) for k in range(30)}
