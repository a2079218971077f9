"""Risk model held-out quality, and the daily run's manifest."""

from __future__ import annotations

import datetime as _dt

import pytest
from comparison import normalized_rows, sf_dir
from pyspark.sql import functions as F

from waybill.plans import daily_run, risk
from waybill.sources.tables import Tables


def _auc(pairs: list[tuple[float, int]]) -> float:
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_beats_chance_on_held_out_bookings(spark, scale):
    t = Tables(spark, sf_dir(scale))
    features = risk.booking_features(t.service_requests, t.tracking_events, t.shipments).where(F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64("sr_id"), F.lit(5)) == 0
    weights, prior = risk.fit(features.where(~held_out))
    test = features.where(held_out)
    scored = risk.score(test, weights, prior).join(test.select("sr_id", "label"), "sr_id").collect()
    assert len(scored) == test.count()
    assert _auc([(r.rto_score, r.label) for r in scored]) > 0.6


def test_risk_scores_cover_open_bookings(spark):
    root = sf_dir("sf0.01")
    t = Tables(spark, root)
    features = risk.booking_features(t.service_requests, t.tracking_events, t.shipments)
    open_ids = {r.sr_id for r in features.where(F.col("label").isNull()).select("sr_id").collect()}
    scores = risk.rto_risk_scores_job(spark, root).collect()
    assert {r.sr_id for r in scores} == open_ids
    assert all(0.0 < r.rto_score < 1.0 for r in scores)


def test_daily_run_manifest_and_rerun(spark, tmp_out):
    root = sf_dir("sf0.01")
    first = normalized_rows(daily_run.daily_report_run(spark, root, tmp_out).collect())
    again = normalized_rows(daily_run.daily_report_run(spark, root, tmp_out).collect())
    expected = normalized_rows(daily_run.manifest_expectation(spark, root).collect())
    assert first == again == expected
    assert len(first) == 7
    billing = spark.read.option("header", "true").csv(f"{tmp_out}/run_id=run-20240301/billing_report")
    assert billing.columns[0] == "Tracking ID" and billing.count() == dict((r[0], r[1]) for r in first)["billing_report"]


def test_params_follow_reference_time():
    p = daily_run.params_for(_dt.datetime(2024, 3, 1, 12), "r")
    assert p.failure_day == _dt.date(2024, 2, 29) and p.push_day == _dt.date(2024, 2, 29)
