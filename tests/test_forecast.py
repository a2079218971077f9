"""Delivery forecasts: who gets one, their error on later deliveries, and no look ahead."""

from __future__ import annotations

import datetime as _dt

from comparison import duck, sf_dir
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.plans.forecast import run_delivery_forecast
from waybill.sources.tables import Tables

OPEN_SQL = """
WITH e AS (SELECT shard_key, max(created_at) AS last_scan_at, bool_or(lower(trim(status)) IN
  ('shipmentdelivered', 'shipmentlost', 'shipmentrtoconfirmed', 'shipmentrtocompleted', 'pickupcancelled')) AS closed
  FROM tracking_events GROUP BY shard_key)
SELECT sr_id, last_scan_at, service_completion_date FROM e JOIN service_requests ON sr_id = shard_key
WHERE NOT closed AND NOT contains(sr_type, 'RVP')
"""


def test_forecasts_beat_a_constant_and_cover_open_bookings(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.1"))
    rows = run_delivery_forecast(t.service_requests, t.tracking_events, tmp_out).collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted(duck(sf_dir("sf0.1")).sql(OPEN_SQL).fetchall())
    assert all(r.forecast_at >= DEFAULT_RUN.as_of for r in rows)
    assert all(r.is_at_risk == (None if r.promised_at is None else r.forecast_at > r.promised_at) for r in rows)
    errors = spark.read.parquet(f"{tmp_out}/errors").first()
    assert errors.forecasts > 1000 and errors.error_hours < 0.85 * errors.constant_error_hours


def test_later_scans_change_nothing(spark, tmp_out):
    as_of = _dt.datetime(2024, 2, 10, 7, 30)
    t = Tables(spark, sf_dir("sf0.01"))
    known = t.tracking_events.where(F.col("created_at") <= F.lit("2024-02-10 07:30:00").cast("timestamp_ntz"))
    full = run_delivery_forecast(t.service_requests, t.tracking_events, f"{tmp_out}/full", as_of).collect()
    cut = run_delivery_forecast(t.service_requests, known, f"{tmp_out}/cut", as_of).collect()
    assert full and sorted(full) == sorted(cut)


def test_no_deliveries_to_learn_from(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    scans = t.tracking_events.where("status = 'PickupReceived'")
    rows = run_delivery_forecast(t.service_requests, scans, tmp_out).collect()
    assert rows and all(r.forecast_at == DEFAULT_RUN.as_of for r in rows)
    assert run_delivery_forecast(t.service_requests, scans.where("false"), f"{tmp_out}/none").count() == 0
