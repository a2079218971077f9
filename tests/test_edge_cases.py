"""Small hand-built rows for the decisions that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from waybill.functions.json import attribute_map, has_key, is_json_object, sorted_distinct_joined
from waybill.functions.payload import command_id, json_body
from waybill.functions.status import direction, normalize_status, seller_type
from waybill.functions.text import attribute_marker, blob_attribute
from waybill.functions.time import epoch_millis, ntz, relative_day_range, service_time
from waybill.operators.aggregates import count_distinct_by, distinct_ignore_case, latest_row
from waybill.operators.filters import mismatch, not_in_ignore_case
from waybill.operators.flatten import flatten_request
from waybill.operators.graph import connected_components
from waybill.operators.joins import anti_join
from waybill.operators.sequence import position_within_key
from waybill.operators.sets import symmetric_difference
from waybill.plans.history import scan_sessions

TS = "timestamp_ntz"


def test_blob_attribute_last_occurrence_missing_and_truncated(spark):
    vt = attribute_marker("vendor_tracking_id")
    rows = [
        ("twice", '{"attributes":[' + vt + 'A1"},' + vt + 'A2"}]}'),
        ("missing", '{"attributes":[]}'),
        ("truncated", '{"attributes":[' + vt + "A3"),
        ("null", None),
    ]
    got = {r.k: r.v for r in spark.createDataFrame(rows, "k STRING, b STRING").select("k", blob_attribute(F.col("b"), "vendor_tracking_id").alias("v")).collect()}
    assert got == {"twice": "A2", "missing": None, "truncated": None, "null": None}


def test_attribute_map_last_name_wins(spark):
    df = spark.createDataFrame([('{"attributes":[{"name":"a","value":"1"},{"name":"b","value":"2"},{"name":"a","value":"3"},{"value":"x"}]}',)], "j STRING")
    m = df.select(attribute_map(F.from_json("j", "attributes ARRAY<STRUCT<name: STRING, value: STRING>>")["attributes"]).alias("m")).first().m
    assert m == {"a": "3", "b": "2"}


def test_json_validity_and_key_presence(spark):
    df = spark.createDataFrame([('{"statusCode":null}',), ('{"a":1}',), ("[1]",), ("<html>",), ('{"a":',), (None,)], "j STRING")
    got = [(r.o, r.k) for r in df.select(is_json_object("j").alias("o"), has_key("j", "statusCode").alias("k")).collect()]
    assert got == [(True, True), (True, False), (False, False), (False, False), (False, False), (False, False)]


def test_status_vocabulary(spark):
    rows = [("OutForPickupEvent", "NONFA_RVP_DIRECT"), ("OutForPickupEvent", "NONFA_FORWARD"), ("InScanAtHub", "FA_RVP_HANDOVER"),
            ("InScanAtHub", None), ("PickupCancel", "X"), ("shipmentdelivered", "X"), (None, "X"), ("ShipmentRvpCompleted", "X")]
    df = spark.createDataFrame(rows, "s STRING, t STRING")
    got = [r.n for r in df.select(normalize_status(F.col("s"), direction(F.col("t"))).alias("n")).collect()]
    assert got == ["out_for_pickup", "pickup_out_for_pickup", "return_received", "received", "pickup_cancelled", "Created", "Created", "return_delivered"]


def test_seller_type_is_a_literal_prefix(spark):
    df = spark.createDataFrame([("FA_FORWARD",), ("FAX_FORWARD",), ("NONFA_FA_",), (None,)], "t STRING")
    assert [r.s for r in df.select(seller_type(F.col("t")).alias("s")).collect()] == ["FBF", "NFBF", "NFBF", "NFBF"]


def test_case_insensitive_exclusion_and_null_safe_mismatch(spark):
    df = spark.createDataFrame([("SHIPMENTDELIVERED", "a", "a"), ("Created", None, None), ("Created", "a", None)], "s STRING, x STRING, y STRING")
    got = [(r.keep, r.diff) for r in df.select(not_in_ignore_case(F.col("s"), ["ShipmentDelivered"]).alias("keep"), mismatch(F.col("x"), F.col("y")).alias("diff")).collect()]
    assert got == [(False, False), (True, False), (True, True)]


def test_relative_day_window_bounds(spark):
    as_of = _dt.datetime(2024, 3, 1, 12)
    times = ["2024-02-22 23:59:59", "2024-02-23 00:00:00", "2024-02-29 23:59:59", "2024-03-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t STRING").select(F.col("t").cast(TS).alias("t"))
    assert [r.k for r in df.select(relative_day_range(F.col("t"), as_of, 7, 1).alias("k")).collect()] == [False, True, True, False]


def test_service_time_and_epoch_millis(spark):
    row = spark.range(1).select(service_time(_dt.datetime(2024, 3, 1, 12)).alias("t"), epoch_millis(ntz(_dt.datetime(2024, 3, 1, 12))).alias("ms")).first()
    assert row.t == "2024-03-01T17:30:00+05:30" and row.ms == 1709294400000


def test_json_body_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([("k\"1", None)], "a STRING, b STRING")
    body = df.select(json_body(F.struct(F.col("b").alias("z"), F.col("a").alias("a"))).alias("j")).first().j
    assert body == '{"z":null,"a":"k\\"1"}' and json.loads(body) == {"z": None, "a": 'k"1'}


def test_command_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a|b",)], "k STRING")
    first = [r.c for r in df.select(command_id("kind", F.col("k"), "run").alias("c")).collect()]
    again = [r.c for r in df.select(command_id("kind", F.col("k"), "run").alias("c")).collect()]
    assert first == again and len(set(first)) == 3


def test_payment_types_sorted_distinct(spark):
    df = spark.createDataFrame([(["UPI", "COD", "UPI", None],), ([],), (None,)], "a ARRAY<STRING>")
    assert [r.p for r in df.select(sorted_distinct_joined(F.col("a")).alias("p")).collect()] == ["COD;UPI", None, None]


def _detail(leg: str, tracking_id: str, fulfillment: str) -> dict:
    return {
        "service_leg": leg, "shipment": {"tracking_id": tracking_id, "client_reference_id": "CR"},
        "service_data": {"fulfillment_type": fulfillment, "source": {"location_code": "L1", "seller_location_id": "S1", "address": {"pincode": "111"}},
                         "destination": {"location_code": "L2", "address": {"pincode": "222"}},
                         "return_location": {"location_code": "L3", "seller_location_id": "S3", "address": {"pincode": "333"}}},
    }


def test_flatten_two_services_two_details_and_corrupt(spark):
    detail = _detail
    request = {"client_name": "C2", "services": [
        {"service_code": "PICKUP", "service_details": [detail("FORWARD", "T1", "fbf"), detail("REVERSE", "T1", "nfbf")]},
        {"service_code": "RETURN", "service_details": [detail("FORWARD", "OTHER", "FBF")]},
    ]}
    df = spark.createDataFrame([(1, json.dumps(request)), (2, '{"client_name":"C2","services":[{'), (3, None), (4, '{"services":[]}')], "id INT, client_request STRING")
    rows = flatten_request(df, keep=["id"]).orderBy("service_index", "detail_index").collect()
    assert [(r.id, r.service_index, r.detail_index) for r in rows] == [(1, 0, 0), (1, 0, 1), (1, 1, 0)]
    assert [r.source_location_code for r in rows] == ["L1", "S1", "S1"]
    assert [r.destination_pincode for r in rows] == ["222", "L2", "222"]
    assert [r.return_location_code for r in rows] == ["L3", "S3", "S3"]


def test_distinct_ignore_case_keeps_binary_first(spark):
    df = spark.createDataFrame([("abc", 1), ("ABC", 1), ("Abc", 1), ("abc", 2)], "s STRING, n INT")
    assert sorted(tuple(r) for r in distinct_ignore_case(df).collect()) == [("ABC", 1), ("abc", 2)]


def test_latest_row_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("k", "2024-01-01 00:00:00", 1, "a"), ("k", "2024-01-01 00:00:00", 2, "b"), ("k", None, 3, "c")], "k STRING, t STRING, id INT, s STRING")
    df = df.withColumn("t", F.col("t").cast(TS))
    assert latest_row(df, "k", ["t", "id"]).first().s == "b"


def test_anti_join_ignores_null_keys(spark):
    left = spark.createDataFrame([("a",), ("b",)], "k STRING")
    right = spark.createDataFrame([("a",), (None,)], "k STRING")
    assert [r.k for r in anti_join(left, right, "k").collect()] == ["b"]


def test_symmetric_difference_tags_sides(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k STRING")
    b = spark.createDataFrame([("y",), (" y",)], "k STRING")
    assert sorted(tuple(r) for r in symmetric_difference(a, b, "k", "left", "right").collect()) == [(" y", "right"), ("x", "left")]


def test_position_within_key_matches_row_number_with_a_hot_key(spark):
    rng = random.Random(7)
    base = _dt.datetime(2024, 1, 1)
    rows = [("hot", base + _dt.timedelta(minutes=rng.randrange(0, 5000)), i) for i in range(3000)]
    rows += [(f"k{i % 40}", base + _dt.timedelta(minutes=rng.randrange(0, 5000)), 10_000 + i) for i in range(400)]
    rows += [("ties", base, 20_000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "key STRING, created_at TIMESTAMP_NTZ, id INT")
    got = position_within_key(df, "key", ["created_at", "id"], F.date_trunc("hour", "created_at"))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy("created_at", "id")))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_scan_sessions_gap_of_exactly_a_day_keeps_the_session(spark):
    t0 = _dt.datetime(2024, 1, 1, 10)
    rows = [(1, "k", t0), (1, "k", t0), (2, "k", t0 + _dt.timedelta(hours=24)), (3, "k", t0 + _dt.timedelta(hours=48, seconds=1)),
            (4, "k", t0 + _dt.timedelta(hours=48, seconds=1)), (5, "j", None)]
    df = spark.createDataFrame(rows, "id BIGINT, shard_key STRING, time TIMESTAMP_NTZ")
    got = sorted((r.session_start, r.session_end, r.scans) for r in scan_sessions(df).collect())
    assert got == [(t0, t0 + _dt.timedelta(hours=24), 2), (t0 + _dt.timedelta(hours=48, seconds=1), t0 + _dt.timedelta(hours=48, seconds=1), 2)]


def test_count_distinct_by_ignores_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", None)], "k STRING, v INT")
    assert sorted(tuple(r) for r in count_distinct_by(df, ["k"], "v", "n").collect()) == [("a", 2)]


def test_connected_components_on_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("s000", f"s{i:03d}") for i in range(1, 30)]
    df = spark.createDataFrame(chain[::-1] + star, "src STRING, dst STRING")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(61))
    assert all(got[f"s{i:03d}"] == "s000" for i in range(30))


def test_json_lines_keep_corrupt_text(spark, tmp_out):
    from waybill.sources.tables import read_json_lines

    path = f"{tmp_out}/requests.jsonl"
    # Made-up request lines, one of them cut off.
    with open(path, "w") as fh:
        fh.write('{"client_name":"C2","services":[]}\n{"client_name":"C3",\n')
    rows = read_json_lines(spark, path, "client_name STRING, services ARRAY<STRING>").collect()
    assert [(r.client_name, r._corrupt_record) for r in rows] == [("C2", None), (None, '{"client_name":"C3",')]


def test_key_list_and_semi_join(spark):
    from waybill.operators.joins import semi_join
    from waybill.sources.tables import key_list

    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k STRING, n INT")
    assert sorted(r.n for r in semi_join(df, key_list(spark, ["a", "c", "z"]), "k", "key").collect()) == [1, 3]


def test_join_fields_template_and_shift(spark):
    from waybill.functions.text import fill_template, join_fields
    from waybill.functions.time import shift_time

    df = spark.createDataFrame([("a", None, "T1", _dt.datetime(2024, 3, 1, 12, 30))], "x STRING, y STRING, k STRING, t TIMESTAMP_NTZ")
    row = df.select(
        join_fields([F.col("x"), F.col("y")], ",").alias("strict"),
        join_fields([F.col("x"), F.col("y")], ",", skip_nulls=True).alias("loose"),
        fill_template("/shipments/%s/update_status", F.col("k")).alias("path"),
        shift_time(F.col("t"), days=-7, truncate_to_day=True).alias("week_ago"),
        shift_time(F.col("t"), hours=5, minutes=30).alias("later"),
    ).first()
    assert row.strict is None and row.loose == "a" and row.path == "/shipments/T1/update_status"
    assert row.week_ago == _dt.datetime(2024, 2, 23) and row.later == _dt.datetime(2024, 3, 1, 18, 0)


def test_sorted_report(spark, tmp_out):
    from waybill.sources.sinks import write_report

    df = spark.createDataFrame([("b", 2), ("a", 10), ("a", 9)], "k STRING, n INT")
    write_report(df.coalesce(1), f"{tmp_out}/sorted", sort_by=["k", "n"])
    back = spark.read.option("header", "true").csv(f"{tmp_out}/sorted").collect()
    assert [(r.k, r.n) for r in back] == [("a", "10"), ("a", "9"), ("b", "2")]


def test_general_operators(spark):
    from waybill.functions.text import null_if_blank, split_field
    from waybill.functions.time import format_day_key, seconds_between
    from waybill.operators.aggregates import count_at_least, count_by
    from waybill.operators.filters import drop_header_rows, filter_prefix, filter_time_range, filter_values, matches_any
    from waybill.operators.joins import delete_matching, left_join_where
    from waybill.operators.sets import difference, union_distinct

    rows = [("a", "PA-1", 0, "2024-01-01 00:00:00"), ("b", "PB-2", 16, "2024-01-15 23:59:59"), ("c", None, 1, "2024-01-16 00:00:00"), ("tracking_id", "PA-3", 0, None)]
    df = spark.createDataFrame(rows, "k STRING, g STRING, flags INT, t STRING").withColumn("t", F.col("t").cast(TS))
    assert sorted(r.k for r in filter_values(df, include={"flags": [0, 16]}, exclude={"g": ["PB-2"]}).collect()) == ["a", "tracking_id"]
    in_range = filter_time_range(df, "t", _dt.datetime(2024, 1, 1), _dt.datetime(2024, 1, 15, 23, 59, 59))
    assert sorted(r.k for r in in_range.collect()) == ["a", "b"]
    assert [r.k for r in filter_time_range(df, "t", _dt.datetime(2024, 1, 16)).collect()] == ["c"]
    assert sorted(r.k for r in filter_prefix(df, "g", "PA").collect()) == ["a", "tracking_id"]
    assert sorted(r.k for r in drop_header_rows(df, "k", "tracking_id").collect()) == ["a", "b", "c"]
    assert sorted(r.k for r in df.where(matches_any(["k", "g"], ["b,PB"])).collect()) == ["b"]

    other = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "k STRING, v STRING")
    joined = left_join_where(df.select("k"), other, "k", F.col("v") != "y")
    assert sorted((r.k, r.v) for r in joined.collect()) == [("a", "x"), ("b", "z"), ("c", None), ("tracking_id", None)]
    assert sorted(r.k for r in delete_matching(other, spark.createDataFrame([("a", "x")], "k STRING, v STRING"), ["k", "v"]).collect()) == ["a", "b"]
    assert sorted(tuple(r) for r in count_by(other, ["k"]).collect()) == [("a", 2), ("b", 1)]
    assert [r.k for r in count_at_least(other, ["k"], 2).collect()] == ["a"]
    assert sorted(tuple(r) for r in union_distinct([other, other]).collect()) == sorted(tuple(r) for r in other.collect())
    assert [r.k for r in difference(df.select("k"), other.select("k"), "k").orderBy("k").collect()] == ["c", "tracking_id"]

    t = spark.createDataFrame([("a|b|c", "  ", _dt.datetime(2024, 3, 1, 12), _dt.datetime(2024, 3, 1, 11, 59, 58, 500000))], "s STRING, w STRING, x TIMESTAMP_NTZ, y TIMESTAMP_NTZ")
    r = t.select(split_field(F.col("s"), "|", 2).alias("f"), null_if_blank(F.col("w")).alias("n"), format_day_key(F.col("x")).alias("d"),
                 seconds_between(F.col("x"), F.col("y")).alias("sec")).first()
    assert (r.f, r.n, r.d, r.sec) == ("b", None, "20240301", 1)


def test_time_helpers_ignore_the_session_time_zone(spark):
    from waybill.functions.time import hours_between

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(_dt.datetime(2024, 3, 10, 1, 0), _dt.datetime(2024, 3, 10, 4, 0, 0, 500000))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
        row = df.select(
            hours_between(F.col("b"), F.col("a")).alias("h"),
            epoch_millis(ntz(_dt.datetime(2024, 3, 1, 12))).alias("ms"),
            service_time(_dt.datetime(2024, 3, 1, 12)).alias("t"),
        ).first()
        assert abs(row.h - (3 * 3600 + 0.5) / 3600) < 1e-9
        assert row.ms == 1709294400000 and row.t == "2024-03-01T17:30:00+05:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_matching_latest_and_first(spark):
    from waybill.operators.joins import latest_matching

    rows = [("k", 1, "2024-01-01 00:00:00", "A", "x"), ("k", 2, "2024-01-02 00:00:00", "A", None), ("k", 3, "2024-01-03 00:00:00", "B", "z"),
            ("k", 4, "2024-01-02 00:00:00", "A", "y")]
    df = spark.createDataFrame(rows, "k STRING, id INT, t STRING, s STRING, loc STRING").withColumn("t", F.col("t").cast(TS))
    spec = {"a": (F.col("s") == "A", ["id", "loc"]), "c": (F.col("s") == "C", ["id"])}
    latest = latest_matching(df, "k", ["t", "id"], spec, extra=[F.count(F.lit(1)).alias("n")]).first()
    first = latest_matching(df, "k", ["t", "id"], spec, pick="first").first()
    assert (latest.a_id, latest.a_loc, latest.c_id, latest.n) == (4, "y", None, 4)
    assert (first.a_id, first.a_loc) == (1, "x")
