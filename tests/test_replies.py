"""Command outcomes from replies, and reruns of the tables they are recorded in."""

from __future__ import annotations

import pytest
from waybill.sources.sinks import write_ledger, write_outbox


@pytest.mark.parametrize("write, by", [(write_outbox, "kind"), (write_ledger, "outcome")])
def test_rerun_leaves_nothing_stale_and_jobs_keep_their_rows(spark, tmp_out, write, by):
    rows = lambda *kinds: spark.createDataFrame([("r", k, f"key-{k}") for k in kinds], f"run_id STRING, {by} STRING, key STRING")
    write(rows("a", "b"), tmp_out, "r", "one")
    write(rows("a"), tmp_out, "r", "two")
    write(rows("b"), tmp_out, "r", "one")
    assert sorted((r.job, r[by]) for r in spark.read.parquet(tmp_out).collect()) == [("one", "b"), ("two", "a")]
    write(rows("b").where("false"), tmp_out, "r", "one")
    assert [r.job for r in spark.read.parquet(tmp_out).collect()] == ["two"]
