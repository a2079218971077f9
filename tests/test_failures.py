"""Creation-failure reports compared with reference SQL."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.plans import failures as f

SCALES = ["sf0.001", "sf0.01"]

CASES = {
    "flatten_creation_requests": (f.flatten_creation_requests_job, f.FLATTEN_CREATION_REQUESTS_SQL),
    "unresolved_failures": (f.unresolved_failures_job, f.UNRESOLVED_FAILURES_SQL),
    "failure_details": (f.failure_details_job, f.FAILURE_DETAILS_SQL),
    "latest_failures": (f.latest_failures_job, f.LATEST_FAILURES_SQL),
    "pincode_failure_hotspots": (f.pincode_failure_hotspots_job, f.PINCODE_FAILURE_HOTSPOTS_SQL),
    "failure_recovery_rates": (f.failure_recovery_rates_job, f.FAILURE_RECOVERY_RATES_SQL),
    "daily_failure_partitions": (f.daily_failure_partitions_job, f.DAILY_FAILURE_PARTITIONS_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = sf_dir(scale)
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0
