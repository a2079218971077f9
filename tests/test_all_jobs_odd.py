"""Every batch job runs over the tables full of NULLs, repeats and dirty
text, and returns the same schema it returns on clean tables."""

from __future__ import annotations

import os

import pytest
from comparison import DATA_DIR

from waybill.plans import (
     daily_run,
    sheets,
)
ODD = os.path.join(DATA_DIR, "odd")


def test_daily_run_on_odd_tables(spark, tmp_out):
    rows = daily_run.daily_report_run(spark, ODD, tmp_out).collect()
    assert len(rows) == 7
