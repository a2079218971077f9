"""The command line runs a report and the day's run end to end."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from waybill.__main__ import main

REPO = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))


def _run(*args: str) -> dict | list:
    out = subprocess.run(
        [sys.executable, "-m", "waybill", *args], cwd=REPO, capture_output=True, text=True, timeout=600, check=True
    ).stdout
    return json.loads(out.strip().splitlines()[-1])


# Lines made up for the test: a padded ID, its repeat, a pasted header, one without an ID.
SHEET = """ T1 ,SR1,M1,1704067200000,"lost, found"
 T1 ,SR1,M1,1704067200000,"lost, found"
tracking_id,sr_id,merchant_reference_id,creation_date,status
,,M3,,
T2,SR2,M2,1704067200000,delivered
"""


@pytest.mark.parametrize(("kind", "keys"), [("status_update", ["T1", "T2"]), ("dispatch", ["SR1", "SR2"]), ("mark_delivered", ["T1", "T2"])])
def test_sheet_to_outbox(spark, tmp_out, kind, keys):
    with open(f"{tmp_out}/sheet.csv", "w") as f:
        f.write(SHEET)
    for _ in range(2):  # a rerun replaces what the first run wrote
        main(["sheet", kind, f"{tmp_out}/sheet.csv", "--out", tmp_out, "--run-id", "r1"])
    sent = spark.read.parquet(f"{tmp_out}/outbox").collect()
    assert sorted(r["key"] for r in sent) == keys
    assert {r["run_id"] for r in sent} == {"r1"}
    if kind == "status_update":
        assert {json.loads(r["body"])["shipments"]["status"] for r in sent} == {"lost, found", "delivered"}
    assert spark.read.parquet(f"{tmp_out}/ledger").where("outcome = 'invalid_line'").count() == 2
