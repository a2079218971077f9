"""Shared fixtures: one local Spark session and folders for output."""

from __future__ import annotations

import tempfile

import pytest

from waybill.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="waybill-ckpt-", dir="/tmp")
    session = build_session(
        "local[4]",
        "waybill-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoint,
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="waybill-warehouse-", dir="/tmp"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="waybill-out-", dir="/tmp")
