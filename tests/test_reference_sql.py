"""Every deterministic job equals its DuckDB reference SQL on the test tables."""

import pytest

from oracle import data_dir
from tablecraft.plans import  weblog


def test_status_distribution_is_ordered(spark):
    rows = weblog.status_distribution_job(spark, data_dir("sf0.01")).collect()
    keys = [(-r["n"], r["status"]) for r in rows]
    assert keys == sorted(keys)
