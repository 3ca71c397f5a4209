"""Queries without an exact answer, checked against their stated bounds on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tablecraft.plans import corpus, weblog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = weblog.distinct_hosts_job(spark, base).first()["n"]
    est = weblog.approx_distinct_hosts_job(spark, base).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    assert weblog.approx_distinct_hosts_job(spark, base).first()["estimate"] == est
    exact = corpus.vocabulary_size_job(spark, base).first()["n"]
    est = corpus.approx_vocabulary_size_job(spark, base).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_sample_size_and_repeats(spark, scale):
    base = data_dir(scale)
    n = weblog.request_count_job(spark, base).first()["n"]
    sample = weblog.sample_log_lines_job(spark, base)
    rows = sample.count()
    assert abs(rows - 0.8 * n) <= 5 * math.sqrt(0.8 * n) + 5
    assert sample.groupBy("line_id").count().agg(F.max("count")).first()[0] <= 12
    requests = weblog.load_requests(spark, base).select("line_id", "host", "request", "status")
    assert sample.join(requests, ["line_id", "host", "request", "status"], "left_anti").count() == 0
    again = weblog.sample_log_lines_job(spark, base)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in sample.collect())


def test_host_sample_is_exact_size_and_stable(spark):
    base = data_dir("sf0.01")
    hosts = [r["host"] for r in weblog.sample_hosts_job(spark, base).collect()]
    total = weblog.distinct_hosts_job(spark, base).first()["n"]
    assert len(hosts) == len(set(hosts)) == min(100, total)
    known = {r["host"] for r in weblog.load_requests(spark, base).select("host").distinct().collect()}
    assert set(hosts) <= known
    assert sorted(hosts) == sorted(r["host"] for r in weblog.sample_hosts_job(spark, base).collect())
