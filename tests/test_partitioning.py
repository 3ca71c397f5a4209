"""Results do not depend on how the raw lines are partitioned."""

import pytest

from oracle import data_dir
from tablecraft.plans import corpus, meter, ratings, stars, weblog
from tablecraft.sources.tables import read_raw

JOBS = [
    ("weblog_lines", lambda df: weblog.top_hosts(weblog.parse_access_log(df), 10)),
    ("weblog_lines", lambda df: weblog.numbered_requests(weblog.parse_access_log(df))),
    ("weblog_lines", lambda df: weblog.late_requests(weblog.parse_access_log(df))),
    ("weblog_lines", lambda df: weblog.sample_requests(weblog.parse_access_log(df))),
    ("corpus_lines", lambda df: corpus.corpus_word_report(df)),
    ("meter_lines", lambda df: meter.reading_gaps(meter.parse_meter(df))),
    ("meter_lines", lambda df: meter.weekly_habits(meter.parse_meter(df))),
    ("star_lines", lambda df: stars.densest(stars.parse_points(df))),
    ("star_lines", lambda df: stars.farthest_pair_of(stars.parse_points(df))),
    ("rating_lines", lambda df: ratings.rating_strings_by_user(ratings.parse_ratings(df))),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table, job", JOBS, ids=[f"{t}-{i}" for i, (t, _) in enumerate(JOBS)])
def test_same_result_for_any_partitioning(spark, table, job):
    lines = read_raw(spark, data_dir("odd"), table, spread=False)
    assert _rows(job(lines.coalesce(1))) == _rows(job(lines.repartition(7)))
