"""Streaming jobs: any batching and a restart give the batch result exactly once."""

import uuid

from pyspark.sql import functions as F

from oracle import data_dir
from tablecraft.plans import corpus, meter, weblog
from tablecraft.sources.tables import read_raw
from tablecraft.streaming.corpus import word_counts_stream
from tablecraft.streaming.meter import daily_usage_stream
from tablecraft.streaming.weblog import ingest_access_log_stream, status_counts_stream


def _write_chunks(spark, table, base, folder, chunks):
    """Write the table as ``chunks`` files in line_id order, returning the file paths in order."""
    df = read_raw(spark, base, table, spread=False)
    bounds = df.approxQuantile("line_id", [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(chunks):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("line_id") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("line_id") < edges[i + 1])
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, folder):
    """Copy written chunk files into the watched folder (each becomes one new file)."""
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_stream_restarts_without_loss_or_duplicates(spark, tmp_path):
    base = data_dir("sf0.01")
    chunks = _write_chunks(spark, "weblog_lines", base, str(tmp_path / "chunks"), 4)
    watched = str(tmp_path / "watched")
    job = f"ingest-{uuid.uuid4().hex[:6]}"
    _feed(spark, chunks[:2], watched)
    first = ingest_access_log_stream(spark, watched, files_per_batch=1, job=job)
    _feed(spark, chunks[2:], watched)
    again = ingest_access_log_stream(spark, watched, files_per_batch=1, job=job)
    rerun = ingest_access_log_stream(spark, watched, files_per_batch=1, job=job)
    batch = weblog.parse_access_log(read_raw(spark, base, "weblog_lines"))
    assert first.count() < again.count()
    assert _rows(again) == _rows(batch) == _rows(rerun)


def test_status_and_word_streams_equal_batch(spark, tmp_path):
    base = data_dir("sf0.01")
    for table, stream, batch_fn, key in [
        ("weblog_lines", status_counts_stream, lambda b: weblog.status_distribution(weblog.load_requests(spark, b)), "status"),
        ("corpus_lines", word_counts_stream, lambda b: corpus.word_counts(corpus.load_lines(spark, b)), "word"),
    ]:
        chunks = _write_chunks(spark, table, base, str(tmp_path / f"{table}-chunks"), 3)
        watched = str(tmp_path / f"{table}-watched")
        job = f"{table}-{uuid.uuid4().hex[:6]}"
        _feed(spark, chunks[:1], watched)
        stream(spark, watched, files_per_batch=1, job=job)
        _feed(spark, chunks[1:], watched)
        got = stream(spark, watched, files_per_batch=1, job=job)
        assert _rows(got.select(key, "n")) == _rows(batch_fn(base).select(key, "n"))


def test_meter_stream_handles_late_and_resent_readings(spark, tmp_path):
    base = data_dir("odd")
    chunks = _write_chunks(spark, "meter_lines", base, str(tmp_path / "chunks"), 3)
    watched = str(tmp_path / "watched")
    job = f"meter-{uuid.uuid4().hex[:6]}"
    # the chunks arrive newest first, so every day's readings come late
    _feed(spark, chunks[::-1][:2], watched)
    daily_usage_stream(spark, watched, files_per_batch=1, job=job)
    _feed(spark, chunks[::-1][2:], watched)
    got = {(r["meter_id"], r["day"]): r["usage"] for r in daily_usage_stream(spark, watched, 1, job).collect()}
    want = {(r["meter_id"], r["day"]): r["usage"] for r in meter.daily_usage(meter.load_readings(spark, base)).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))
