"""WARC archives and exact search against plain implementations; all rows are made up."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tablecraft.llm import exact_search, warc


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "<p>é漢 long page\r\n\r\n</p>" * 400
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "x" * 200 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", tricky), (6, "u", "short"), (7, "u", "short")]
    table = spark.createDataFrame([*pages, (None, "u", "no id")], "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "out"), piece_chars=1000)
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 1) if i == 2 else ("response", None))


def test_record_marks_at_the_end_and_repeated_pages(spark, tmp_path):
    mark = "WARC/1.1"
    pages = [(1, mark, "x" * 40 + mark), (2, "http://a/" + mark, mark), (3, "u", ("y" * 92 + mark) * 3), (4, "u", "one" * 50), (4, "u", "two" * 70), (5, "u", "two" * 70)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "out"), piece_chars=100)
    rows = warc.read_archives(spark, str(tmp_path / "out")).collect()
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in rows}
    digest = lambda text: (len(text), hashlib.sha256(text.encode()).hexdigest())
    assert len(rows) == 5 and got[4] in (digest("one" * 50), digest("two" * 70))
    assert {i: got[i] for i in (1, 2, 3, 5)} == {i: digest(t) for i, _, t in pages if i != 4}
    warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 40)) * random.uniform(0.1, 3, size=(300, 1))
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [1.0]), (904, []), (None, [1.0] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = exact_search.top_k(table, F.col("vec_id") % 10 == 0, k=7, query_block=8, vector_block=64).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert own == [(k + 1, i, scores[i]) for k, i in enumerate(best)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in exact_search.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 512 * 1024)]
    assert exact_search.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
