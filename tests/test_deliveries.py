"""Two deliveries compared by numbers of copies equal a plain count."""

from collections import Counter

from tablecraft.operators.relational import delivery_changes


def test_repeated_and_null_records(spark):
    old = [("a", 1), ("a", 1), ("a", 1), ("b", None), (None, None), ("gone", 2)]
    new = [("a", 1), ("b", None), ("b", None), (None, None), ("A", 1)]
    frames = [spark.createDataFrame(rows, "host string, bytes bigint") for rows in (old, new)]
    o, n = Counter(old), Counter(new)
    expected = {(*r, min(o[r], n[r]), max(n[r] - o[r], 0), max(o[r] - n[r], 0)) for r in o | n}
    got = delivery_changes(*frames, ["host", "bytes"]).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    swapped = delivery_changes(*frames[::-1], ["host", "bytes"]).collect()
    assert {(*r[:3], r["removed"], r["added"]) for r in swapped} == expected
