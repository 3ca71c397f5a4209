"""Periodic runs against a search of every start and period; texts are made up."""

import hashlib
import random

import pytest

from tablecraft.llm import periodic_runs


def every_run(words):
    """Runs by definition: try each period and each start."""
    out = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(6, 4 * p) and not any(
                all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, p)
            ):
                out.append((start, end - start, p))
            start = end - p + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def texts(n, seed):
    dice = random.Random(seed)
    out = [None, "", " \n", "one", "a " * 5, "a " * 6, "a b " * 2000, "é x " * 9 + "\x1f"]
    for _ in range(n):
        words = []
        for _ in range(dice.randint(1, 6)):
            unit = dice.choices("ab" if dice.random() < 0.5 else "abcdefgh", k=dice.randint(1, 9))
            words += unit * dice.randint(1, 7) + unit[: dice.randint(0, len(unit))]
        out.append(dice.choice([" ", "\n", "\t "]).join(words))
    return out


@pytest.mark.parametrize("block", [periodic_runs.BLOCK_CHARS, 40])
def test_search_equals_all_starts_and_periods(block, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_CHARS", block)
    for text, (words, runs) in zip(cases := texts(1500, 3), periodic_runs.search(cases), strict=True):
        if text is None or len(text) < 2000:
            assert [tuple(r) for r in runs.tolist()] == every_run(words), text
        else:
            assert runs.tolist() == [[0, 4000, 2]]


def test_report_runs_and_collapse(spark):
    rows = [(i % 50 or None, t, "x") for i, t in enumerate(texts(100, 4))]  # ids repeat, some are null
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    expected, kept = [], []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 2000 else [(0, len(words), 2)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        figures = (*best, best[1] * 1000 // best[2]) if best else (None,) * 4
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        expected.append((i, len(runs), *figures, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest()))
        kept.append((i, left.decode() if runs else text, "x"))
    order = lambda found: sorted(map(repr, map(tuple, found)))
    assert order(periodic_runs.report(docs).collect()) == order(expected)
    shorter = periodic_runs.collapse(docs)
    assert shorter.columns == docs.columns and order(shorter.collect()) == order(kept)
    assert periodic_runs.runs(docs).count() == sum(r[1] for r in expected)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert [f(empty).count() for f in (periodic_runs.report, periodic_runs.runs, periodic_runs.collapse)] == [0, 0, 0]
