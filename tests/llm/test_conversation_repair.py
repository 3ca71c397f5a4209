"""Conversation repair against every possible list of edits; all chat turns are made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from tablecraft.llm import conversation_repair

ORDER = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"
INSERTED = {(): 0, ("user",): 3, ("assistant",): 3, ("user", "assistant"): 6, ("assistant", "user"): 6}


def marked(rows):
    """Rows in order with whether they must go and whether they are cut off."""
    seen, out = set(), []
    for role, text in rows:
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(rows):
    """Least cost and first audit over all edits, with the lines they leave."""
    ways = {"": [(0, "", ())]}  # by initials so far: cost, audit, lines
    ends = []
    for role, text, fault in [*rows, (None, None, "end")]:
        found = {}
        for initials, group in ways.items():
            for (cost, audit, lines), (extra, price) in itertools.product(group, INSERTED.items()):
                here = initials + "".join(r[0] for r in extra)
                start = (cost + price, audit + "I" * len(extra), lines + tuple(f"{r}:" for r in extra))
                if fault == "end":
                    if ORDER.fullmatch(here):
                        ends.append(start)
                    continue
                found.setdefault(here, []).append((start[0] + 4, start[1] + "D", start[2]))
                if fault not in ("blank", "duplicate"):
                    stay = 3 * (fault == "truncated")
                    found.setdefault(here + (role[:1] or "-"), []).append((start[0] + stay, start[1] + "K", start[2] + (f"{role}:{text}",)))
                    for new in ("user", "assistant"):
                        way = (start[0] + stay + 3, start[1] + "R", start[2] + (f"{new}:{text}",))
                        found.setdefault(here + new[0], []).append(way)
        # only lines that can still become a conversation matter, and of each sequence of roles the best audit
        ways = {k: [min(v)] for k, v in found.items() if re.fullmatch(r"s?(ua)*u?", k)}
    return min(ends)


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    faults = marked([(role or "", text or "") for _, role, text in rows])
    cost, audit, lines = cheapest(faults)
    turns = [t for t, _, _ in rows if t is not None]
    counts = [sum(f == kind for _, _, f in faults) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(faults))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(n, longest, seed):
    dice = random.Random(seed)
    out = {}
    for conv in range(n):
        roles = dice.choice([["user", "assistant"], ["system", "user", "assistant"], ["user", "tool", "assistant", None, ""]])
        texts = ["Yes.", "No!", "cut o", " \n", "", None, "é?", "Sure. "] + [f"text {i}." for i in range(8)]
        rows = []
        for turn in range(dice.randint(1, longest)):
            rows.append((dice.choice([turn, turn, turn * 2, None]), dice.choice(roles), dice.choice(texts)))
            if dice.random() < 0.15:
                rows.append(rows[-1])
        out[conv] = rows
    return out


@pytest.mark.parametrize("block_rows", [conversation_repair.BLOCK_ROWS, 3, 1])
def test_report_equals_all_edits(spark, block_rows):
    cases = conversations(120, 9, 5)
    rows = [(conv, *row, "x") for conv, rows in cases.items() for row in rows]
    # the extra column has the name of an output
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.report(turns, block_rows).collect()}
    assert found == {conv: expected(rows) for conv, rows in cases.items()}


def test_long_conversation_is_cut_into_blocks(spark):
    rows = [(7, i, "user" if i % 5 else "assistant", f"turn {i}.") for i in range(600)] + [(None, 0, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {tuple(r) for r in conversation_repair.report(turns).collect()}
    assert {tuple(r) for r in conversation_repair.report(turns, 16).collect()} == whole
    assert len(whole) == 2


def test_repaired_turns_follow_the_order(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes."), (2, 0, "system", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = conversation_repair.repair(turns).orderBy("conv_id", "block", "place").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in repaired] == [
        ("user", "Hello.", "K"), ("assistant", "", "I"), ("user", "Anyone?", "K"), ("assistant", "Yes.", "K")
    ] and {r["conv_id"] for r in repaired} == {1}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.report(turns).collect() == []
