"""Repair of conversations whose turns are missing, repeated, cut off or out of role order.

A conversation should read: an optional system turn, then user and assistant in
turn.  Four edits bring it there.  Keep a row (cost 0), give it the role of user
or assistant (3), delete it (4), or insert an empty turn (3).  Blank and repeated
rows must be deleted; a row that stays although its text is cut off costs 3 more.
The cheapest edits are taken, and among equally cheap ones those whose initials
(D, I, K, R) come first in ASCII order.

The search is Hirschberg's divide and conquer.  What matters about the turns so
far is one of four states, so the cost of reaching each state from the left and of
finishing from it on the right meet in the middle, the best crossing is chosen,
and each half is solved between two known states.  The same search runs twice.
Over the blocks of a conversation it finds the state at each border, from a 4 x 4
table of costs per block; over the rows of a block it finds the edits.  No task
holds more than a block of texts, however long a conversation is.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3

#: Rows and characters of a block; a longer text is in a block of its own.
BLOCK_ROWS, BLOCK_CHARS = 20_000, 4_000_000

SPACE = " \t\n\v\f\r"
LEGAL_PAIRS = ("su", "ua", "au")

# states: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ROLE = ("user", "user", "assistant", "user")
_FILLED = tuple(_NEXT[state, role[0]] for state, role in enumerate(_ROLE))
_ENDING = ("", "II", "I", "")


@dataclass(frozen=True, eq=False)
class Moves:
    """Cost of getting from each state to each other, with a key that orders the edits from the same state."""

    table: tuple[tuple[tuple[float, object], ...], ...]


Vector = tuple[tuple[float, int], ...]


@cache
def _row_moves(kind: str) -> Moves:
    """Moves over one row: ``x`` if it must go, else its role's initial, with ``/`` after it if the text is cut off."""
    table = []
    for state in range(4):
        ways: list[tuple[float, str]] = [(math.inf, "")] * 4
        for at, lead, cost in ((state, "", 0), (_FILLED[state], "I", INSERT)):
            found = [(at, cost + DELETE, lead + "D")]
            if kind != "x":
                stays = cost + CUT_OFF * kind.endswith("/")
                found.append((_FILLED[at], stays + REROLE, lead + "R"))
                if (at, kind[0]) in _NEXT:
                    found.append((_NEXT[at, kind[0]], stays + KEEP, lead + "K"))
            for to, price, word in found:
                ways[to] = min(ways[to], (price, word))
        table.append(tuple(ways))
    return Moves(tuple(table))


def _from(state: int) -> Vector:
    return tuple((0 if s == state else math.inf, s) for s in range(4))


@lru_cache(maxsize=100_000)
def _forward(before: Vector, moves: Moves) -> Vector:
    """Costs of each state after the moves, and the order of their first edits; the least cost is taken off.

    Edits up to a border always end with a row, so none is the beginning of
    another, and the order of two never depends on what follows.
    """
    best = [min((cost + moves.table[p][q][0], order, moves.table[p][q][1]) for p, (cost, order) in enumerate(before)) for q in range(4)]
    ranked = sorted(range(4), key=lambda q: best[q][1:])
    least = min(best)[0]
    return tuple((best[q][0] - least, ranked.index(q)) for q in range(4))


@lru_cache(maxsize=100_000)
def _backward(after: tuple[float, ...], moves: Moves) -> tuple[float, ...]:
    """Costs of finishing from each state before the moves; the least is taken off."""
    costs = [min(moves.table[p][q][0] + after[q] for q in range(4)) for p in range(4)]
    least = min(costs)
    return tuple(c - least for c in costs)


def find_states(steps: Sequence[Moves], entry: int, leave: int) -> list[int]:
    """The state after each step on the cheapest way between two states, the first in edit order."""
    if len(steps) < 2:
        return [leave] * len(steps)
    middle = len(steps) // 2
    left, right = _from(entry), tuple(0 if s == leave else math.inf for s in range(4))
    for step in steps[:middle]:
        left = _forward(left, step)
    for step in reversed(steps[middle:]):
        right = _backward(right, step)
    cross = min(range(4), key=lambda q: (left[q][0] + right[q], left[q][1]))
    return find_states(steps[:middle], entry, cross) + find_states(steps[middle:], cross, leave)


def _last_state(steps: Sequence[Moves]) -> int:
    """The state after all steps from which the conversation ends best."""
    at = _from(0)
    for step in steps:
        at = _forward(at, step)
    return min(range(4), key=lambda q: (at[q][0] + INSERT * len(_ENDING[q]), at[q][1]))


def _summed(steps: Sequence[Moves]) -> list[float]:
    """A block's moves as 32 numbers: cost and order from each state to each."""
    out = []
    for state in range(4):
        # costs are summed apart, as vectors hold only differences
        at, total = _from(state), 0.0
        for step in steps:
            total += min(c + step.table[p][q][0] for p, (c, _) in enumerate(at) for q in range(4))
            at = _forward(at, step)
        out += [x for cost, order in at for x in (cost + total, float(order))]
    return out


def _kind(role: str, text: str, seen: bool) -> str:
    body = text.rstrip(SPACE)
    if seen or not body:
        return "x"
    return (role[:1] if role[:1] in ("s", "u", "a") else "-") + ("" if body[-1] in ".!?" else "/")


# ---------------------------------------------------------------------------
# Blocks
# ---------------------------------------------------------------------------

def _batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of rows that come with their size in characters."""
    held, size = [], 0
    for chars, row in rows:
        held.append(row)
        size += chars
        if size >= BLOCK_CHARS or len(held) >= 5_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches as dictionaries, one at a time."""
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


_ROW = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("copies", pa.int64()), ("seen", pa.bool_())])
_ROW_SQL = "array<struct<turn: bigint, role: string, text: string, copies: bigint, seen: boolean>>"


def _ordered_rows(turns: DataFrame) -> DataFrame:
    """Different rows with their number of copies and whether role and text came earlier, in order over all partitions."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    repeated = (
        rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.md5("text").alias("digest"))
        .agg(F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("unplaced"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.md5("text") == F.col("digest"))
    seen = F.col("turn").isNotNull() & (F.col("unplaced") | (F.col("turn") > F.col("first")))
    marked = rows.join(repeated, same, "left").select(*rows.columns, F.coalesce(seen, F.lit(False)).alias("seen"))
    return marked.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 50)).sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )


_BLOCK = [("conv_id", pa.int64()), ("block", pa.int64()), ("rows", pa.list_(_ROW))]


def _pack(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a conversation as blocks with their summed moves."""
    number = itertools.count(TaskContext.get().partitionId() << 32)

    def blocks() -> Iterator[tuple[int, dict]]:
        rows, current, size = [], None, 0
        for row in itertools.chain((r for batch in batches for r in batch.to_pylist()), [None]):
            conv_id = row.pop("conv_id") if row else None
            if rows and (not row or conv_id != current or len(rows) >= block_rows or size + len(row["text"]) > BLOCK_CHARS):
                moves = _summed([_row_moves(_kind(r["role"], r["text"], r["seen"])) for r in rows])
                yield size, {"conv_id": current, "block": next(number), "rows": rows, "moves": moves}
                rows, size = [], 0
            if row:
                rows.append(row)
                current, size = conv_id, size + len(row["text"])

    return _batches(blocks(), pa.schema([*_BLOCK, ("moves", pa.list_(pa.float64()))]))


def _read_moves(numbers: list[float]) -> Moves:
    cells = list(zip(numbers[::2], numbers[1::2], strict=True))
    return Moves(tuple(tuple(cells[i : i + 4]) for i in range(0, 16, 4)))


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each block, from the summed moves of each conversation's blocks."""

    def routes() -> Iterator[tuple[int, dict]]:
        for _, group in itertools.groupby(_rows(batches), key=lambda row: row["conv_id"]):
            numbers, steps = zip(*((row["block"], _read_moves(row["moves"])) for row in group), strict=True)
            after = find_states(steps, 0, _last_state(steps))
            for block, entry, leave in zip(numbers, [0, *after], after, strict=False):
                yield 0, {"block": block, "entry": entry, "leave": leave, "last": block == numbers[-1]}

    return _batches(routes(), pa.schema([("block", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())]))


def _edit(rows: list[dict], entry: int, leave: int, last: bool) -> tuple[float, list[tuple[str, str | None, str | None]]]:
    """Cost and edits of a block: initial, role and text of each, without role and text where a row is deleted."""
    steps = [_row_moves(_kind(r["role"], r["text"], r["seen"])) for r in rows]
    cost, edits, state = 0.0, [], entry
    for row, step, after in zip(rows, steps, find_states(steps, entry, leave), strict=True):
        price, word = step.table[state][after]
        for initial in word:
            role = row["role"] if initial == "K" else _ROLE[state]
            edits.append((initial, None, None) if initial == "D" else (initial, role, "" if initial == "I" else row["text"]))
            if initial != "D":
                state = _NEXT[state, role[0]]
        edits += [("D", None, None)] * (row["copies"] - 1)
        cost += price + DELETE * (row["copies"] - 1)
    for initial in _ENDING[state] if last else "":
        edits.append((initial, _ROLE[state], ""))
        state, cost = _FILLED[state], cost + INSERT
    return cost, edits


_EDIT = pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rebuilt() -> Iterator[tuple[int, dict]]:
        for row in _rows(batches):
            cost, edits = _edit(row["rows"], row["entry"], row["leave"], row["last"])
            row |= {"cost": int(cost), "edits": [dict(zip(("edit", "role", "text"), e, strict=True)) for e in edits]}
            yield sum([len(r["text"]) for r in row["rows"]]), row

    return _batches(rebuilt(), pa.schema([*_BLOCK, ("cost", pa.int64()), ("edits", pa.list_(_EDIT))]))


def repair_blocks(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The edits of every conversation, in blocks: conv_id, block, rows, cost, edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows
    are taken by turn, those without one first; rows of the same turn by role,
    then text.  A null role or text counts as empty, and rows without a conv_id
    form a conversation of their own.  ``rows`` are the different rows that came
    in, with their copies; ``edits`` the edits with the role and text that each
    leaves.  Blocks of a conversation are in the order of ``block``.
    """
    checkpoint_dir(turns.sparkSession)  # checkpoint() needs the shared folder to be set
    packed = f"conv_id bigint, block bigint, rows {_ROW_SQL}, moves array<double>"
    blocks = _ordered_rows(turns).mapInArrow(lambda batches: _pack(batches, block_rows), packed).checkpoint()
    together = blocks.select("conv_id", "block", "moves").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    routes = together.mapInArrow(_route, "block bigint, entry int, leave int, last boolean")
    return blocks.drop("moves").join(routes, "block").mapInArrow(
        _rebuild, f"conv_id bigint, block bigint, rows {_ROW_SQL}, cost bigint, edits array<struct<edit: string, role: string, text: string>>"
    )


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, block, place, role, text, edit.

    Ordered by block and place, the rows of a conversation follow the role order.
    ``edit`` is K for a row that was kept, R for one with a new role and I for an
    inserted one.
    """
    edits = repair_blocks(turns).select("conv_id", "block", F.posexplode("edits").alias("place", "e"))
    return edits.where("e.edit <> 'D'").select("conv_id", "block", "place", "e.role", "e.text", "e.edit")


# ---------------------------------------------------------------------------
# Report
# ---------------------------------------------------------------------------

COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class _Summary:
    """Running counts and checksum of one conversation."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.audit: list[str] = []
        self.text = sha256()
        self.lines = 0
        self.before: str | None = None
        self.first = self.turn = None
        self.turns = 0

    def add(self, block: dict) -> None:
        counts = self.counts
        for row in block["rows"]:
            kind, copies, initial = _kind(row["role"], row["text"], row["seen"]), row["copies"], row["role"][:1]
            if kind != "x":
                counts["truncated"] += kind.endswith("/")
                counts["duplicate"] += copies - 1
            else:
                counts["duplicate" if row["text"].strip(SPACE) else "blank"] += copies
            counts["illegal"] += copies - 1 + (self.before is not None and self.before + initial not in LEGAL_PAIRS)
            self.before = initial
            if row["turn"] is not None and row["turn"] != self.turn:
                self.first = row["turn"] if self.first is None else self.first
                self.turn = row["turn"]
                self.turns += 1
        counts["cost"] += block["cost"]
        self.audit.append("".join([e["edit"] for e in block["edits"]]))
        for edit in block["edits"]:
            if edit["edit"] != "D":
                self.text.update(f"{chr(10) if self.lines else ''}{edit['role']}:{edit['text']}".encode())
                self.lines += 1

    def row(self) -> dict:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def report(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    gaps: missing numbers between the first and the last turn.  blank, duplicate
    and truncated: rows by their first fault.  illegal: neighbouring rows whose
    roles can't follow each other.  cost and audit: price and initials of the
    edits.  repaired_sha256: checksum of the repaired ``role:text`` lines.

    The checksum runs over a conversation's blocks in order, so one task reads
    each conversation, a block at a time.  An empty table gives no rows.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, dict]]:
            for conv_id, group in itertools.groupby(_rows(batches), key=lambda row: row["conv_id"]):
                summary = _Summary()
                for block in group:
                    summary.add(block)
                row = {"conv_id": conv_id, **summary.row()}
                yield len(row["audit"]), row

        counts = [(c, pa.int64()) for c in ("conv_id", "gaps", *COUNTS)]
        return _batches(rows(), pa.schema([*counts, ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    together = repair_blocks(turns, block_rows).repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return together.mapInArrow(summaries, REPORT)
