"""Repair conversations whose turns were lost, doubled, cut short or mislabelled.

A sound conversation is an optional system turn, then user and assistant
turns in pairs. Every turn can be kept, given the role of user or assistant,
or deleted, and empty turns can be inserted; the cheapest edits win.

They are found by parsing spans of turns, shortest first (weighted CYK). The
grammar is in Chomsky normal form: a nonterminal (p, q) stands for turns
that lead the pattern from state p to state q, and derives a (p, r) followed
by an (r, q). A cell holds, for each nonterminal, the least cost of a span
and its edits. Insertions belong to the cells of single turns already. Since
every way to halve a span gives the same cell, one is tried per span, so a
long conversation is parsed in blocks by many tasks and then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from agrilens.llm.common import stored

START, PROMPTED, ASKED, ANSWERED = range(4)  # states: nothing yet, after the system turn, after a user's, after an answer
NEXT = {(START, "s"): PROMPTED, (START, "u"): ASKED, (PROMPTED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
DUE = {START: "u", PROMPTED: "u", ASKED: "a", ANSWERED: "u"}  # the turn that can be made or inserted in each state
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

BLOCK = 10  # bits: turns are parsed 1024 at a time
BLANK, REPEATED, CUT = 1, 2, 3

Cell = dict[tuple[int, int], tuple[int, str]]


def inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """States that up to two inserted turns lead to, with cost and edits; more would only go in circles."""
    yield state, 0, ""
    one = NEXT[state, DUE[state]]
    yield one, INSERT, "I"
    two = NEXT[one, DUE[one]]
    if two != state:
        yield two, 2 * INSERT, "II"


def join(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts."""
    best: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            more = right.get((r, q))
            if more:
                made = cost + more[0], edits + more[1]
                if (p, q) not in best or made < best[p, q]:
                    best[p, q] = made
    return best


GAP: Cell = {(p, q): (cost, edits) for p in range(4) for q, cost, edits in inserted(p)}


def turn_cell(initial: str, fault: int) -> Cell:
    """What one turn can become, with turns inserted before and after it."""
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in (BLANK, REPEATED):
        extra = TRUNCATED if fault == CUT else 0
        for p in range(4):
            edits[p, NEXT[p, DUE[p]]] = REROLE + extra, "R"
        for (p, role), q in NEXT.items():
            if role == initial:
                edits[p, q] = extra, "K"
    return join(join(GAP, edits), GAP)


TURN_CELLS = {(i, f): turn_cell(i, f) for i in "sua?" for f in (0, BLANK, REPEATED, CUT)}


def span_cell(turns: Iterable[tuple[str, int]]) -> Cell:
    """The cell of a run of turns, joined from spans of 1, 2, 4, ... turns."""
    spans: list[tuple[int, Cell]] = []
    for turn in turns:
        spans.append((1, TURN_CELLS[turn]))
        while len(spans) > 1 and spans[-2][0] == spans[-1][0]:
            (size, left), (_, right) = spans[-2:]
            spans[-2:] = [(2 * size, join(left, right))]
    while len(spans) > 1:
        (a, left), (b, right) = spans[-2:]
        spans[-2:] = [(a + b, join(left, right))]
    return spans[0][1]


def best_path(cells: list[Cell]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of all blocks in a row, and for each block its first state and its edits."""
    reached = {START: (0, "")}
    back = []
    for cell in cells:
        ahead: dict[int, tuple[int, str]] = {}
        came: dict[int, int] = {}
        for (p, q), (cost, edits) in cell.items():
            if p in reached:
                made = reached[p][0] + cost, reached[p][1] + edits
                if q not in ahead or made < ahead[q]:
                    ahead[q], came[q] = made, p
        reached = ahead
        back.append(came)
    cost, _, state = min((*reached[q], q) for q in (START, ANSWERED) if q in reached)
    path = []
    for cell, came in zip(reversed(cells), reversed(back)):
        before = came[state]
        path.append((before, cell[before, state][1]))
        state = before
    return cost, path[::-1]


def turn_edits(state: int, edits: str, initials: str, place: int) -> list[dict]:
    """One entry per edit: the place of its turn (none if inserted) and its new role (none if unchanged)."""
    out, row = [], 0
    for edit in edits:
        due = DUE[state]
        out.append({"edit": edit, "place": None if edit == "I" else place + row, "new_role": ROLES[due] if edit in "RI" else None})
        if edit != "D":
            state = NEXT[state, initials[row] if edit == "K" else due]
        row += edit != "I"
    return out


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns in order, with ``place`` (ascending over the whole table) and the first ``fault`` of each.

    Turns with equal numbers are ordered by role and text.
    """
    said = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", "turn", *said).orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    turns = stored(turns.withColumn("place", F.monotonically_increasing_id()), "turns")
    new = turns.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("new").isNull(), REPEATED)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(0))
    initial = F.substring("role", 1, 1)
    return turns.join(new, "place", "left").select(
        "conv_id", "turn", "role", "text", "place", fault.alias("fault"),
        F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _schema(table: DataFrame, columns: str) -> StructType:
    return StructType([table.schema["conv_id"], *StructType.fromDDL(columns)])


def parse_blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns: role initials, first place and the block's cell."""
    columns = ["conv_id", "block", "place", "initial", "fault"]
    narrow = turns.withColumn("block", F.shiftright("place", BLOCK)).select(*columns)
    schema = _schema(turns, "block bigint, place bigint, initials string, "
                            "cell array<struct<p:int,q:int,cost:bigint,edits:string>>")
    arrow = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks():
            for (conv_id, block), rows in groupby(_rows(batches), lambda r: r[:2]):
                rows = list(rows)
                cell = span_cell(r[3:] for r in rows)
                yield {"conv_id": conv_id, "block": block, "place": rows[0][2], "initials": "".join(r[3] for r in rows),
                       "cell": [{"p": p, "q": q, "cost": c, "edits": e} for (p, q), (c, e) in cell.items()]}

        yield from _batches(blocks(), arrow)

    return narrow.repartition("conv_id", "block").sortWithinPartitions(*columns[:3]).mapInArrow(parse, schema)


def choose_edits(blocks: DataFrame) -> DataFrame:
    """The edits of every block. The first block of a conversation has its ``cost``, ``audit`` and ``illegal`` pairs, too."""
    schema = _schema(blocks, "block bigint, cost bigint, audit string, illegal bigint, "
                             "edits array<struct<edit:string,place:bigint,new_role:string>>")
    arrow = to_arrow_schema(schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen():
            for conv_id, rows in groupby(_rows(batches), lambda r: r[0]):
                rows = list(rows)
                cost, path = best_path([{(c["p"], c["q"]): (c["cost"], c["edits"]) for c in r[4]} for r in rows])
                initials = "".join(r[3] for r in rows)
                total = {"cost": cost, "audit": "".join(edits for _, edits in path),
                         "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))}
                for (_, block, place, own, _), (state, edits) in zip(rows, path):
                    yield {"conv_id": conv_id, "block": block, **total, "edits": turn_edits(state, edits, own, place)}
                    total = {}

        yield from _batches(chosen(), arrow)

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(choose, schema)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation with the cheapest edits.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Returns two tables:

    * every turn with its ``edit``: K (kept), R (new role), D (deleted) or I
      (inserted, with an empty text), in the order of ``position`` within a
      conversation;
    * one row per conversation: missing turn numbers (``gaps``), turns by
      first fault (``blank``, ``duplicate``, ``truncated``), ``illegal``
      neighbours, and the ``cost`` and ``audit`` (the edits in order).

    Deleting costs 3 and is a must for blank turns and for those whose role
    and text came before; a new role or an inserted turn costs 2; keeping a
    turn that ends without a full stop, question or exclamation mark costs
    1. Of equal costs the audit that sorts first wins. A null role or text
    counts as a space, so such a turn gets a role or goes. Turns without a
    number come first. An empty table gives two empty ones; other columns
    are ignored. A conversation may have any number of turns: blocks of 1024
    are parsed apart, and one task holds about a dozen bytes a turn to join
    them.
    """
    turns = stored(ordered_turns(conversations), "faulty-turns")
    chosen = stored(choose_edits(parse_blocks(turns)), "edits")
    edits = chosen.select("conv_id", "block", F.posexplode("edits").alias("nth", "e")).select(
        "conv_id", (F.shiftleft("block", BLOCK + 2) + F.col("nth")).alias("position"), "e.*")
    repaired = edits.join(turns.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    many = [F.count_if(F.col("fault") == fault).alias(name)
            for name, fault in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", CUT))]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    totals = turns.groupBy("conv_id").agg(gaps.alias("gaps"), *many)
    return repaired, totals.join(chosen.where("audit is not null").select("conv_id", "illegal", "cost", "audit"), "conv_id")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation's lines ``role:text``, joined by line breaks, in the order of ``position``.

    The lines are fed to the hash one by one, so no conversation is held whole.
    """
    schema = _schema(turns, "sha256 string")
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            for conv_id, rows in groupby(_rows(batches), lambda r: r[0]):
                sha, mark = hashlib.sha256(), ""
                for _, role, text in rows:
                    sha.update(f"{mark}{role}:{text}".encode())
                    mark = "\n"
                yield {"conv_id": conv_id, "sha256": sha.hexdigest()}

        yield from _batches(digests(), arrow)

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return rows.mapInArrow(digest, schema)
