"""Repaired conversations against a search over all edits. The chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

from agrilens.llm import conversations as cv

SPACES = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"  # with names the operator uses itself


def plain_repair(rows):
    """The cheapest (cost, audit) and the repaired lines, over all edits with up to two insertions per gap."""
    faults, seen = [], set()
    for _, role, text in rows:
        faults.append("blank" if not text.strip(SPACES) else "duplicate" if (role, text) in seen
                      else "" if text.rstrip(SPACES)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    states = {("", ""): (0, ())}  # roles in short form and audit -> cost and lines
    for i in range(len(rows) + 1):
        for _ in range(2):
            grown = dict(states)
            for (roles, audit), (cost, lines) in states.items():
                for r in ("user", "assistant"):
                    if re.fullmatch("s?(ua)*u?", roles + r[0]):
                        grown.setdefault((roles + r[0], audit + "I"), (cost + 2, (*lines, r + ":")))
            states = grown
        if i == len(rows):
            break
        _, role, text = rows[i]
        new = {}
        for (roles, audit), (cost, lines) in states.items():
            options = [(roles, "D", 3, lines)]
            if faults[i] in ("", "truncated"):
                extra = faults[i] == "truncated"
                options += [(roles + role[:1], "K", extra, (*lines, f"{role}:{text}"))]
                options += [(roles + r[0], "R", 2 + extra, (*lines, f"{r}:{text}")) for r in ("user", "assistant")]
            for to, edit, more, said in options:
                if re.fullmatch("s?(ua)*u?", to):
                    new.setdefault((to, audit + edit), (cost + more, said))
        keep = sorted(new.items(), key=lambda kv: kv[1][0])
        low = keep[0][1][0]
        states = {k: v for k, v in keep if v[0] <= low + 6}  # six more mend any state
    best = min((cost, audit, lines) for (roles, audit), (cost, lines) in states.items() if re.fullmatch("(s?(ua)+)?", roles))
    return faults, best


def made_conversations():
    rng = random.Random(5)
    texts = ["Hi.", "Why?", "No", "", " \n", "Go on!", "because", "Fine. ", " "]
    for conv_id in range(120):
        roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
        n = rng.randint(1, 5)
        yield conv_id, [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice([*texts, None, f"t{rng.random()}."])) for _ in range(n)]


def test_repairs_equal_a_full_search(spark):
    made = dict(made_conversations())
    rows = [(c, *r, "x", 1) for c, turns in made.items() for r in turns]
    repaired, totals = cv.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {r.conv_id: r.sha256 for r in cv.transcript_digests(repaired.where("edit != 'D'")).collect()}
    got = {r.conv_id: r for r in totals.collect()}
    assert got.keys() == made.keys()
    for conv_id, turns in made.items():
        turns = sorted(((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
        faults, (cost, audit, lines) = plain_repair(turns)
        r = got[conv_id]
        numbers = {t for t, _, _ in turns} - {-1}
        initials = [role[:1] for _, role, _ in turns]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.cost, r.audit) == (cost, audit)
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_long_conversations_are_joined_from_blocks(spark):
    turns = [(1, i, "user" if i % 3 else "assistant", f"turn {i}.", "", 0) for i in range(3000)]
    frame = spark.createDataFrame(turns, SCHEMA)
    _, totals = cv.repair_conversations(frame)
    whole = cv.span_cell(("u" if i % 3 else "a", 0) for i in range(3000))
    best = min(whole[cv.START, q] for q in (cv.START, cv.ANSWERED) if (cv.START, q) in whole)
    row = totals.first()
    assert (row.cost, row.audit) == best


def test_no_conversations(spark):
    repaired, totals = cv.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == totals.count() == 0
