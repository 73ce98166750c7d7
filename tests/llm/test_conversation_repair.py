"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from newsflow.llm.conversation_repair import Repair, _step, fault_report, repair_conversations, repair_turns, turn_faults

LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _all_edits(turns):
    """Cost, edits and repaired lines of the best of all edits with up to two inserts in a row."""
    best = None
    choices = []
    for _, _, must_go, _ in turns:
        choices += [["", "I", "II"], ["D"] if must_go else ["K", "R", "D"]]
    for edits in itertools.product(*choices, ["", "I", "II"]):
        text, state, cost, lines, at = "".join(edits), "", 0, [], 0
        for e in text:
            role, said, _, cut = turns[at] if e != "I" else ("", "", False, False)
            at += e != "I"
            if e == "D":
                cost += 3
                continue
            to = role[:1] if e == "K" else LEGAL[state][-1]
            if not to or to not in LEGAL[state]:
                break
            cost += {"K": 0, "R": 2, "I": 2}[e] + cut
            state = to
            lines.append(f"{role if e == 'K' else NAMES[to]}:{said}")
        else:
            if state in ("", "a") and (best is None or (cost, text) < best[:2]):
                best = (cost, text, lines)
    return best


def _repaired(turns):
    repair = Repair()
    rows = [row for turn in turns for row in repair.add(*turn)] + repair.finish()
    return sum(r[1] for r in rows), "".join(r[0] for r in rows), [f"{r[2]}:{r[3]}" for r in rows if r[2] is not None]


def test_cheapest_edits_and_ties():
    rng = random.Random(3)
    for case in range(700):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), f"t{i}", rng.random() < 0.2, rng.random() < 0.3) for i in range(case % 5)]
        assert _repaired(turns) == _all_edits(turns), turns


def test_settled_turns_leave_at_once_and_long_ties_stay_exact():
    repair = Repair()
    waiting = 0
    for i in range(20_000):
        waiting += 1 - len(repair.add(("user", "assistant")[i % 2], str(i), False, False))
        assert waiting < 4
    # Nothing but deletions after one turn: what becomes of it stays open until the end.
    repair = Repair()
    assert repair.add("user", "a", False, False) == [] and not any(repair.add("user", "a", True, False) for _ in range(50_000))
    out = repair.add("assistant", "b", False, False) + repair.finish()
    assert [(r[0][:1], r[0][-1], r[2]) for r in out] == [("K", "K", "user"), ("D", "K", "assistant")] and len(out[1][0]) == 50_001


def test_few_steps_exist():
    start = (("", 0),)
    seen, waiting = {start}, [start]
    while waiting and len(seen) < 1000:
        now = waiting.pop()
        after = {_step(now, initial, extra)[0] for initial in ("s", "u", "a", "") for extra in (0, 1)} - seen
        seen |= after
        waiting += after
    assert not waiting


def _report(turns):
    """What ``repair_conversations`` should say about the turns ``(turn, role, text)`` of one conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = {t[0] for t in turns if t[0] is not None}
    seen, faults, rows = set(), [], []
    for _, role, text in turns:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        rows.append((role, text, faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    cost, audit, lines = _all_edits(rows)
    initials = [r[0][:1] for r in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture
def conversations():
    rng = random.Random(8)
    texts = ["Hi.", "Yes!", "and then", "", None, " \n", "Why?\t", "Süß. ", "long word " * 5000 + "."]
    made = {i: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(60)}
    made[None] = [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Yes!")]
    return made


def test_report_of_every_conversation(spark, conversations):
    rows = [(c, *t, "extra") for c, turns in conversations.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(frame).collect()}
    assert got == {c: _report(turns) for c, turns in conversations.items()}
    assert repair_conversations(frame.limit(0)).collect() == []


def test_repaired_turns_are_numbered(spark):
    rows = [("x", 0, "user", "Hi."), ("x", 1, "user", "Oh."), ("x", 2, "user", "Hi.")]
    got = repair_turns(turn_faults(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))).collect()
    assert [tuple(r) for r in got] == [("x", 0, "K", 0, "user", "Hi."), ("x", 1, "R", 2, "assistant", "Oh."), ("x", 2, "D", 3, None, None)]


def test_how_a_text_ends(spark):
    ends = {"Hi.": None, "Hi! \t\n\v\f\r": None, "?": None, "a.b": "truncated", "Hi.\u00a0": "truncated", "Süß": "truncated", "Hi…\n": "truncated", "": "blank", " \n": "blank", None: "blank"}
    rows = [(i, 0, "user", text) for i, text in enumerate(ends)]
    found = turn_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [r.fault for r in sorted(found, key=lambda r: r.conv_id)] == list(ends.values())


def test_texts_are_shuffled_once(spark):
    """Also below a caller's join, whose filter on the id must not reach one use of the turns alone."""
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    ids = turns.select("conv_id").distinct()
    joined = ids.join(repair_conversations(turns), "conv_id", "left")
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(dealt) == 2 and sum("ReusedExchange" in line for line in dealt) == 1


def test_the_fault_report_sorts_texts_only_to_find_duplicates(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 0, "user", "Oh."), (1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    report = fault_report(turn_faults(turns))
    assert [tuple(r) for r in report.collect()] == [(1, 0, 0, 1, 0, 2)]
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert sum("Sort [" in line and "text#" in line for line in plan.splitlines()) == 1
