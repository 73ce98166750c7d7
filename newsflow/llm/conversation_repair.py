"""Repair the turns of conversations with the fewest changes.

A training conversation is an optional system turn and then user and assistant in turn,
ending with the assistant. Logs have gaps, repeats, empty turns and wrong roles. Each turn can
be kept, given the other role or deleted, and empty turns can be inserted; every edit has a
price, and the cheapest edits win, ties going to the ones that spell the least text.

The search is Viterbi's: after every turn, the cheapest edits that end in each state of the
conversation survive. They form a tree of back pointers with reference counts. As soon as all
survivors share an ancestor, everything up to it is settled and leaves the task, so a
conversation of any length needs only the memory of its unsettled end.

Turns are dealt by conversation and sorted by Spark, which spills; Python sees them as a
stream. A conversation with very many turns is one long stream: its repaired text has one digest,
which can only be taken in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_PRICE = 1  # for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}

# States of a conversation: the initial of its last turn, or nothing yet. What may follow each:
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# (state, other, price): a survivor in ``state`` that costs over ``price`` more than one in ``other``
# can't win, since whatever completes it completes the other one for at most that much more.
OUTDONE = (("", "a", 3), ("", "u", 5), ("s", "a", 0), ("s", "u", 2), ("u", "a", 2), ("a", "u", 2))

_SPACE = " \t\n\v\f\r"


def _moves(initial: str) -> list[tuple[str, str, int, str]]:
    """Ways past a turn that stays: state before, state after, price, edits. Of several between the
    same two states only the best."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for state in FOLLOWS:
        at, inserted = state, ""
        while len(inserted) < 3:
            ways = [(initial, KEEP)] if initial in FOLLOWS[at] and initial else []
            after = FOLLOWS[at][-1]  # user or assistant, whichever may follow
            for to, edit in [*ways, (after, REROLE)]:
                way = (PRICE[INSERT] * len(inserted) + PRICE[edit], inserted + edit)
                best[state, to] = min(best.get((state, to), way), way)
            at, inserted = after, inserted + INSERT
    return [(*ends, *way) for ends, way in best.items()]


_MOVES = {i: _moves(i) for i in ("s", "u", "a", "")}


@cache
def _step(survivors: tuple[tuple[str, int], ...], initial: str, extra: int) -> tuple[tuple[tuple[str, int], ...], list[tuple[int, str]]]:
    """Survivors after a turn that may stay, and for each the number of the survivor it goes on from and its new edits.

    ``survivors`` are states and costs, in the order of their edits as text. No survivor's edits begin another's,
    so that order never changes later. Costs count from the cheapest: ``OUTDONE`` keeps them close together, so
    few cases exist and each is worked out once.
    """
    best = {state: (cost + PRICE[DELETE], rank, DELETE) for rank, (state, cost) in enumerate(survivors)}
    ranks = {state: rank for rank, (state, _) in enumerate(survivors)}
    for state, to, price, edits in _MOVES[initial]:
        if state in ranks:
            way = (survivors[ranks[state]][1] + price + extra, ranks[state], edits)
            best[to] = min(best.get(to, way), way)
    for state, other, price in OUTDONE:
        if state in best and other in best and best[state][0] > best[other][0] + price:
            del best[state]
    order = sorted(best, key=lambda state: best[state][1:])
    least = min(cost for cost, _, _ in best.values())
    return tuple((state, best[state][0] - least) for state in order), [best[state][1:] for state in order]


class _Edits:
    """A node of the back-pointer tree: the edits since the node before it."""

    __slots__ = ("before", "edits", "turn", "references")

    def __init__(self, before: _Edits | None, edits: str, turn: tuple[str, str, int] | None):
        self.before, self.edits, self.turn, self.references = before, edits, turn, 0
        if before is not None:
            before.references += 1


class Repair:
    """The cheapest edits of one conversation whose turns arrive one by one.

    ``add`` and ``finish`` return what has become certain: ``(edits, cost, role, text)`` for each repaired
    turn, where ``edits`` also names the deletions before it; deletions at the end have no role.
    """

    def __init__(self) -> None:
        self.root = _Edits(None, "", None)
        self.root.references = 1
        self.survivors = (("", 0),)  # as ``_step`` takes them
        self.tips = [self.root]  # the node of each
        self.state = ""  # of the settled part
        self.deleted = 0  # turns deleted by all survivors since their last nodes
        self.open = ""  # settled deletions that wait for a turn

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> list[tuple]:
        if must_go:
            self.deleted += 1
            return []
        extra = TRUNCATED_PRICE if truncated else 0
        self.survivors, ways = _step(self.survivors, role[:1] if role[:1] in _MOVES else "", extra)
        return self._go_on(ways, (role, text, extra))

    def finish(self) -> list[tuple]:
        """Close the conversation with the inserts it still needs."""
        ends = []
        for rank, (state, cost) in enumerate(self.survivors):
            inserts = "" if state in COMPLETE else INSERT if state == "u" else INSERT * 2
            ends.append((cost + PRICE[INSERT] * len(inserts), rank, inserts))
        out = self._go_on([min(ends)[1:]], None)
        if self.open:
            out.append((self.open, PRICE[DELETE] * len(self.open), None, None))
        return out

    def _go_on(self, ways: list[tuple[int, str]], turn: tuple[str, str, int] | None) -> list[tuple]:
        """Add a node for each of ``ways``, as ``_step`` gives them, and return what that settles."""
        gone, self.deleted = DELETE * self.deleted, 0
        before, self.tips = self.tips, []
        for rank, edits in ways:
            tip = _Edits(before[rank], gone + edits, turn)
            tip.references = 1
            self.tips.append(tip)
        for node in before:
            self._release(node)
        return self._settled()

    @staticmethod
    def _release(node: _Edits) -> None:
        node.references -= 1
        while not node.references and node.before is not None:
            node = node.before
            node.references -= 1

    def _settled(self) -> list[tuple]:
        """Repaired turns up to the last node that all survivors share; it becomes the root."""
        if self.root.references > 1:
            return []
        path, node = [], self.tips[0]
        while node is not self.root:
            path.append(node)
            node = node.before
        out = []
        while path and self.root.references == 1:
            self.root = path.pop()
            out += self._turns(self.root)
            self.root.before = None
        return out

    def _turns(self, node: _Edits) -> Iterator[tuple]:
        role, text, extra = node.turn or ("", "", 0)
        for edit in node.edits:
            self.open += edit
            if edit == DELETE:
                continue
            self.state = role[:1] if edit == KEEP else FOLLOWS[self.state][-1]
            stays = edit != INSERT
            cost = sum(PRICE[e] for e in self.open) + (extra if stays else 0)
            yield self.open, cost, role if edit == KEEP else ROLES[self.state], text if stays else ""
            self.open = ""
        node.turn = None


def _ends_in(text: Column | str, characters: str) -> Column:
    """Whether the last character of ``text`` is one of ``characters``."""
    return reduce(Column.__or__, [F.endswith(text, F.lit(c)) for c in characters])


def turn_faults(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation, with ``fault``: the first of ``blank`` (only white space), ``duplicate``
    (role and text occurred earlier) and ``truncated`` (doesn't end a sentence) that applies, else null.

    ``turns`` has ``conv_id, turn, role, text``; null role or text counts as empty. Order is by ``turn``, nulls
    first, then role and text; ``copy`` numbers equal role and text in that order.
    """
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    # Dealing by conversation already brings equal turns together, so this only sorts.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    # Trimming reads the whole text, so only a text that ends in white space is trimmed.
    trimmed = F.when(_ends_in("text", _SPACE), F.rtrim("text", F.lit(_SPACE))).otherwise(F.col("text"))
    return clean.withColumn("copy", copy).withColumn(
        "fault", F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate").when(~_ends_in(trimmed, ".!?"), "truncated")
    )


def fault_report(faults: DataFrame) -> DataFrame:
    """Per conversation of ``turn_faults``: missing turn numbers (``gaps``), turns by fault, and neighbours whose
    roles can't follow each other (``illegal``)."""
    # Turns that differ in text alone count the same in any order, so texts needn't be sorted along.
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(ordered), initial)
    first_of_number = F.col("turn").isNotNull() & ~F.lag("turn").over(ordered).eqNullSafe(F.col("turn"))
    count = lambda test: F.count(F.when(test, 1))
    return (
        faults.select("conv_id", "turn", "fault", pair.alias("pair"), first_of_number.alias("new_number"))
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_number")), F.lit(0)).cast("long").alias("gaps"),
            *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
            count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        )
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of a batch whose first column is the conversation. Texts go through NumPy, which is much faster than
    ``to_pylist``; only the first column may hold numbers that are null."""
    conv_id, *others = batch.columns
    return zip(conv_id.to_pylist(), *(c.to_numpy(zero_copy_only=False).tolist() for c in others))


def repair_turns(faults: DataFrame) -> DataFrame:
    """Repaired turns of every conversation, in order: ``conv_id, place, edits, cost, role, text``.

    ``faults`` comes from ``turn_faults``. ``edits`` spells what was done since the turn before: K kept, R given
    the other role, I inserted, after a D for each deleted turn. Turns deleted at the end of a conversation are one row
    without role and text. Rows without a ``conv_id`` are one conversation; an empty table gives no rows.
    """
    ship_package(faults.sparkSession)
    kind = faults.schema["conv_id"].dataType

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, repair, place, made = None, None, 0, []

        def keep(turns: list[tuple]) -> None:
            nonlocal place
            for turn in turns:
                made.append((now, place, *turn))
                place += 1

        def taken() -> pa.RecordBatch:
            columns = list(zip(*made)) or [()] * len(schema)
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("edits", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            for conv_id, role, text, fault in _rows(batch):
                if repair is None or conv_id != now:
                    if repair is not None:
                        keep(repair.finish())
                    now, repair, place = conv_id, Repair(), 0
                keep(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
            yield taken()
        if repair is not None:
            keep(repair.finish())
            yield taken()

    ordered = faults.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select("conv_id", "role", "text", "fault")
    return ordered.mapInArrow(repaired, f"conv_id {kind.simpleString()}, place long, edits string, cost long, role string, text string")


def repair_summary(repaired: DataFrame) -> DataFrame:
    """Per conversation of ``repair_turns``: ``conv_id, cost, audit`` (all edits) and ``repaired_sha256``, the digest of its
    ``role:text`` lines. Takes the rows as ``repair_turns`` leaves them, before anything reorders them."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cost, audit, digest, begun = None, 0, None, None, False
        schema = None
        for batch in batches:
            done = []
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv_id, place, edits, price, role, text in _rows(batch):
                if place == 0:
                    if audit is not None:
                        done.append((now, cost, "".join(audit), digest.hexdigest()))
                    now, cost, audit, digest, begun = conv_id, 0, [], hashlib.sha256(), False
                cost += price
                audit.append(edits)
                if role is not None:
                    digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                    begun = True
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)
        if audit is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (now, cost, "".join(audit), digest.hexdigest())))], schema=schema)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(summed, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: the faults found, the cheapest edits, and the digest of what they make.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.
    """
    faults = turn_faults(turns)
    summary = repair_summary(repair_turns(faults))
    report = fault_report(faults).withColumnRenamed("conv_id", "id")
    same: Column = summary["conv_id"].eqNullSafe(report["id"])
    # The id comes from the summary: a caller's filter on it stops at the repair there. On the report's side it would
    # go down to the turns, and the two sides could no longer share one shuffle of all texts.
    return report.join(summary, same).select("conv_id", *report.columns[1:], *summary.columns[1:])
