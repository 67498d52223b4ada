"""Repairing conversations, so that user and assistant take turns, at the lowest cost."""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")
#: A turn's first fault. Blank and repeated turns must go.
FAULTLESS, BLANK, DUPLICATE, TRUNCATED = range(4)

#: What each edit costs; a truncated turn that stays costs one more.
DELETING, REROLING, INSERTING, TRUNCATION = 3, 2, 2, 1
#: How repaired turns can end: not begun, with the system, the user or the
#: assistant. Only the first and the last are complete.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The ending that a turn of the user or the assistant leads to.
AFTER = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = float("inf")
#: Links of a long conversation are packed in blocks of this many.
BLOCK = 1 << 16

PLANS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


@cache
def _step(known: tuple[tuple[float, int], ...], initial: str, fault: int):
    """What one more turn makes of the cheapest edits for each ending.

    `known` holds, for each ending, the cost of its edits and their place among
    the others' in ASCII order. Only differences of cost matter, so few of
    these steps exist. Returns the next `known`, the cost common to all endings,
    and for each ending (ending before, edits, text before the turn's, how much
    of the turn follows: nothing, its text, or its role and text)."""
    ways = [[] for _ in AFTER]
    for before, (cost, place) in enumerate(known):
        if cost == NEVER:
            continue
        ending, edits, head = before, "", ""
        for _ in range(3):
            line = "\n" if ending != NOTHING else ""
            after = AFTER[ending]
            ways[ending].append((cost + DELETING, place, edits + "D", before, head, 0))
            if fault not in (BLANK, DUPLICATE):
                stays = cost + (TRUNCATION if fault == TRUNCATED else 0)
                if initial == NAMES[after][0]:
                    ways[after].append((stays, place, edits + "K", before, head + line, 2))
                elif initial == "s" and ending == NOTHING:
                    ways[SYSTEM].append((stays, place, edits + "K", before, head + line, 2))
                ways[after].append((stays + REROLING, place, edits + "R", before, f"{head}{line}{NAMES[after]}:", 1))
            ending, edits, head, cost = after, edits + "I", f"{head}{line}{NAMES[after]}:", cost + INSERTING
    best = [min(way) if way else (NEVER, 0, "", NOTHING, "", 0) for way in ways]
    order = sorted((place, edits) for _, place, edits, *_ in best)
    least = min(way[0] for way in best)
    return (
        tuple((way[0] - least, order.index(way[1:3])) for way in best), least,
        tuple((before, edits, head.encode(), rest) for _, _, edits, before, head, rest in best),
    )


class Repair:
    """The cheapest repair of one conversation, whose turns come in order.

    For each ending of the repaired turns it keeps the cost of the cheapest
    edits and a running digest of the turns that they give, never the turns
    themselves. Each turn leaves one small number that links each ending to the
    one before. Those of long conversations are packed, so that they stay
    smaller than the edits that they spell."""

    def __init__(self):
        self.known = ((0, 0), *[(NEVER, 0)] * 3)
        self.cost = 0
        self.digests = [hashlib.sha256()] * 4
        self.steps, self.numbers = [], {}
        self.links, self.blocks = array("I"), []
        self.turns, self.counts, self.illegal, self.initial = [None, None, 0], [0] * 4, 0, None

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        self.counts[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial

        step = _step(self.known, initial, fault)
        self.known, least, ways = step
        self.cost += least
        rests = b"", text.encode(), f"{role}:{text}".encode()
        digests = []
        for before, _, head, rest in ways:
            digest = self.digests[before]
            if head or rest:
                digest = digest.copy()
                digest.update(head)
                digest.update(rests[rest])
            digests.append(digest)
        self.digests = digests
        number = self.numbers.setdefault(ways, len(self.steps))
        if number == len(self.steps):
            self.steps.append(ways)
        self.links.append(number)
        if len(self.links) == BLOCK:
            self.blocks.append(zlib.compress(self.links.tobytes(), 1))
            self.links = array("I")

    def _backwards(self) -> Iterator[int]:
        yield from reversed(self.links)
        for block in reversed(self.blocks):
            yield from reversed(array("I", zlib.decompress(block)))

    def result(self) -> tuple:
        """The columns of `PLANS` after the first."""
        ends = []
        for ending, missing in ((NOTHING, []), (SYSTEM, [USER, ASSISTANT]), (USER, [ASSISTANT]), (ASSISTANT, [])):
            cost, place = self.known[ending]
            ends.append((cost + INSERTING * len(missing), place, "I" * len(missing), ending, missing))
        cost, _, inserts, ending, missing = min(ends)
        digest = self.digests[ending].copy()
        digest.update("".join(f"\n{NAMES[role]}:" for role in missing).encode())
        edits = [inserts]
        for number in self._backwards():
            ending, edit, *_ = self.steps[number][ending]
            edits.append(edit)
        first, last, distinct = self.turns
        gaps = last - first + 1 - distinct if distinct else 0
        return gaps, *self.counts[1:], self.illegal, self.cost + int(cost), "".join(reversed(edits)), digest.hexdigest()


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with their `fault`, and `copy`, which counts equal ones."""
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    # Conversations are whole already, so this sorts but doesn't shuffle.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(visible == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(visible, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED).otherwise(FAULTLESS)
    )
    return rows.withColumn("copy", seen).withColumn("fault", fault)


def _columns(batch: pd.DataFrame, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].tolist() for name in names), strict=True)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """How to repair each conversation (conv_id, turn, role, text), and its faults.

    Repaired roles are none, or user and assistant in turn, ending with the
    assistant; a system's turn may come first. `audit` holds an initial for each
    edit, in order: Keep (free), Rerole to user or assistant (2), Delete (3),
    Insert an empty turn of either (2). Blank turns, and those whose role and
    text came before, must go; a truncated turn that stays costs 1. Of equally
    cheap edits the first in ASCII order are taken. `repaired_sha256` is the
    digest of the repaired `role:text` lines. `gaps` counts missing turn
    numbers, `illegal` neighbours whose roles can't follow each other; `blank`,
    `duplicate` and `truncated` count turns by their first fault.

    Turns without a number come first; those of equal number are ordered by role
    and text. A null role or text is one space, and rows without a conv_id are
    one conversation. Other columns are ignored.

    A conversation streams through one task in batches, however long it is, for
    the digest needs its whole text in order. The task holds only the state of
    its edits, and a small number for each turn."""
    order = F.asc_nulls_first("turn"), "role", "text", "copy"
    turns = _turns(conversations).sortWithinPartitions("conv_id", *order).select(
        # Pandas has no whole numbers beside nulls, so nulls travel as flags.
        F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.col("conv_id").isNull().alias("unnamed"),
        F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNull().alias("unnumbered"), "role", "text", "fault",
    )

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(done: list[tuple]) -> pd.DataFrame:
            names = [column.split()[0] for column in PLANS.split(", ")]
            return pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})

        current, state = None, None
        for batch in batches:
            done = []
            rows = _columns(batch, "conv_id", "unnamed", "turn", "unnumbered", "role", "text", "fault")
            for key, group in groupby(rows, lambda row: row[:2]):
                if key != current:
                    if state:
                        done.append((None if current[1] else current[0], *state.result()))
                    current, state = key, Repair()
                for _, _, turn, unnumbered, role, text, fault in group:
                    state.add(None if unnumbered else turn, role, text, fault)
            yield table(done)
        if state:
            yield table([(None if current[1] else current[0], *state.result())])

    return turns.mapInPandas(repair, PLANS)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text.

    Follows `repair_plans`: each plan is sorted before the turns of its
    conversation, and both stream through one task together."""
    plans = repair_plans(conversations).select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
        F.lit(0).alias("copy"),
    )
    rows = (
        _turns(conversations).drop("fault").unionByName(plans).repartition("conv_id")
        .withColumn("is_turn", F.col("copy") > 0)
        .sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text", "copy")
        .select(F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.col("conv_id").isNull().alias("unnamed"), "is_turn", "role", "text")
    )

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, place, ending, turn = "", 0, NOTHING, 0
        for batch in batches:
            out = []

            def insert(key: int | None) -> None:
                nonlocal place, ending, turn
                while edits[place : place + 1] == "I":
                    ending = AFTER[ending]
                    out.append((key, turn, NAMES[ending], ""))
                    place, turn = place + 1, turn + 1

            for conv_id, unnamed, is_turn, role, text in _columns(batch, "conv_id", "unnamed", "is_turn", "role", "text"):
                key = None if unnamed else conv_id
                if not is_turn:
                    edits, place, ending, turn = text, 0, NOTHING, 0
                else:
                    edit, place = edits[place], place + 1
                    if edit != "D":
                        system = edit == "K" and role[:1] == "s"
                        ending = SYSTEM if system else AFTER[ending]
                        out.append((key, turn, role if edit == "K" else NAMES[ending], text))
                        turn += 1
                insert(key)
            yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"]).astype({"conv_id": "Int64"})

    return rows.mapInPandas(apply, "conv_id long, turn long, role string, text string")
