import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitalis.llm import conversations
from vitalis.llm.conversations import repair_plans, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
COMPLETE = re.compile("(s?(ua)+)?")


def first_faults(turns):
    """blank, duplicate, truncated or None for each (role, text)."""
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def every_repair(turns):
    """The cheapest of all repairs, the first in ASCII order, by trying them."""
    faults = first_faults(turns)
    new = [("user", ""), ("assistant", "")]
    best = None
    # r, a: rerole to user or assistant.
    for edits in itertools.product("KDra", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        cost = sum({"K": 0, "D": 3}.get(e, 2) + (f == "truncated" and e != "D") for e, f in zip(edits, faults))
        for places in itertools.product(range(3), repeat=len(turns) + 1):
            if best and cost + 2 * sum(places) > best[0]:
                continue
            for roles in itertools.product(new, repeat=sum(places)):
                roles, audit, lines = iter(roles), "", []
                for k, n in enumerate(places):
                    audit += "I" * n
                    lines += [next(roles) for _ in range(n)]
                    if k < len(turns):
                        edit, (role, text) = edits[k], turns[k]
                        audit += "R" if edit in "ra" else edit
                        if edit != "D":
                            lines.append(({"r": "user", "a": "assistant"}.get(edit, role), text))
                if COMPLETE.fullmatch("".join(role[:1] or "-" for role, _ in lines)):
                    found = cost + 2 * sum(places), audit, lines
                    best = min(best, found) if best else found
    return best


def test_plans_are_the_cheapest_of_all(spark):
    draw = random.Random(1)
    # Made-up turns.
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "and", "\n", "", "why? ", "x "]
    chats = {c: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 3))] for c in range(250)}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in repair_plans(frame).collect()}
    repaired = defaultdict(list)
    for r in repaired_turns(frame).orderBy("conv_id", "turn").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert len(found) == len(chats)
    for c, turns in chats.items():
        cost, audit, lines = every_repair(turns)
        assert (found[c].cost, found[c].audit) == (cost, audit), turns
        assert repaired[c] == lines
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        assert found[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        faults = first_faults(turns)
        assert [found[c][name] for name in ("blank", "duplicate", "truncated")] == [faults.count(n) for n in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert found[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_a_long_conversation_over_many_batches(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    n = 25_000
    # Made-up turns: every tenth assistant turn is missing.
    turns = spark.range(n).where("id % 20 != 9").select(
        F.lit(5).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"),
    )
    row = repair_plans(turns.orderBy(F.rand(1))).first()
    assert row.gaps == n // 20 and row.illegal == n // 20
    assert row.cost == 2 * (n // 20) and row.audit.count("I") == n // 20 and row.audit[:11] == "KKKKKKKKKIK"
    lines = [f"user:{i}." if i % 2 == 0 else "assistant:" if i % 20 == 9 else f"assistant:{i}." for i in range(n)]
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_conversations(spark):
    rows = [
        (None, 1, "assistant", "B."), (None, 0, "user", "A."), (1, None, None, None), (1, None, "user", "Late."), (1, 3, "user", "Late."),
        (2**60 + 1, 2**60, "user", "Big."), (2**60 + 1, 2**60 + 2, "assistant", "Big."), (3, 0, "user", "x" * 100_000), (3, 0, "user", "x" * 100_000),
    ]
    frame = spark.createDataFrame(rows, TURNS)
    for name in ("copy", "fault", "audit", "cost", "unnamed", "is_turn"):
        frame = frame.withColumn(name, F.lit("kept"))
    found = {r.conv_id: r for r in repair_plans(frame).collect()}
    assert set(found) == {None, 1, 2**60 + 1, 3}
    assert (found[None].audit, found[None].gaps) == ("KK", 0)
    # The turns without a number come first, and count as no gap.
    assert (found[1].blank, found[1].duplicate, found[1].gaps, found[1].audit) == (1, 1, 0, "DKDI")
    assert (found[2**60 + 1].gaps, found[2**60 + 1].audit) == (1, "KK")
    assert (found[3].truncated, found[3].duplicate) == (1, 1)
    assert repair_plans(frame.limit(0)).count() == 0 and repaired_turns(frame.limit(0)).count() == 0
    assert repaired_turns(frame).where("conv_id is null").count() == 2
