"""Repairs of conversations against a search that keeps whole edit strings.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from retailflow.llm import conversation_repair as repair


def plain_repair(turns):
    """Cheapest cost and first edit string over all ways, with the repaired turns."""
    seen, faults = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, "", ())}

    def offer(ways, roles, way):
        if re.fullmatch(r"s?(ua)*u?", roles):
            key = "e" if not roles else "s" if roles == "s" else roles[-1]
            if key not in ways or (way[0], way[1]) < ways[key][1][:2]:
                ways[key] = (roles, way)

    ways = {"e": ("", (0, "", ()))}
    for (role, text), fault in [*zip(turns, faults), ((None, None), "end")]:
        for _ in range(3):
            for roles, (cost, edits, out) in list(ways.values()):
                for new in ("user", "assistant"):
                    offer(ways, roles + new[0], (cost + 2, edits + "I", (*out, (new, ""))))
        if fault == "end":
            break
        further, extra = {}, fault == "truncated"
        for roles, (cost, edits, out) in ways.values():
            offer(further, roles, (cost + 3, edits + "D", out))
            if fault not in ("blank", "duplicate"):
                if role:
                    offer(further, roles + role[0], (cost + extra, edits + "K", (*out, (role, text))))
                for new in ("user", "assistant"):
                    offer(further, roles + new[0], (cost + 2 + extra, edits + "R", (*out, (new, text))))
        ways = further
    cost, edits, out = min(way for roles, way in ways.values() if re.fullmatch("(s?(ua)+)?", roles))
    return {"cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")}}


def made_up(draw, length):
    texts = ["Yes.", "no", "Why?", "", " \n", "Go on!", *[f"Text {draw.randrange(10 ** 6)}." for _ in range(12)]]
    usual = ["system"] * draw.choice([0, 1]) + ["user", "assistant"] * length
    return [(draw.choice(["system", "user", "assistant", "tool"]) if draw.random() < 0.3 else usual[k], draw.choice(texts)) for k in range(length)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_equal_those_of_a_plain_search(spark, partitions):
    draw = random.Random(partitions)
    turns = {k: made_up(draw, draw.choice([1, 2, 3, 5, 8])) for k in range(150)}
    turns |= {500: made_up(draw, 400), 501: [("user", "Same.")] * 30, 502: [("assistant", f"Reply {k}.") for k in range(40)]}
    rows = [(k, i, *turn, "left alone") for k, conversation in turns.items() for i, turn in enumerate(conversation)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, slice string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = {r["conv_id"]: r.asDict() for r in repair.repair_report(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.keys() == turns.keys()
    for k, conversation in turns.items():
        expected = plain_repair(conversation)
        assert {name: found[k][name] for name in expected} == expected, (k, conversation)
        letters = [role[0] for role, _ in conversation]
        assert found[k]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        assert found[k]["gaps"] == 0


def test_decided_edits_leave_memory():
    search, held, decided = repair.Search(), 0, 0
    for k in range(20_000):
        decided += len(search.add(("ua"[k % 2] if k % 11 else "s", None if k % 7 else "truncated")))
        held = max(held, k + 1 - decided)
    assert held < 50


def test_unusual_turns(spark):
    rows = [(1, None, "user", "First."), (1, 3, "assistant", "Then."), (1, 9, None, "Who?"), (2, 1, "user", None), (None, 1, "user", "Hm."), (None, 1, "user", "Hm.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair.repair_report(table, ids).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (5, 0, 0, 1, 3, "KKD"), 2: (0, 1, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, ""), None: (0, 0, 1, 1, 5, "KDI")}
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2].repaired_sha256 == found[3].repaired_sha256 == empty
    assert repair.repair_report(table.limit(0)).count() == 0
    kept = repair.repair_edits(table).filter("edit <> 'D' and conv is null").orderBy("place").collect()
    assert [(r.turn, r.role, r.text) for r in kept] == [(1, "user", "Hm."), (None, "assistant", "")]
