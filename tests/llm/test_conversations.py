"""Conversation repair against a search over every sequence of edits."""

import itertools
import random
import re

from mercado.llm import conversations as C

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def every_repair(turns, spare):
    """(cost, audit) of all edits of ``turns`` with at most ``spare`` inserted turns, tried one by one."""
    best = None
    for n in range(spare + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
            for edits in itertools.product("KRD", repeat=len(turns)):
                if any(t == "-" and e != "D" for t, e in zip(turns, edits)):
                    continue
                slots = []
                for i in range(len(turns) + 1):
                    slots += [("I", "ua")] * places.count(i)
                    if i < len(turns):
                        slots.append((edits[i], {"K": turns[i].lower(), "R": "ua", "D": [""]}[edits[i]]))
                if not any(re.fullmatch("(s?(ua)+)?", "".join(p)) for p in itertools.product(*[s[1] for s in slots])):
                    continue
                cost = sum(COST[e] for e, _ in slots) + sum(5 for t, e in zip(turns, edits) if t.isupper() and e != "D")
                audit = "".join(e for e, _ in slots)
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_repair_is_the_best_of_all():
    rng = random.Random(4)
    cases = ["", "u", "a", "s", "o", "-", "sua", "Ua", "ss"] + ["".join(rng.choices("uuaasoUAS-", k=rng.randint(2, 5))) for _ in range(60)]
    for turns in cases:
        assert C.plan(turns) == every_repair(turns, 2), turns


def test_stretches_give_the_same_as_one_search(monkeypatch):
    rng = random.Random(5)
    cases = ["".join(rng.choices("uaoUs-A", k=40)) for _ in range(20)]
    whole = [C.plan(t) for t in cases]
    monkeypatch.setattr(C, "STRETCH", 3)
    assert [C.plan(t) for t in cases] == whole


SCHEMA = "conv_id long, turn int, role string, text string, audit string, part int"
# Made-up conversations with faults for this test; the last two columns only clash with names used inside.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
    (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 4, "assistant", "Hi. \n"), (2, 5, "user", "Cut off"),
    (3, None, None, None), (3, None, "user", " \t"),
    (4, 1, "user", "One."), (4, 2, "user", "Two!"),
    (5, 0, None, "Who am I?"), (5, 1, "assistant", "x" * 300_000 + "."),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "?", 7) for t in TURNS], SCHEMA).repartition(5)
    report = C.examined(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KDKD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 1, 1, "KR"),
        5: (0, 0, 0, 0, 1, 1, "RK"),
    }
    mended = {}
    for r in sorted(C.repaired(turns, report).collect()):
        mended.setdefault(r.conv_id, []).append((r.turn, r.role, r.text[:9]))
    assert mended == {
        1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")],
        2: [(0, "user", "Hello."), (1, "assistant", "Hi. \n")],
        4: [(0, "user", "One."), (1, "assistant", "Two!")],
        5: [(0, "user", "Who am I?"), (1, "assistant", "xxxxxxxxx")],
    }


def test_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(*t, "?", 7) for t in TURNS[:3]] * 2, SCHEMA)
    assert [tuple(r)[1:] for r in C.examined(turns).collect()] == [(0, 0, 3, 0, 3, 6, "KDKDKD")]
    assert C.examined(turns.limit(0)).count() == 0
    assert C.repaired(turns.limit(0), C.examined(turns.limit(0))).count() == 0
