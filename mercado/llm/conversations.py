"""Repairing conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits that lead there form a path
through a lattice of (turns read, what was said last); two Dijkstra searches,
one from either end, meet on it. All paths of the least cost are compared, and
the one whose edits read first in the alphabet wins.

A conversation is read in order by one task, since its audit is one string, but
in stretches of ``STRETCH`` turns: for each, the cheapest way between any two
states is found on its own, so that memory and time stay in proportion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.llm.tables import map_texts

STRETCH = 128
WHITE = " \t\n\v\f\r"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5

#: What was said last: nothing, a system turn, a user's, an assistant's. Which role may follow, and the state after it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A turn that has to go.
GONE = "-"

REPORT = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _steps(state: int, turn: str | None) -> Iterator[tuple[int, str, int, bool]]:
    """(cost, edit, next state, whether the turn is used up) of every edit in ``state`` before ``turn``."""
    for role, after in NEXT[state].items():
        if after != SYSTEM:
            yield INSERT_COST, INSERT, after, False
    if turn is None:
        return
    yield DELETE_COST, DELETE, state, True
    if turn == GONE:
        return
    cut = CUT_COST if turn.isupper() else 0
    for role, after in NEXT[state].items():
        if role == turn.lower():
            yield cut, KEEP, after, True
        elif after != SYSTEM:
            yield cut + REROLE_COST, REROLE, after, True


@lru_cache(1 << 16)
def cheapest(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The least cost from state ``start`` over ``turns`` to one of ``ends``, and its alphabetically first edits.

    ``turns`` has one letter a turn: the role's initial, a capital if the text is
    cut off, or ``GONE``. Both searches settle a node with its final cost and its
    first audit: ties in cost are taken in reading order, so edits that are free
    are followed before their targets settle. The searches stop only once no
    further crossing can cost as little as the best one.
    """
    n = len(turns)
    onward = {}
    back: dict[tuple[int, int], list] = {}
    for i in range(n + 1):
        for state in range(4):
            onward[i, state] = [
                (cost, edit, (i + used, after)) for cost, edit, after, used in _steps(state, turns[i] if i < n else None)
            ]
            for cost, edit, node in onward[i, state]:
                back.setdefault(node, []).append((cost, edit, (i, state)))
    forward, reverse = {}, {}
    ahead, behind = [(0, 0, "", start)], [(0, -n, "", end) for end in sorted(ends)]
    best = None

    def cross(cost: int, audit: str) -> None:
        nonlocal best
        if best is None or (cost, audit) < best:
            best = cost, audit

    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best[0]):
        cost, i, audit, state = heappop(ahead)
        if (i, state) not in forward:
            forward[i, state] = cost, audit
            if (i, state) in reverse:
                cross(cost + reverse[i, state][0], audit + reverse[i, state][1])
            for more, edit, node in onward[i, state]:
                if node in reverse:
                    cross(cost + more + reverse[node][0], audit + edit + reverse[node][1])
                if node not in forward:
                    heappush(ahead, (cost + more, node[0], audit + edit, node[1]))
        cost, i, audit, state = heappop(behind)
        if (-i, state) not in reverse:
            reverse[-i, state] = cost, audit
            if (-i, state) in forward:
                cross(forward[-i, state][0] + cost, forward[-i, state][1] + audit)
            for more, edit, node in back.get((-i, state), ()):
                if node in forward:
                    cross(forward[node][0] + more + cost, forward[node][1] + edit + audit)
                if node not in reverse:
                    heappush(behind, (cost + more, -node[0], edit + audit, node[1]))
    return best


def plan(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, found stretch by stretch."""
    reached = {NOTHING: (0, "")}
    cuts = range(0, max(len(turns), 1), STRETCH)
    for at in cuts:
        stretch, last = turns[at : at + STRETCH], at == cuts[-1]
        found: dict[int, tuple[int, str]] = {}
        for state, (cost, audit) in reached.items():
            for ends in [SOUND] if last else [(end,) for end in range(4)]:
                way = cheapest(stretch, state, ends)
                if way:
                    candidate = cost + way[0], audit + way[1]
                    found[ends[0]] = min(found.get(ends[0], candidate), candidate)
        reached = found
    return reached[SOUND[0]]


def _marks(turns: DataFrame) -> DataFrame:
    """What the plan needs to know of each turn, without its text."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), _role().alias("role"), *_order(),
        F.ltrim(text, F.lit(WHITE)).eqNullSafe("").alias("blank"), (~F.right(text, F.lit(1)).isin(*".!?")).alias("cut"),
    )


def _role() -> Column:
    return F.coalesce("role", F.lit(" "))


def _order() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.left(text, F.lit(64)).alias("head"), F.unhex(F.md5(text)).alias("digest")]


def _by_conversation(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together in one task, by turn (null first), role and text."""
    order = ["conv_id", *first, "turn", "role", "head", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batched(rows: Iterable[tuple], schema: pa.Schema, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``rows`` as batches of about ``limit`` characters."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size >= limit:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _examined(conv_id, turns: Iterable[dict]) -> tuple:
    """One conversation's row of the report."""
    blank = duplicate = truncated = illegal = distinct = 0
    first = last = before = None
    seen, letters = set(), []
    for t in turns:
        if t["turn"] is not None:
            if first is None:
                first = t["turn"]
            distinct += t["turn"] != last
            last = t["turn"]
        key, initial = (t["role"], t["digest"]), t["role"][:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if t["blank"] or key in seen:
            blank += t["blank"]
            duplicate += not t["blank"]
            letters.append(GONE)
            continue
        seen.add(key)
        truncated += t["cut"]
        letter = initial if initial in ("s", "u", "a") else "o"
        letters.append(letter.upper() if t["cut"] else letter)
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, blank, duplicate, truncated, illegal, *plan("".join(letters))


def examined(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and the cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last, and
    ``illegal`` neighbouring turns whose roles may not follow one another. Each
    turn counts for its first fault: ``blank`` (only white space, or null),
    ``duplicate`` (role and text came before in the conversation) or ``truncated``
    (no full stop, exclamation or question mark at the end). ``audit`` has a letter
    per edit: K keep, R give the other role, D delete, I insert an empty turn.

    Turns with equal numbers, and those without one (which come first), are taken
    by role and text. A null role matches none. Other columns play no part, and no
    turns give no rows.
    """
    schema = REPORT.format(id=turns.schema["conv_id"].dataType.simpleString())

    def run(batches):
        rows = groupby(_records(batches), itemgetter("conv_id"))
        yield from _batched((_examined(conv, group) for conv, group in rows), out)

    out = pa.schema([(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")])
    out = out.set(0, pa.field("conv_id", _arrow_type(turns, "conv_id"))).append(pa.field("audit", pa.string()))
    return map_texts(_by_conversation(_marks(turns)), run, schema)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def _mended(turns: Iterator[dict]) -> Iterator[tuple]:
    """The turns of one conversation after its audit, which comes as the first row."""
    first = next(turns)
    state, place = NOTHING, 0
    for edit in first["audit"]:
        turn = None if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == KEEP:
            role, text = turn["role"], turn["text"]
            state = NEXT[state][role[0]]
        else:
            state = ASSISTANT if state == USER else USER
            role, text = ROLES[state], turn["text"] if turn else ""
        yield first["conv_id"], place, edit, role, text
        place += 1


def repaired(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The sound conversations: (conv_id, turn, edit, role, text), with turns numbered anew from 0.

    ``report`` is what ``examined`` found for the same ``turns``. Rows come in
    order within a partition, and a conversation is never split. One from which
    every turn was deleted has no rows.
    """
    held = turns.select(
        "conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), _role().alias("role"), *_order(), "text",
    )
    audits = report.select("conv_id", F.lit(0).alias("part"), "audit")
    together = _by_conversation(audits.unionByName(held, allowMissingColumns=True), "part").drop("head", "digest", "turn")
    kind = _arrow_type(turns, "conv_id")
    out = pa.schema([("conv_id", kind), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches):
        groups = groupby(_records(batches), itemgetter("conv_id"))
        yield from _batched((row for _, group in groups for row in _mended(group)), out)

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, edit string, role string, text string"
    return map_texts(together, run, schema)
