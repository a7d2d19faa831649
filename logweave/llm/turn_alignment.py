"""Aligning a run of chat turns with the alternating role string at the least cost.

A sound conversation is empty, or an optional system turn followed by user and assistant turns in
alternation. The role string of each length is therefore fixed by its first role, and repairing a
conversation is an edit distance: :func:`align` fills a Wagner-Fischer table for every feasible
length, inside the Ukkonen band that the cheapest repair found so far leaves open, and traces back
the audit of each. The cheapest audit wins; of equal ones, the first in ASCII order.

Turns are letters: ``s``, ``u``, ``a`` for a role's initial, ``o`` for another role, upper case for
a truncated text, and ``x`` for a turn that has to go. An audit has one letter an edit: Delete,
Insert (of an empty turn), Keep, Rerole.

Long conversations are aligned in segments. An edit belongs to the segment of its turn, inserts to
that of the next turn, so a segment depends on its neighbours only through the roles at its borders.
:func:`border_table` tells the least cost for each pair of them, :func:`join_tables` chains two such
tables, and :func:`audit_run` aligns the segments one after another.
"""

from __future__ import annotations

import itertools
from functools import lru_cache, reduce
from math import inf
from typing import NamedTuple

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: The role before a turn, by number: none yet, system, user, assistant.
START = 0
INITIALS = "-sua"
_OPENINGS = {"-": ("u", "su"), "s": ("u",), "u": ("a",), "a": ("u",)}

#: What it costs to complete a conversation that has ended after each role, and how.
CLOSING = {0: "", 1: "II", 2: "I", 3: ""}
ENDING = tuple(float(INSERT * len(CLOSING[role])) for role in range(4))

SEGMENT = 32


class Alignment(NamedTuple):
    cost: float
    audit: str
    roles: str  # the role after each edit that yields a turn, "-" for a deletion
    end: int


def _targets(start: int, length: int) -> list[str]:
    """The role strings of ``length`` turns that may follow the role ``start``."""
    targets = set()
    for opening in _OPENINGS[INITIALS[start]]:
        other = "a" if opening[-1] == "u" else "u"
        targets.add((opening + (other + opening[-1]) * length)[:length])
    return sorted(targets)


def _gap(net: int) -> int:
    """The least cost of ``net`` more turns than there were."""
    return INSERT * net if net > 0 else -DELETE * net


def _edits(turn: str, want: str | None) -> list[tuple[str, int]]:
    """What can be done with a turn where the target wants a role (None: nothing), in ASCII order."""
    edits = [("D", DELETE)]
    if want in ("u", "a"):
        edits.append(("I", INSERT))
    if want and turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        if turn.lower() == want:
            edits.append(("K", extra))
        elif want != "s":
            edits.append(("R", REROLE + extra))
    return edits


def _fill(turns: str, target: str, slack: float) -> tuple[list[dict[int, float]], list[int]]:
    """Costs of editing ``turns[i:]`` into ``target[j:]`` for the cells within ``slack`` of the diagonal."""
    kept = [0, *itertools.accumulate(turn != "x" for turn in turns)]
    net = len(target) - kept[-1]
    around = len(target) if slack == inf else int(slack - _gap(net)) // (INSERT + DELETE)
    table: list[dict[int, float]] = [{} for _ in turns] + [{len(target): 0.0}]
    for i in range(len(turns) - 1, -1, -1):
        row, below = table[i], table[i + 1]
        low = max(0, kept[i] + min(0, net) - around)
        for j in range(min(len(target), kept[i] + max(0, net) + around), low - 1, -1):
            want = target[j] if j < len(target) else None
            row[j] = min(cost + _next(row, below, edit, j) for edit, cost in _edits(turns[i], want))
    return table, kept


def _next(row: dict[int, float], below: dict[int, float], edit: str, j: int) -> float:
    return row.get(j + 1, inf) if edit == "I" else below.get(j + (edit != "D"), inf)


@lru_cache(maxsize=1 << 16)
def align(turns: str, start: int, finish: tuple[float, ...]) -> Alignment:
    """The cheapest repair of ``turns`` after the role ``start``.

    ``finish`` adds a cost for each role that the run may end with. ``end`` is the role it ends with.
    """
    total = sum(turn != "x" for turn in turns)
    forced = DELETE * (len(turns) - total)
    best = Alignment(inf, "", "", start)
    for length in sorted(range(2 * len(turns) + 1), key=lambda n: _gap(n - total)):
        for target in _targets(start, length):
            end = INITIALS.index(target[-1]) if target else start
            slack = best.cost - forced - finish[end]
            if finish[end] == inf or _gap(length - total) > slack:
                continue
            table, _ = _fill(turns, target, slack)
            cost = table[0].get(0, inf) + finish[end]
            if cost <= best.cost and cost < inf:
                best = min(best, Alignment(cost, *_trace(turns, target, table), end))
    return best


def _trace(turns: str, target: str, table: list[dict[int, float]]) -> tuple[str, str]:
    """The first cheapest audit in ASCII order, and the role that each edit yields."""
    i = j = 0
    audit, roles = [], []
    while i < len(turns):
        want = target[j] if j < len(target) else None
        edit = next(e for e, cost in _edits(turns[i], want) if cost + _next(table[i], table[i + 1], e, j) == table[i][j])
        audit.append(edit)
        roles.append("-" if edit == "D" else want)
        i, j = i + (edit != "I"), j + (edit != "D")
    return "".join(audit), "".join(roles)


#: For each role before and at the end of a run: its least cost, and the place of its audit among
#: those with the same role before.
Table = tuple[tuple[tuple[float, int], ...], ...]


def _ranked(ways: list[tuple]) -> tuple[tuple[float, int], ...]:
    order = sorted(range(4), key=lambda end: ways[end][1:])
    return tuple((ways[end][0], order.index(end)) for end in range(4))


@lru_cache(maxsize=1 << 16)
def _segment_table(turns: str) -> Table:
    only = [tuple(0.0 if role == end else inf for role in range(4)) for end in range(4)]
    return tuple(_ranked([align(turns, start, only[end])[:2] for end in range(4)]) for start in range(4))


def join_tables(first: Table, second: Table) -> Table:
    """The table of two runs in a row."""
    return tuple(
        _ranked([min((row[m][0] + second[m][end][0], row[m][1], second[m][end][1]) for m in range(4)) for end in range(4)])
        for row in first
    )


def _segments(turns: str) -> list[str]:
    return [turns[i : i + SEGMENT] for i in range(0, len(turns), SEGMENT)]


def border_table(turns: str) -> Table:
    """The table of a run of any length."""
    return reduce(join_tables, map(_segment_table, _segments(turns)))


def audit_run(turns: str, start: int, finish: tuple[float, ...], last: bool) -> list[tuple[str, str]]:
    """Per turn, the edits up to and with its own, and their roles; ``last``: the conversation ends here."""
    segments = _segments(turns)
    finishes = [finish]
    for segment in reversed(segments[1:]):
        finishes.append(tuple(align(segment, role, finishes[-1]).cost for role in range(4)))
    edits: list[tuple[str, str]] = []
    for segment, after in zip(segments, reversed(finishes)):
        found = align(segment, start, after)
        begin = 0
        for at, edit in enumerate(found.audit, 1):
            if edit != "I":
                edits.append((found.audit[begin:at], found.roles[begin:at]))
                begin = at
        start = found.end
    if last and CLOSING[start]:
        edits[-1] = edits[-1][0] + CLOSING[start], edits[-1][1] + "ua"[-len(CLOSING[start]) :]
    return edits


def chain_runs(tables: list[Table]) -> list[tuple[int, tuple[float, ...]]]:
    """For the runs of one conversation in order: the role before each, and the cost of each end."""
    finishes = [ENDING]
    for table in reversed(tables[1:]):
        finishes.append(tuple(min(cost + after for (cost, _), after in zip(row, finishes[-1])) for row in table))
    borders, start = [], START
    for table, finish in zip(tables, reversed(finishes)):
        borders.append((start, finish))
        start = min(range(4), key=lambda end: (table[start][end][0] + finish[end], table[start][end][1]))
    return borders
