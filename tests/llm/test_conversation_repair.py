"""Conversation repair against an exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from logweave.llm import conversation_repair, turn_alignment

FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
KIND = "conv_id int, turn int, role string, text string"


def cheapest(letters: str) -> tuple[int, str]:
    """Cost and audit of the best of all repairs, the first in ASCII order if several cost the same."""

    @lru_cache(None)
    def rest(i: int, role: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(letters) and role in ("", "a") else []
        if i < len(letters):
            turn = letters[i]
            ways.append((4, "D", i + 1, role, 0))
            for new in FOLLOWERS[role] if turn != "x" else "":
                extra = 3 if turn.isupper() else 0
                if turn.lower() == new:
                    ways.append((extra, "K", i + 1, new, 0))
                elif new != "s":
                    ways.append((3 + extra, "R", i + 1, new, 0))
        if inserted < 3:
            ways += [(3, "I", i, new, inserted + 1) for new in FOLLOWERS[role] if new != "s"]
        found = []
        for way in ways:
            cost, audit = rest(*way[2:]) if len(way) > 2 else (0, "")
            found.append((way[0] + cost, way[1] + audit))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("segment", [1, 3, 32])
def test_audits_are_the_cheapest_and_first(monkeypatch, segment):
    monkeypatch.setattr(turn_alignment, "SEGMENT", segment)
    rng = random.Random(segment)
    for _ in range(1500):
        letters = "".join(rng.choices("suaoSUAOx", weights=[2, 5, 5, 1, 1, 2, 2, 1, 3], k=rng.randint(1, 11)))
        edits = turn_alignment.audit_run(letters, turn_alignment.START, turn_alignment.ENDING, True)
        assert "".join(e for e, _ in edits) == cheapest(letters)[1]
        cuts = sorted(rng.sample(range(1, len(letters)), min(len(letters) - 1, 2)))
        parts = [letters[a:b] for a, b in itertools.pairwise([0, *cuts, len(letters)])]
        borders = turn_alignment.chain_runs([turn_alignment.border_table(p) for p in parts])
        chained = [turn_alignment.audit_run(p, *b, i == len(parts)) for i, (p, b) in enumerate(zip(parts, borders), 1)]
        assert sum(chained, []) == edits


def expected(rows: list[tuple]) -> tuple:
    """The report of one conversation, worked out plainly."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
    seen, letters, faults = set(), "", []
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(conversation_repair.BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        known = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else known.upper() if fault else known
        faults.append(fault)
    cost, audit = cheapest(letters)
    lines, left = [], iter(rows)
    order = {"": "u", "s": "u", "u": "a", "a": "u"}
    before = ""
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            before = role[:1] if edit == "K" else order[before]
            lines.append(f"{role if edit == 'K' else conversation_repair.ROLES[before]}:{text or ''}")
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(r[1] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def report(spark, rows):
    turns = spark.createDataFrame(rows, KIND)
    found = conversation_repair.conversation_reports(conversation_repair.repair_structure(turns)).collect()
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_reports_equal_a_plain_search(spark):
    # Made-up turns with missing numbers, roles and texts, blank, repeated and cut-off ones.
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "Because\n", "  ", "", None, "Ümläut ❤.", "Fine. \t"]
    rows = []
    for name in [*range(150), None]:
        for _ in range(rng.randint(1, 9)):
            turn = rng.choice([None, *range(8)])
            rows.append((name, turn, rng.choice(["user", "assistant", "system", "tool", None, "user"]), rng.choice(texts)))
    found = report(spark, rows)
    assert set(found) == {r[0] for r in rows}
    for name in found:
        assert found[name] == expected([r[1:] for r in rows if r[0] == name]), name


def test_a_long_conversation_is_repaired_in_parts(spark):
    # One made-up conversation that the sort spreads over partitions.
    rng = random.Random(6)
    rows = [(1, i, rng.choice(["user", "assistant", "system"]), f"Turn {i}" + rng.choice([".", ""])) for i in range(700)]
    rows += [(2, i, ("user", "assistant")[i % 2], f"Fine {i}.") for i in range(10)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows, KIND)
        edits = conversation_repair.repair_structure(turns)
        assert len({r.position >> 33 for r in edits.where("conv_id = 1").select("position").collect()}) > 1
        found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.conversation_reports(edits).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {n: expected([r[1:] for r in rows if r[0] == n]) for n in (1, 2)}


def test_clashing_columns_long_texts_and_empty_tables(spark):
    from pyspark.sql import functions as F

    turns = spark.createDataFrame([(1, 0, "user", "word " * 200_000 + "."), (1, 1, "assistant", "Good.")], KIND)
    clashing = turns.withColumns({c: F.lit("clash") for c in ("part", "at", "mark", "ending", "fault", "letter", "edits", "step")})
    edits = conversation_repair.repair_structure(clashing)
    assert [(r.edit, r.role, len(r.text)) for r in edits.orderBy("position").collect()] == [("K", "user", 1_000_001), ("K", "assistant", 5)]
    assert report(spark, []) == {}
