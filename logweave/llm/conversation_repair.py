"""Structure repair: finds faulty turns and edits each conversation into a sound one at the least cost.

A turn is blank (no character but white space), a duplicate (role and text occur earlier in its
conversation) or truncated (its last character other than white space ends no sentence); the first
that applies counts. Blank turns and duplicates are deleted. The other turns are kept, given another
role or deleted, and empty turns inserted, so that an optional system turn and alternating user and
assistant turns remain (see :mod:`logweave.llm.turn_alignment`).

The turns are sorted over all partitions, so a long conversation is spread over several. Each task
sums up its ends of conversations in a small table; these are chained, then all parts are aligned at
once. Only a conversation's report, whose hash runs over the whole text in order, is made by one
task, which holds one batch of turns at a time.

Defined results: turns are ordered by number, those without one first, equal ones by role and text; a
null role or text is empty; turns without a conversation id are taken as one conversation; a repeated
row is a duplicate; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import turn_alignment as alignment
from logweave.llm.text import map_batches, save

BLANKS = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, list[int], str]]:
    """Runs of one conversation in one partition of the sorted turns: (part, conversation, places, letters)."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    part, at, conversation, letter = (column.to_pylist() for column in pa.Table.from_batches(held).columns)
    for (number, name), run in itertools.groupby(range(len(at)), key=lambda i: (part[i], conversation[i])):
        places = list(run)
        yield number, name, [at[i] for i in places], "".join(letter[i] for i in places)


def _placed(turns: DataFrame) -> DataFrame:
    """The turns with their place in the order of all turns, and what tells their faults."""
    plain = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ending = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    order = ["conv_id", "turn", "role", "mark"]
    marked = plain.withColumns({"mark": F.md5("text"), "ending": ending})
    placed = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    return save(placed.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "turns")


def _with_faults(placed: DataFrame) -> DataFrame:
    """Place, conversation, fault and letter of each turn."""
    firsts = placed.groupBy("conv_id", "role", "mark").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNull(), known).otherwise(F.upper(known))
    return placed.join(firsts, "at", "left").select("part", "at", "conv_id", "role", fault.alias("fault")).select(
        "part", "at", "conv_id", letter.alias("letter"), "fault"
    )


def repair_structure(turns: DataFrame) -> DataFrame:
    """All edits of ``turns(conv_id, turn, role, text)`` in the order of ``position`` and ``step``.

    ``edit`` is Delete, Insert, Keep or Rerole by its initial. Without the deleted turns, the rows
    are the repaired conversation. ``turn``, ``fault`` and ``old_role`` are those of the given turn,
    null for an inserted one.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    placed = _placed(turns)
    found = save(_with_faults(placed), "faults")
    slim = found.select("part", "at", "conv_id", "letter").repartition("part").sortWithinPartitions("at")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {"part": [], "first": [], "conv_id": [], "costs": [], "ranks": []}
        for part, runs in itertools.groupby(_runs(batches), key=lambda run: run[0]):
            runs = list(runs)
            for _, conversation, at, letters in runs if len(runs) < 3 else (runs[0], runs[-1]):
                cells = [cell for row in alignment.border_table(letters) for cell in row]
                values = part, at[0], conversation, [float(c) for c, _ in cells], [r for _, r in cells]
                for name, value in zip(columns, values):
                    columns[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns.values(), end_fields)], schema=end_fields)

    end_fields = pa.schema([
        ("part", pa.int32()), ("first", pa.int64()), ("conv_id", _arrow_type(turns)),
        ("costs", pa.list_(pa.float64())), ("ranks", pa.list_(pa.int32())),
    ])
    # At most the first and the last conversation of each partition go on in another one.
    rows = map_batches(slim, ends, f"part int, first long, conv_id {kind}, costs array<double>, ranks array<int>").collect()
    borders: dict[int, tuple[int, tuple[float, ...], bool]] = {}
    for _, runs in itertools.groupby(sorted(rows, key=lambda r: r.first), key=lambda r: r.conv_id):
        runs = list(runs)
        tables = [tuple(tuple(zip(r.costs[i : i + 4], r.ranks[i : i + 4])) for i in range(0, 16, 4)) for r in runs]
        for run, (start, finish) in zip(runs, alignment.chain_runs(tables)):
            borders[run.first] = start, finish, run is runs[-1]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, at, letters in _runs(batches):
            edits = alignment.audit_run(letters, *borders.get(at[0], (alignment.START, alignment.ENDING, True)))
            yield pa.RecordBatch.from_pydict({
                "at": pa.array(at, pa.int64()),
                "edits": pa.array([list(e) for e, _ in edits], pa.list_(pa.string())),
                "roles": pa.array([[ROLES.get(r) for r in roles] for _, roles in edits], pa.list_(pa.string())),
            })

    decided = map_batches(slim, decide, "at long, edits array<string>, roles array<string>")
    steps = placed.drop("part", "mark", "ending").join(found.select("at", "fault"), "at").join(decided, "at").select(
        "conv_id", F.col("at").alias("position"), "turn", "role", "text", "fault",
        F.posexplode(F.arrays_zip("edits", "roles")).alias("step", "new"),
    )
    inserted = F.col("new.edits") == "I"
    own = lambda column: F.when(~inserted, F.col(column)).alias(column)
    return steps.select(
        "conv_id", "position", "step", F.col("new.edits").alias("edit"),
        F.when(F.col("new.edits").isin("D", "K"), F.col("role")).otherwise(F.col("new.roles")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        own("turn"), own("fault"), F.when(~inserted, F.col("role")).alias("old_role"),
    )


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return turns.select("conv_id").limit(0).toArrow().schema.field(0).type


class _Report:
    """What is known of one conversation after some of its edits."""

    def __init__(self) -> None:
        self.turns: list[int] = []  # the first, the latest and how many different ones
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.before: str | None = None
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, edit: str, role: str, text: str, turn: int | None, fault: str | None, old_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"D": alignment.DELETE, "I": alignment.INSERT, "K": 0, "R": alignment.REROLE}[edit]
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if fault == "truncated" and edit != "D":
                self.cost += alignment.TRUNCATED
            initial = old_role[:1]
            if self.before is not None and self.before + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = initial
            if turn is not None and (not self.turns or turn != self.turns[1]):
                self.turns = [self.turns[0] if self.turns else turn, turn, self.turns[2] + 1 if self.turns else 1]
        if edit != "D":
            self.digest.update(self.joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.joint = b"\n"

    def row(self) -> tuple:
        first, last, different = self.turns or (0, 0, 1)
        return last - first + 1 - different, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_structure`: its faults, its edits and their cost.

    ``gaps`` counts missing turn numbers, ``illegal`` the given turns whose role cannot follow the one
    before; ``repaired_sha256`` is of the repaired turns as ``role:text`` lines.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    fields = pa.schema([("conv_id", _arrow_type(edits)), *((n.split()[0], pa.int64() if "long" in n else pa.string()) for n in REPORT.split(", "))])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        name, current = None, None
        for batch in batches:
            for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conversation != name:
                    if current:
                        done.append((name, *current.row()))
                    name, current = conversation, _Report()
                current.add(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), fields)], schema=fields)
                done = []
        if current:
            last = (name, *current.row())
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, fields)], schema=fields)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    slim = ordered.select("conv_id", "edit", "role", "text", "turn", "fault", "old_role")
    return map_batches(slim, report, f"conv_id {kind}, {REPORT}")
