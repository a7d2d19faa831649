"""Chat formatting: repairs the order of roles at the least cost, then renders the turns.

A legal conversation is an optional system turn, then user and assistant turns in alternation. A
turn that does not fit can be merged into the one before, be relabelled, or get an empty turn
inserted before it. Dynamic programming over the automaton of legal turns finds the cheapest
repair of a whole conversation.

Conversations of any length are repaired in bounded memory. The turns are sorted over all
partitions, so a long conversation is spread over several. Each partition works out what its part
costs for every role that may come before and after; chaining these small tables over the partition
borders gives each part its ends, and then all parts are repaired at once. Texts stay in Spark.

Defined results: turns are ordered by number, equal ones by role and text; a null or unknown role is
given the role that costs least; a null text is empty; turns without a conversation id are taken as
one conversation; a repeated row is a turn of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import table_path
from logweave.llm.text import map_batches, save

ROLES = ("system", "user", "assistant")
START = 3
FOLLOWERS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, GUESS = 1.0, 2.0, 3.0, 0.5

OPENING, CLOSING, JOINT = "<|start|>{role}\n", "<|end|>\n", "\n\n"


def _moves(raw: int) -> tuple[np.ndarray, np.ndarray]:
    """Costs of a turn with role ``raw`` by the role before and after, and the role inserted (-1: none).

    Staying in a role means merging; a conversation never returns to its start.
    """
    cost, inserted = np.full((4, 4), np.inf), np.full((4, 4), -1)
    for before, after in itertools.product(range(4), range(3)):
        name = 0.0 if raw == after else GUESS if raw == START else RELABEL
        if after in FOLLOWERS[before]:
            cost[before, after] = name
        elif after == before:
            cost[before, after] = MERGE + name
        between = [r for r in FOLLOWERS[before] if after in FOLLOWERS[r]]
        if between and INSERT + name < cost[before, after]:
            cost[before, after], inserted[before, after] = INSERT + name, between[0]
    return cost, inserted


_COST, _INSERTED = (np.stack(x) for x in zip(*map(_moves, range(4))))


def part_costs(raw: np.ndarray) -> np.ndarray:
    """The least cost of a run of turns for each role before it and each role at its end."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in raw:
        total = (total[:, :, None] + _COST[role]).min(1)
    return total


def repair(raw: np.ndarray, before: int = START, last: int | None = None) -> np.ndarray:
    """The role of each turn in the cheapest repair that follows ``before`` and ends in ``last``."""
    best, back = np.where(np.arange(4) == before, 0.0, np.inf), np.empty((len(raw), 4), np.int8)
    for i, role in enumerate(raw):
        paths = best[:, None] + _COST[role]
        back[i], best = paths.argmin(0), paths.min(0)
    roles = np.empty(len(raw), np.int8)
    state = int(best.argmin()) if last is None else last
    for i in range(len(raw) - 1, -1, -1):
        roles[i], state = state, back[i, state]
    return roles


def _chain(edges: list) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """For runs that are parts of one conversation: the roles before and at the end of each, and whether it ends there."""
    ends: dict[tuple[int, int], tuple[int, int, bool]] = {}
    for _, runs in itertools.groupby(sorted(edges, key=lambda e: (e.part, e.first)), key=lambda e: e.conversation):
        runs, totals = list(runs), [np.where(np.arange(4) == START, 0.0, np.inf)]
        for run in runs:
            totals.append((totals[-1][:, None] + np.array(run.costs).reshape(4, 4)).min(0))
        state = int(totals[-1].argmin())
        for run, total in zip(reversed(runs), reversed(totals[:-1])):
            before = int((total + np.array(run.costs).reshape(4, 4)[:, state]).argmin())
            ends[run.part, run.first] = before, state, run is runs[-1]
            state = before
    return ends


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """Per partition of the sorted turns: its runs of one conversation, as (hash, places, roles)."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    part, at, conversation, role = (table[c].to_numpy() for c in ("part", "at", "conversation", "raw"))
    cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(conversation) != 0)) + 1
    runs = [(int(conversation[a]), at[a:b], role[a:b], int(part[a])) for a, b in itertools.pairwise([0, *cuts.tolist(), len(at)])]
    for number, mine in itertools.groupby(runs, key=lambda r: r[3]):
        yield number, [r[:3] for r in mine]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns(conv_id, turn, role, text)`` with its repaired role and rendering.

    ``rendered`` holds what the turn adds; joined in the order of ``position``, it is the whole
    conversation. ``action`` is keep, merge or relabel, and ``inserted`` an empty turn put before.
    """
    spark = turns.sparkSession
    raw = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))).cast("int"), F.lit(0))
    keyed = turns.select(
        "conv_id", "turn", "role", "text", F.xxhash64("conv_id").alias("conversation"), F.xxhash64("text").alias("mark"),
        F.when(raw == 0, START).otherwise(raw - 1).alias("raw"),
    )
    order = ["conversation", "conv_id", "turn", "role", "mark"]
    placed = save(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "turns"
    )
    slim = placed.select("part", "at", "conversation", "raw").repartition("part").sortWithinPartitions("at")

    def edge_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part, runs in _runs(batches):
            for conversation, at, role in runs if len(runs) < 3 else (runs[0], runs[-1]):
                rows.append({"part": part, "first": int(at[0]), "conversation": conversation, "costs": part_costs(role).ravel().tolist()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int32(), "first": pa.int64(), "conversation": pa.int64(), "costs": pa.list_(pa.float64())}))

    # At most the first and the last conversation of each partition go on in another one.
    ends = _chain(map_batches(slim, edge_costs, "part int, first long, conversation long, costs array<double>").collect())

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in _runs(batches):
            for _, at, role in runs:
                before, last, closes = ends.get((part, int(at[0])), (START, None, True))
                roles = repair(role, before, last)
                earlier = np.concatenate([[before], roles[:-1]])
                columns = {"at": at, "new": roles, "before": earlier, "insert": _INSERTED[role, earlier, roles], "closes": closes & (at == at[-1])}
                yield pa.RecordBatch.from_pydict({k: v.astype(np.int64) for k, v in columns.items()})

    decided = map_batches(slim, decide, "at long, new long, before long, insert long, closes long")
    name = lambda number: F.get(F.array(*map(F.lit, ROLES)), F.col(number).cast("int"))
    opened = lambda role: F.concat(F.lit(OPENING.split("{")[0]), role, F.lit(OPENING.split("}")[1]))
    merged = (F.col("new") == F.col("before")) & (F.col("insert") < 0)
    text = F.coalesce("text", F.lit(""))
    fresh = F.concat(
        F.when(F.col("before") == START, "").otherwise(CLOSING),
        F.when(F.col("insert") < 0, "").otherwise(F.concat(opened(name("insert")), F.lit(CLOSING))),
        opened(name("new")), text,
    )
    # A turn is closed by the next one, the last turn of a conversation by itself.
    rendered = F.concat(F.when(merged, F.concat(F.lit(JOINT), text)).otherwise(fresh), F.when(F.col("closes") == 1, CLOSING).otherwise(""))
    action = F.when(merged, "merge").when(F.col("new") == F.col("raw"), "keep").otherwise("relabel")
    return placed.join(decided, "at").select(
        "conv_id", F.col("at").alias("position"), "turn", name("new").alias("role"), action.alias("action"),
        F.when(F.col("insert") >= 0, name("insert")).alias("inserted"), rendered.alias("rendered"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render every conversation of the ``conversations`` table."""
    return repair_conversations(spark.read.parquet(table_path(data_dir, "conversations")))
