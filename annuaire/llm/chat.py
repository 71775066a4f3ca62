"""Chat transcripts with legal turns, repaired at the least cost.

A legal conversation may begin with a system turn; then user and assistant take
turns, the user first. A turn can keep its role or be relabelled, join the turn
before it when both have one role, or have empty turns inserted before it. Each of
these has a cost, and dynamic programming over the last role finds the cheapest
repair of the whole conversation.

The costs of a stretch of turns form a table (last role before it, last role after
it), and tables of neighbouring stretches combine. All turns are therefore ordered in
ranges and cut into blocks of at most ``BLOCK_TURNS`` rows, whatever their numbers:
blocks are worked out apart from each other, then joined by their tables. A task holds
the turns of a block and, of a whole conversation, only one small table per block. The
rendered text comes turn by turn: joined in order it is the transcript.

Edge cases: a missing role may become any role at a small cost; a missing text is
empty; turns without a number come first; turns of equal number are ordered by role and text; repeated turns stay and
are merged; rows without ``conv_id`` form one conversation; turn markers
inside a text are broken up by a space.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import saved, whole_text

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# Names that other formats use.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}
MERGE, RELABEL, LABEL_UNKNOWN, INSERT = 1.0, 2.0, 0.5, 3.0
# Rows to a block, at most.
BLOCK_TURNS = 500
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
# How turn markers begin, and what a text gets instead so that it can't begin or end a turn.
MARKER, HARMLESS = "<|im_", "< |im_"


@cache
def bridge(last: int, role: int) -> tuple[float, tuple[int, ...]] | None:
    """Cost and inserted empty turns when a turn of ``role`` follows one of ``last``; None if it never can."""
    if last == role:
        return MERGE, ()
    paths = [()]
    while paths and len(paths[0]) < len(ROLES):
        for path in paths:
            if role in NEXT[path[-1] if path else last]:
                return INSERT * len(path), path
        paths = [(*path, r) for path in paths for r in NEXT[path[-1] if path else last]]
    return None


@cache
def turn_costs(role: str | None) -> np.ndarray:
    """Cost of a turn by the last role before it and the role that it gets."""
    table = np.full((4, 4), np.inf)
    for last, new in product(range(4), (SYSTEM, USER, ASSISTANT)):
        if (step := bridge(last, new)) is not None:
            table[last, new] = step[0] + (0 if role == ROLES[new] else RELABEL if role in ROLES else LABEL_UNKNOWN)
    return table


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None]).min(axis=1)


def block_costs(roles: list[str | None]) -> np.ndarray:
    """The table of a stretch of turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = _joined(total, turn_costs(role))
    return total


def cheapest_path(tables: list[np.ndarray], first: int, last: int | None = None) -> list[int]:
    """The state after each table on the cheapest way from ``first`` (to ``last``, or to a user or assistant turn)."""
    costs = [np.where(np.arange(4) == first, 0.0, np.inf)]
    for table in tables:
        costs.append((costs[-1][:, None] + table).min(axis=0))
    ends = costs[-1].copy()
    ends[[START, SYSTEM]] += INSERT  # a conversation of a system turn only is allowed, but never preferred
    state, path = int(np.argmin(ends)) if last is None else last, []
    for cost, table in zip(reversed(costs[:-1]), reversed(tables)):
        path.append(state)
        state = int(np.argmin(cost + table[:, state]))
    return path[::-1]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _block_table(roles: pa.Array) -> pa.Array:
    return pa.array([block_costs(r).ravel().tolist() for r in roles.to_pylist()], pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _block_ends(tables: pa.Array) -> pa.Array:
    return pa.array([cheapest_path([np.array(t).reshape(4, 4) for t in c], START) for c in tables.to_pylist()], pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _turn_roles(roles: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    return pa.array([cheapest_path([turn_costs(r) for r in rs], a, b) for rs, a, b in
                     zip(roles.to_pylist(), first.to_pylist(), last.to_pylist())], pa.list_(pa.int32()))


def _lead_ins() -> dict[str, str]:
    """What stands between two turns, by their roles: ends, empty turns and the beginning of a turn."""
    texts = {}
    for last, role in product(range(4), (SYSTEM, USER, ASSISTANT)):
        if last == role:
            texts[f"{last}{role}"] = "\n"
        elif (step := bridge(last, role)) is not None:
            empty = "".join(OPEN.format(ROLES[r]) + CLOSE for r in step[1])
            texts[f"{last}{role}"] = (CLOSE if last != START else "") + empty + OPEN.format(ROLES[role])
    return texts


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of ``conv_id, turn, role, text``.

    Returns ``conv_id, place`` (block and place in it, in order), ``turn, role`` (as
    repaired), ``was`` (as given), ``inserted`` (empty turns before it), ``merged``
    and ``rendered``.
    """
    role = F.lower(F.trim("role"))
    known = F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair])
    given = turns.select("conv_id", "turn",
                         F.coalesce(F.element_at(known, role), F.when(role != "", role)).alias("role"),
                         F.xxhash64(whole_text()).alias("hash"), F.col("role").alias("was"), whole_text().alias("text"),
                         F.monotonically_increasing_id().alias("row"))
    # The row number lets equal turns be dealt to several ranges. Ids given after sorting number the turns in order.
    order = ("conv_id", "turn", "role", "hash", "was", "row")
    ranged = given.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    rows = saved(ranged.select("conv_id", F.expr(f"at div {BLOCK_TURNS}").alias("block"), "at", "turn", "role", "was", "text"))

    def blocks(*columns: str) -> DataFrame:
        return rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("turns"))

    # Roles alone decide the repair; texts join in once it is known.
    tables = blocks("at", "role").select("conv_id", "block", _block_table(F.transform("turns", lambda t: t["role"])).alias("table"))
    joined = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "table"))).alias("blocks"))
    ends = joined.select("conv_id", "blocks.block", _block_ends(F.col("blocks.table")).alias("ends"))
    # Each block begins where the one before it ended.
    plan = saved(ends.select("conv_id", F.posexplode(F.arrays_zip(
        "block", F.concat(F.array(F.lit(START)), F.slice("ends", 1, F.size("ends") - 1)).alias("first"), F.col("ends").alias("last"))),
        F.size("ends").alias("n")).select("conv_id", "col.*", (F.col("pos") == F.col("n") - 1).alias("closes")))
    texts = blocks("at", "turn", "role", "was", "text")
    plan = plan.withColumnsRenamed({"conv_id": "__conv", "block": "__block"})
    found = texts.join(plan, F.expr("conv_id <=> __conv AND block = __block")).drop("__conv", "__block") \
        .withColumn("roles", _turn_roles(F.transform("turns", lambda t: t["role"]), "first", "last"))
    each = found.select("conv_id", "block", "closes", F.size("turns").alias("n"), F.posexplode(F.arrays_zip(
        "turns", "roles", F.concat(F.array("first"), F.slice("roles", 1, F.size("roles") - 1)).alias("before"))))

    lead = F.create_map(*[F.lit(x) for pair in _lead_ins().items() for x in pair])
    step = F.concat(F.col("col.before").cast("string"), F.col("col.roles").cast("string"))
    end = F.when(F.col("closes") & (F.col("pos") == F.col("n") - 1), CLOSE).otherwise("")
    count = F.create_map(*[F.lit(x) for last, new in product(range(4), (SYSTEM, USER, ASSISTANT)) if bridge(last, new)
                           for x in (f"{last}{new}", len(bridge(last, new)[1]))])
    return each.select("conv_id", F.struct("block", F.col("pos").alias("turn")).alias("place"), F.col("col.turns.turn").alias("turn"),
                       F.get(F.array(*map(F.lit, ROLES)), F.col("col.roles")).alias("role"), F.col("col.turns.was").alias("was"),
                       F.element_at(count, step).alias("inserted"), (F.col("col.before") == F.col("col.roles")).alias("merged"),
                       F.concat(F.element_at(lead, step), F.replace(F.col("col.turns.text"), F.lit(MARKER), F.lit(HARMLESS)), end).alias("rendered"))
