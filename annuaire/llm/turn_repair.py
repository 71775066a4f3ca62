"""Repair of damaged conversations: faulty turns found, and the cheapest edits to a legal order.

A turn is at fault if it is blank, repeats the role and text of an earlier turn, or is cut
off (its last character ends no sentence). Blank and repeated turns have to go; cut-off ones
may stay at a price. :mod:`annuaire.llm.turn_grammar` finds the cheapest repair.

Turns are ordered over the whole table and cut into blocks of at most ``BLOCK_TURNS``. Each
block is parsed by itself into a small table, and tables are chained ``CHAINED`` at a time,
level by level, until each conversation has one. The way back down tells each block where it
begins and ends, and so which edits apply. No task holds the texts of a conversation.

Edge cases: a missing role or text counts as one space, so that such a turn is relabelled or
blank; missing turn numbers come first; turns of equal number are ordered by role and text;
rows without ``conv_id`` form one conversation; an empty table gives no rows. Other columns
are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from . import turn_grammar as grammar
from .tables import match_rows, saved

BLOCK_TURNS = 500
# Tables chained at a time.
CHAINED = 16
WHITE_SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant"}

_TABLE_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_STEPS_TYPE = pa.list_(pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())])))


def _rows(table: grammar.Table) -> list[dict]:
    return [{"first": first, "last": last, "cost": cost, "audit": audit}
            for first, ends in table.items() for last, (cost, audit) in ends.items()]


def _table(rows: list[dict]) -> grammar.Table:
    table: grammar.Table = {}
    for r in rows:
        table.setdefault(r["first"], {})[r["last"]] = r["cost"], r["audit"]
    return table


@F.arrow_udf(from_arrow_type(_TABLE_TYPE))
def _parsed(turns: pa.Array) -> pa.Array:
    return pa.array([_rows(grammar.parse(t)) for t in turns.to_pylist()], _TABLE_TYPE)


@F.arrow_udf(from_arrow_type(_TABLE_TYPE))
def _chained(tables: pa.Array) -> pa.Array:
    return pa.array([_rows(grammar.chain([_table(t) for t in ts])) for ts in tables.to_pylist()], _TABLE_TYPE)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _ends(tables: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """The top after each of several neighbouring tables."""
    return pa.array([grammar.follow([_table(t) for t in ts], a)[b][2] for ts, a, b in
                     zip(tables.to_pylist(), first.to_pylist(), last.to_pylist())], pa.list_(pa.int32()))


@F.arrow_udf(T.IntegerType())
def _last_top(table: pa.Array) -> pa.Array:
    """The top with which a whole conversation ends at the least cost."""
    return pa.array([grammar.closing_top(_table(t)) for t in table.to_pylist()], pa.int32())


@F.arrow_udf(T.IntegerType())
def _closing_top(turns: pa.Array) -> pa.Array:
    """The same for a conversation of one block."""
    return pa.array([grammar.closing_top(grammar.parse(t)) for t in turns.to_pylist()], pa.int32())


@F.arrow_udf(from_arrow_type(_STEPS_TYPE))
def _edits(turns: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    return pa.array([[[{"edit": e, "role": r} for e, r in steps] for steps in grammar.edits_by_turn(t, a, b)]
                     for t, a, b in zip(turns.to_pylist(), first.to_pylist(), last.to_pylist())], _STEPS_TYPE)


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with their place ``at`` in the order of the whole table."""
    space = F.lit(" ")
    given = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # Range bounds are kept on the driver, so that long texts enter the order by their beginning and a digest.
    # The row number lets equal turns be dealt to several ranges.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.md5("text"), "row"]
    ranged = given.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ranged.drop("row").withColumn("at", F.monotonically_increasing_id()))


def _with_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, at, turn``, the ``initial`` of the role and the first ``fault`` of each turn."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    slim = rows.select("conv_id", "at", "turn", F.left("role", F.lit(1)).alias("initial"), last.alias("last"),
                       F.md5(F.to_json(F.struct("conv_id", "role", "text"))).alias("key"))
    repeated = saved(slim.where("last != ''").groupBy("key").agg(F.min("at").alias("earliest"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("at") > F.col("earliest"), "duplicate") \
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    return match_rows(slim, repeated, "key", "left").select("conv_id", "at", "turn", "initial", fault.alias("fault"))


def _symbol() -> Column:
    """A turn as the parser reads it."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def _neighbours(level: DataFrame) -> DataFrame:
    """Tables of one level gathered ``CHAINED`` at a time, in order."""
    return level.groupBy("conv_id", F.expr(f"place div {CHAINED}").alias("parent")) \
        .agg(F.sort_array(F.collect_list(F.struct("place", "table"))).alias("parts"))


def _block_ends(blocks: DataFrame) -> DataFrame:
    """The tops with which each of ``blocks`` (``conv_id, place, blocks, symbols``) begins and ends in the cheapest repair."""
    start = F.lit(grammar.START).alias("first")
    short = blocks.where("blocks = 1").select("conv_id", "place", start, _closing_top("symbols").alias("last"))
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    if most < 2:
        return short
    levels = [saved(blocks.where("blocks > 1").select("conv_id", "place", _parsed("symbols").alias("table")))]
    while most > 1:
        levels.append(saved(_neighbours(levels[-1]).select("conv_id", F.col("parent").alias("place"), _chained("parts.table").alias("table"))))
        most = -(-most // CHAINED)
    ends = levels.pop().select("conv_id", "place", start, _last_top("table").alias("last"))
    for level in reversed(levels):
        above = ends.select(F.col("conv_id").alias("__conv"), F.col("place").alias("__parent"), "first", "last")
        parts = _neighbours(level).join(above, F.expr("conv_id <=> __conv AND parent = __parent"))
        tops = parts.select("conv_id", "first", F.col("parts.place").alias("place"), _ends("parts.table", "first", "last").alias("last"))
        begins = F.concat(F.array("first"), F.slice("last", 1, F.size("last") - 1))
        ends = saved(tops.select("conv_id", F.inline(F.arrays_zip("place", begins.alias("first"), "last"))))
    return short.union(ends)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with its fault and edits.

    ``at`` orders the turns, ``fault`` is the first of blank, duplicate and truncated that
    applies, and ``edits`` lists edits in order: ``K`` keeps the turn, ``R`` relabels it,
    ``D`` deletes it and ``I`` inserts an empty one, each with the ``role`` that results.
    """
    rows = _ordered(turns)
    judged = saved(_with_faults(rows))
    blocks = saved(judged.groupBy("conv_id", F.expr(f"at div {BLOCK_TURNS}").alias("place"))
                   .agg(F.sort_array(F.collect_list(F.struct("at", _symbol().alias("symbol")))).alias("turns"))
                   .select("conv_id", F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY place) - 1").alias("place"),
                           F.expr("count(*) OVER (PARTITION BY conv_id)").alias("blocks"), "turns.at",
                           F.array_join("turns.symbol", "").alias("symbols")))
    ends = _block_ends(blocks).withColumnsRenamed({"conv_id": "__conv", "place": "__place"})
    found = blocks.join(ends, F.expr("conv_id <=> __conv AND place = __place")) \
        .select(F.inline(F.arrays_zip("at", _edits("symbols", "first", "last").alias("edits"))))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    edits = F.transform("edits", lambda e: F.struct(
        e["edit"].alias("edit"), F.when(e["edit"] == "K", F.col("role")).otherwise(F.element_at(names, e["role"])).alias("role")))
    return rows.join(judged.select("at", "initial", "fault"), "at").join(found, "at") \
        .select("conv_id", "at", "turn", "role", "text", "fault", edits.alias("edits"))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, place (``at`` and ``step``), ``role`` and ``text``."""
    each = repaired.select("conv_id", "at", "text", F.posexplode("edits").alias("step", "edit")).where("edit.edit != 'D'")
    return each.select("conv_id", "at", "step", "edit.role", F.when(F.col("edit.edit") == "I", "").otherwise(F.col("text")).alias("text"))


class _Report:
    """What is counted of one conversation, turn by turn in order."""

    def __init__(self, conv_id):
        self.conv_id, self.digest, self.audit, self.empty, self.initial = conv_id, hashlib.sha256(), [], True, None
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(FAULTS, 0)

    def add(self, turn: int | None, initial: str, fault: str | None, edits: str, lines: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        self.cost += grammar.DELETE * edits.count("D") + grammar.INSERT * edits.count("I") + grammar.RELABEL * edits.count("R")
        self.cost += grammar.LEFT_IN * (fault == "truncated" and "D" not in edits)
        self.audit.append(edits)
        if lines is not None:
            self.digest.update(("" if self.empty else "\n").encode() + lines.encode())
            self.empty = False

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _reports(schema: pa.Schema):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or report.conv_id != conv_id:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
                report.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], schema)

    return count


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`: faults, cost, audit and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not
    follow each other. ``audit`` holds the initials of all edits and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines. A digest has to read a conversation in order,
    so that one task does, turn by turn, and counts the rest on the way. It holds the audit only.
    """
    kept = F.filter("edits", lambda e: e["edit"] != "D")
    lines = F.transform(kept, lambda e: F.concat(e["role"], F.lit(":"), F.when(e["edit"] == "I", "").otherwise(F.col("text"))))
    numbers = ("gaps", *FAULTS, "illegal", "cost")
    result = T.StructType([repaired.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in numbers],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    return repaired.select("conv_id", "at", "turn", F.left("role", F.lit(1)).alias("initial"), "fault",
                           F.array_join("edits.edit", "").alias("edits"), F.when(F.size(kept) > 0, F.array_join(lines, "\n")).alias("lines")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "at").drop("at").mapInArrow(_reports(to_arrow_schema(result)), result)
