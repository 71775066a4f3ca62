"""Structured Streaming versions of the jobs.

Sources are folders where list files (or extracted-table files) land; each job
reads them with a declared schema. Progress lives in the query's checkpoint
folder, so a stopped job resumes where it was.

Sinks are exactly-once: either Spark's file sink (its metadata log makes a
replayed batch invisible) or ``foreachBatch`` writing each micro-batch into a
new attempt folder under its epoch; readers take one committed attempt per
epoch, so a batch replayed after a failure is never counted twice, and nothing
is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.identifiers import NOT_FOUND
from ..functions.numbers import MICROS_PER_DAY, micros_after_midnight_utc
from ..operators import cleaning, extraction, gazetteer
from ..operators.upsert import KEY, OUTPUT_COLUMNS, upsert_table
from ..sources.outputs import finished_attempts, mark_attempt
from ..sources.tables import ACTOR_COLUMNS, ACTOR_SCHEMA, ACTOR_TEXT_COLUMNS, EXTRACTED_SCHEMA, stream_table

CLEAN_COLUMNS = ("source_path", "page_no", "row_no", "received_at", "Code_present", "Code_final", "CP", "Ville")
EPOCH = "epoch"
DAY_COLUMNS = ("list_date", "n_rows", "identified_rows")


def _start(writer, checkpoint: str, trigger: dict | None, state_partitions: int | None = None,
           spark: SparkSession | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets the partitions of its state (recorded in the
    checkpoint at the first start) for aggregations over a small, bounded key space."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if not state_partitions:
        return writer.start()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _small_state_partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait until a triggered query has processed everything available."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def attempt_path(path: str, epoch_id: int) -> str:
    """A new attempt folder for one epoch of a ``foreachBatch`` sink."""
    return f"{path}/{EPOCH}={epoch_id}/attempt=a{uuid.uuid4().hex}"


def epoch_writer(path: str, build: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``build(batch, epoch)`` to a new attempt of its epoch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = attempt_path(path, epoch_id)
        build(batch, epoch_id).write.parquet(attempt)
        mark_attempt(batch.sparkSession, path, str(epoch_id), attempt.rpartition("=")[2])
    return write


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one finished attempt per epoch, with the ``epoch`` column.

    An attempt that was cut short has no mark and is never read.
    """
    finished = finished_attempts(spark, path).select("attempt")
    return spark.read.parquet(path).join(F.broadcast(finished), "attempt").drop("attempt")


def actor_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, ACTOR_SCHEMA, glob, max_files_per_trigger)


def clean_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean arriving actor rows and append them to a Parquet table (file sink)."""
    rows = cleaning.clean_summary(actor_stream(spark, folder, glob, max_files_per_trigger))
    writer = rows.select(*CLEAN_COLUMNS).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, trigger)


def registry_check_stream(spark: SparkSession, folder: str, tables_dir: str, sink: str, checkpoint: str,
                          glob: str = "*.parquet", trigger: dict | None = None,
                          max_files_per_trigger: int | None = None, lookup: str | None = None) -> StreamingQuery:
    """Check each micro-batch of actor rows against the registry snapshots of
    ``tables_dir``, with the batch job's key-first lookups. ``lookup`` names tables of
    :func:`~annuaire.plans.registries.store_lookup_tables`, which spare a long-running
    stream from shuffling the registries for every batch."""
    from ..plans.registries import registry_check_all

    stream = actor_stream(spark, folder, glob, max_files_per_trigger)
    write = epoch_writer(sink, lambda batch, _: registry_check_all(batch.sparkSession, tables_dir, raw=batch, lookup=lookup))
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def department_count_stream(spark: SparkSession, folder: str, communes: DataFrame, sink: str, checkpoint: str,
                            glob: str = "*.parquet", trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running geocoded row counts per department, rewritten after each batch.

    The stream is joined with the fixed, broadcast gazetteer; the running counts
    are the aggregation state, kept in the checkpoint. One state row per
    department, so the state uses few partitions.
    """
    rows = cleaning.clean_summary(actor_stream(spark, folder, glob, max_files_per_trigger))
    geo = gazetteer.geocode(rows.select("CP"), communes)
    counts = geo.groupBy("nom_departement").agg(F.count(F.lit(1)).alias("count_code"))
    write = epoch_writer(sink, lambda batch, _: batch)
    return _start(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger,
                  _small_state_partitions(spark), spark)


def latest_epoch(df: DataFrame) -> DataFrame:
    """Rows of the latest epoch only (complete-mode outputs)."""
    last = df.agg(F.max(EPOCH).alias("__last"))
    return df.join(F.broadcast(last), df[EPOCH] == last["__last"]).drop("__last", EPOCH)


def list_day_count_streams(spark: SparkSession, folder: str, sink: str, late_sink: str, released_sink: str, checkpoint: str,
                           late_days: int = 30, glob: str = "*.parquet", trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily on-time counts per list date, with side tables of late rows and of released days.

    A row is on time when it arrives at most ``late_days`` days after midnight
    UTC of its list date. The test is per row, so no arrival order can let a
    late row count or drop an on-time one. The counts are the aggregation state:
    one row per calendar day, which stays small whatever the number of rows, so
    that all days are written after each batch.

    A day is released once some row arrived more than ``late_days`` days after
    it. On-time rows that are read later than that correct its counts, and the
    day is released again. ``released_sink`` holds every release.
    """
    rows = cleaning.identify_codes(actor_stream(spark, folder, glob, max_files_per_trigger))
    on_time = micros_after_midnight_utc("received_at", "list_date") <= late_days * MICROS_PER_DAY
    late = rows.where(~on_time).select(*ACTOR_COLUMNS)
    late_q = _start(late.writeStream.format("parquet").option("path", late_sink), f"{checkpoint}/late", trigger)
    days = rows.groupBy("list_date").agg(
        F.count_if(on_time).alias("n_rows"), F.count_if(on_time & (F.col("Code_present") != NOT_FOUND)).alias("identified_rows"),
        F.max("received_at").alias("last_received"))
    write_days = epoch_writer(sink, lambda batch, _: batch.where("n_rows > 0").drop("last_received"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_days(batch, epoch_id)
            latest = batch.agg(F.max("last_received").alias("latest"))
            over = micros_after_midnight_utc("latest", "list_date") > late_days * MICROS_PER_DAY
            done = batch.where("n_rows > 0").join(F.broadcast(latest), how="cross").where(over).select(*DAY_COLUMNS)
            if epoch_id:
                # Counts only grow, so that a day with the same counts is already released.
                earlier = read_epochs(batch.sparkSession, released_sink).where(F.col(EPOCH) < epoch_id)
                done = done.join(earlier.select(*DAY_COLUMNS), [*DAY_COLUMNS], "left_anti")
            epoch_writer(released_sink, lambda rows, _: rows)(done, epoch_id)
        finally:
            batch.unpersist()

    count_q = _start(days.writeStream.outputMode("complete").foreachBatch(write), f"{checkpoint}/days", trigger,
                     _small_state_partitions(spark), spark)
    return count_q, late_q


def row_fingerprint(df: DataFrame, columns) -> "F.Column":
    """SHA-256 of a canonical encoding of ``columns``: each value as its length, ':'
    and its text ('n' for NULL), instants and dates as integers so the session
    time zone cannot change it. Rows are equal exactly when their encodings are."""
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        if types[c].startswith("timestamp"):
            text = F.unix_micros(F.col(c)).cast("string")
        elif types[c] == "date":
            text = F.unix_date(F.col(c)).cast("string")
        else:
            text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("n")))
    return F.sha2(F.concat_ws("|", *parts), 256)


def dedupe_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each distinct complete actor row once.

    The checkpointed state holds a 32-byte fingerprint per distinct row rather
    than the row itself (long address texts included), so it stays far smaller
    than the data it has seen.
    """
    stream = actor_stream(spark, folder, glob, max_files_per_trigger)
    keyed = stream.withColumn("__row", row_fingerprint(stream, ACTOR_COLUMNS))
    rows = keyed.dropDuplicates(["__row"]).drop("__row")
    writer = rows.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, trigger)


def upsert_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one cleaned row per delivery key up to date.

    The winning delivery of each key is the aggregation state, kept in the
    checkpoint; after each batch the rows of changed keys are written. Read them
    with :func:`upserted_rows`.
    """
    rows = upsert_table(actor_stream(spark, folder, glob, max_files_per_trigger))
    write = epoch_writer(sink, lambda batch, _: batch)
    return _start(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def upserted_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The newest row of each delivery key that :func:`upsert_stream` wrote."""
    rows = read_epochs(spark, sink)
    rest = [c for c in OUTPUT_COLUMNS if c not in KEY]
    newest = rows.groupBy(*KEY).agg(F.max(F.struct(EPOCH, *rest)).alias("newest"))
    return newest.select(*KEY, *[F.col(f"newest.{c}") for c in rest])


def pdf_ingest_stream(spark: SparkSession, folder: str, sink: str, quarantine: str, checkpoint: str,
                      glob: str = "*.parquet", trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Named actor rows from arriving extracted-table rows, quarantined rows beside them."""
    stream = stream_table(spark, folder, EXTRACTED_SCHEMA, glob, max_files_per_trigger)

    def write(batch: DataFrame, epoch_id: int) -> None:
        cached = batch.persist()
        try:
            accepted = extraction.accepted_rows(cached)
            accepted = accepted.select("source_path", "page_no", "row_no", "extracted_at", "n_cells", *ACTOR_TEXT_COLUMNS)
            epoch_writer(sink, lambda *_: accepted)(cached, epoch_id)
            epoch_writer(quarantine, lambda rows, _: extraction.quarantined_rows(rows))(cached, epoch_id)
        finally:
            cached.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)
