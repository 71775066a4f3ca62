"""Upserts and stream jobs give the whole-table result whatever the batching,
order, replays or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from annuaire.operators.upsert import upsert_table
from annuaire.plans import cleaning, geocoding, registries
from annuaire.sources.tables import ACTOR_COLUMNS, read_table
from annuaire.streaming import jobs

from .compare import diff
from .conftest import tables_dir


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, tables_dir("odd"), "actors_raw")


@pytest.fixture(scope="module")
def landing(spark, raw):
    """The odd actor rows split into five files by arrival month, landing in order."""
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    months = sorted(r[0] for r in raw.select(F.date_format("received_at", "yyyy-MM")).distinct().collect())
    groups = [months[i::5] for i in range(5)]
    for i, group in enumerate(groups):
        part = raw.where(F.date_format("received_at", "yyyy-MM").isin(group))
        part.coalesce(1).write.parquet(f"{folder}/batch{i}")
    return folder


def _files(folder):
    out = []
    for root, _, files in os.walk(folder):
        out += [os.path.join(root, f) for f in files if f.endswith(".parquet")]
    return sorted(out)


def _run_in_two_stops(spark, start, landing):
    """Run a stream over the first files, stop, then resume over all of them."""
    files = _files(landing)
    staged = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    for i, f in enumerate(files[:2]):
        os.link(f, f"{staged}/part{i}.parquet")
    jobs.run(start(staged))
    for i, f in enumerate(files[2:], start=2):
        os.link(f, f"{staged}/part{i}.parquet")
    jobs.run(start(staged))


def test_clean_stream_survives_restart(spark, raw, landing):
    base = tempfile.mkdtemp(dir="/tmp")
    _run_in_two_stops(spark, lambda src: jobs.clean_stream(spark, src, f"{base}/out", f"{base}/ck",
                                                           max_files_per_trigger=1), landing)
    expected = cleaning.cleaned_actors(spark, tables_dir("odd")).select(*jobs.CLEAN_COLUMNS)
    assert not diff(rows_of(expected), rows_of(spark.read.parquet(f"{base}/out")))


def test_dedupe_stream_passes_each_row_once(spark, raw, landing):
    base = tempfile.mkdtemp(dir="/tmp")
    _run_in_two_stops(spark, lambda src: jobs.dedupe_stream(spark, src, f"{base}/out", f"{base}/ck",
                                                            max_files_per_trigger=1), landing)
    assert not diff(rows_of(raw.distinct()), rows_of(spark.read.parquet(f"{base}/out").select(*ACTOR_COLUMNS)))


def test_department_counts_stream(spark, landing):
    base = tempfile.mkdtemp(dir="/tmp")
    communes = read_table(spark, tables_dir("odd"), "communes")
    _run_in_two_stops(spark, lambda src: jobs.department_count_stream(
        spark, src, communes, f"{base}/out", f"{base}/ck", max_files_per_trigger=1), landing)
    got = jobs.latest_epoch(jobs.read_epochs(spark, f"{base}/out"))
    assert not diff(rows_of(geocoding.count_by_department(spark, tables_dir("odd"))), rows_of(got))


def test_upsert_stream(spark, raw, landing):
    base = tempfile.mkdtemp(dir="/tmp")
    _run_in_two_stops(spark, lambda src: jobs.upsert_stream(spark, src, f"{base}/out", f"{base}/ck",
                                                            max_files_per_trigger=1), landing)
    assert not diff(rows_of(upsert_table(raw)), rows_of(jobs.upserted_rows(spark, f"{base}/out")))


def test_registry_check_stream(spark, landing):
    base = tempfile.mkdtemp(dir="/tmp")
    folder = tables_dir("odd")
    _run_in_two_stops(spark, lambda src: jobs.registry_check_stream(
        spark, src, folder, f"{base}/out", f"{base}/ck", max_files_per_trigger=2), landing)
    got = jobs.read_epochs(spark, f"{base}/out").drop(jobs.EPOCH)
    assert not diff(rows_of(registries.registry_check_all(spark, folder)), rows_of(got))


def test_pdf_ingest_stream_survives_restart(spark):
    from annuaire.plans.extraction import pdf_table_ingest, quarantine_extraction_rows

    cells = read_table(spark, tables_dir("odd"), "extracted_cells")
    folder = tempfile.mkdtemp(prefix="cells-", dir="/tmp")
    for i in range(4):
        cells.where(F.abs(F.hash("source_path")) % 4 == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    base = tempfile.mkdtemp(dir="/tmp")
    _run_in_two_stops(spark, lambda src: jobs.pdf_ingest_stream(
        spark, src, f"{base}/accepted", f"{base}/quarantine", f"{base}/ck", max_files_per_trigger=1), folder)
    got = jobs.read_epochs(spark, f"{base}/accepted").drop(jobs.EPOCH)
    assert not diff(rows_of(pdf_table_ingest(spark, tables_dir("odd"))), rows_of(got))
    quarantined = jobs.read_epochs(spark, f"{base}/quarantine").select("source_path", "page_no", "row_no",
                                                                       "n_cells", "reason")
    assert not diff(rows_of(quarantine_extraction_rows(spark, tables_dir("odd"))), rows_of(quarantined))


def test_list_day_counts_divert_late_rows(spark, raw, landing):
    base = tempfile.mkdtemp(dir="/tmp")

    def start(src):
        counts_q, late_q = jobs.list_day_count_streams(spark, src, f"{base}/days", f"{base}/late", f"{base}/released",
                                                       f"{base}/ck",
                                                       max_files_per_trigger=1)
        jobs.run(late_q)
        return counts_q

    _run_in_two_stops(spark, start, landing)
    delay = F.unix_micros("received_at") - F.unix_date("list_date").cast("bigint") * 86_400_000_000
    on_time = raw.where(delay <= 30 * 86_400_000_000)
    ids = cleaning.cleaning.identify_codes(on_time)
    expected = ids.groupBy("list_date").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.count_if(F.col("Code_present") != "N/A").alias("identified_rows"))
    got = jobs.latest_epoch(jobs.read_epochs(spark, f"{base}/days")).select(*jobs.DAY_COLUMNS)
    assert not diff(rows_of(expected), rows_of(got))
    assert spark.read.parquet(f"{base}/late").count() == raw.count() - on_time.count()


def test_row_fingerprint_separates_tricky_rows(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 12, 0, 0, 1)
    rows = [(None, "", t), ("", None, t), ("n", None, t), ("a|1:b", "c", t), ("a", "1:b|c", t),
            ("a", "b", t), ("a", "b", t + dt.timedelta(microseconds=1)), ("a", "b", t)]
    df = spark.createDataFrame(rows, "x string, y string, ts timestamp")
    prints = [r[0] for r in df.select(jobs.row_fingerprint(df, ["x", "y", "ts"])).collect()]
    assert len(set(prints)) == 7 and prints[5] == prints[7]


def test_replayed_epoch_is_read_once(spark):
    base = tempfile.mkdtemp(dir="/tmp") + "/sink"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write = jobs.epoch_writer(base, lambda batch, _: batch)
    write(df, 0)
    write(df, 0)
    write(df.limit(1), 1)
    got = jobs.read_epochs(spark, base)
    assert sorted((r.epoch, r.n) for r in got.collect()) == [(0, 1), (0, 2), (1, 1)]


def test_days_are_released_and_corrected(spark, raw):
    """One day over four deliveries: still open, released, unchanged, then corrected by a row read late."""
    base = tempfile.mkdtemp(dir="/tmp")
    row = raw.limit(1).drop("list_date", "received_at", "Code")
    deliveries = [[("2024-03-01", "2024-03-02", "W123456789"), ("2024-03-01", "2024-03-31", "?")],
                  [("2024-04-02", "2024-04-03", "?")], [("2024-04-02", "2024-04-04", "?")],
                  [("2024-03-01", "2024-03-05", "W123456789"), ("2024-03-01", "2024-05-30", "too late")]]
    released = []
    for i, rows in enumerate(deliveries):
        dated = spark.createDataFrame(rows, "day string, received string, Code string").crossJoin(row)
        dated.withColumn("list_date", F.col("day").cast("date")).withColumn("received_at", F.col("received").cast("timestamp")) \
            .select(*ACTOR_COLUMNS).coalesce(1).write.parquet(f"{base}/landed{i}")
        os.makedirs(f"{base}/in", exist_ok=True)
        os.link(_files(f"{base}/landed{i}")[0], f"{base}/in/{i}.parquet")
        for query in jobs.list_day_count_streams(spark, f"{base}/in", f"{base}/days", f"{base}/late", f"{base}/released", f"{base}/ck"):
            jobs.run(query)
        released.append(sorted((str(r.list_date), r.n_rows, r.identified_rows) for r in jobs.read_epochs(spark, f"{base}/released").collect()))
    first, corrected = ("2024-03-01", 2, 1), ("2024-03-01", 3, 2)
    assert released == [[], [first], [first], [first, corrected, ("2024-04-02", 2, 0)]]
