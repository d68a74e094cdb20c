"""Streams over a landing folder filled file by file, restarted between files."""

import datetime as dt

import pytest

from tests.fixtures import extract_row
from tidemark.sources.io import EMPLOYEE_REMOVALS_SCHEMA, HR_EXTRACT_SCHEMA, RUN_EVENTS_SCHEMA
from tidemark.streaming import jobs

D = dt.datetime


def land(spark, folder, name, rows, schema=HR_EXTRACT_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_tmp_{name}")
    import glob
    import os
    import shutil

    part = glob.glob(f"{folder}/_tmp_{name}/*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")
    return os.path.join(folder, f"{name}.parquet")


def files():
    # Made-up extract rows: a redelivered copy, a correction, a NULL id and bad dates.
    a = [extract_row(1, 10, "Ash", "2024-03-01", D(2024, 3, 2, 3)),
         extract_row(2, 11, "Birch", "2024-03-01", D(2024, 3, 2, 3), dob="31-04-1980"),
         extract_row(3, None, "Nobody", "2024-03-01", D(2024, 3, 2, 3))]
    b = [extract_row(1, 10, "Ash", "2024-03-01", D(2024, 3, 2, 3)),
         extract_row(4, 10, "Ashe", "2024-03-02", D(2024, 3, 3, 3)),
         extract_row(5, 11, "Birch", "bad-date", D(2024, 3, 3, 4))]
    c = [extract_row(6, 10, "Old", "2024-02-20", D(2024, 3, 4, 3)),
         extract_row(4, 10, "Ashe", "2024-03-02", D(2024, 3, 3, 3))]
    return [a, b, c]


@pytest.fixture
def landing(tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    return str(src)


def run_in_steps(spark, landing, tmp_path, job, **kw):
    out = None
    for i, rows in enumerate(files()):
        land(spark, landing, f"part{i}", rows)
        out = job(spark, None, source=landing, location=str(tmp_path / "state"), max_files=1, **kw)
    return out


def test_staging_stream_is_exactly_once_across_restarts(spark, landing, tmp_path):
    out = run_in_steps(spark, landing, tmp_path, jobs.stream_staging_quarantine)
    assert sorted(r["record_id"] for r in out.collect()) == [1, 1, 2, 3, 4, 4, 5, 6]
    q = spark.read.parquet(str(tmp_path / "state" / "quarantine")).collect()
    assert sorted((r["record_id"], tuple(r["failed_columns"])) for r in q) == [(2, ("date_of_birth",)),
                                                                                 (5, ("record_date",))]


def test_history_stream_drops_redeliveries(spark, landing, tmp_path):
    out = run_in_steps(spark, landing, tmp_path, jobs.stream_extract_history)
    assert sorted(r["record_id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def test_current_stream_keeps_latest_by_landing(spark, landing, tmp_path):
    out = {r["employee_id"]: r["record_id"] for r in run_in_steps(spark, landing, tmp_path,
                                                                   jobs.stream_current_upsert).collect()}
    assert out == {10: 6, 11: 5}


def test_scd_stream_opens_and_closes_versions(spark, landing, tmp_path):
    out = run_in_steps(spark, landing, tmp_path, jobs.stream_scd_history)
    got = sorted((r["employee_id"], r["last_name"], str(r["valid_from"]), str(r["valid_to"])) for r in out.collect())
    assert got == [(10, "Ash", "2024-03-01 00:00:00", "2024-03-02 00:00:00"),
                   (10, "Ashe", "2024-03-02 00:00:00", "None"),
                   (11, "Birch", "2024-03-01 00:00:00", "None")]


def test_run_summary_stream_updates_late_end(spark, landing, tmp_path):
    ev = lambda et, ts, st, rows=None: ("inv", et, "m", "prod", ts, st, rows, None, D(2024, 1, 1, 6), None)
    batches = [[ev("MODEL_START", D(2024, 1, 1, 6, 1), "RUNNING")],
               [ev("MODEL_START", D(2024, 1, 1, 6, 1), "RUNNING"), ev("MODEL_END", D(2024, 1, 1, 7, 2), "SUCCESS", 5)]]
    out = None
    for i, rows in enumerate(batches):
        land(spark, landing, f"ev{i}", rows, RUN_EVENTS_SCHEMA)
        out = jobs.stream_run_summary(spark, None, source=landing, location=str(tmp_path / "s"), max_files=1)
        r = out.first()
        if i == 0:
            assert (r["status"], r["duration_ms"], r["is_slow"]) == ("unfinished", None, False)
    r = out.first()
    assert (r["status"], r["duration_ms"], r["row_count"], r["is_slow"]) == ("success", 3660000, 5, True)


@pytest.mark.parametrize("job, key", [(jobs.stream_current_upsert, "employee_id"),
                                      (jobs.stream_extract_history, "record_id"),
                                      (jobs.stream_staging_quarantine, "record_id")])
def test_replayed_micro_batch_is_not_applied_twice(spark, landing, tmp_path, job, key):
    import glob
    import os

    first = sorted(tuple(r) for r in run_in_steps(spark, landing, tmp_path, job).collect())
    # Forget the last commit, as a crash between the sink's write and the commit would.
    for commits in glob.glob(str(tmp_path / "state" / "_checkpoints" / "*" / "commits")):
        last = max(glob.glob(f"{commits}/[0-9]*"), key=lambda p: int(os.path.basename(p)))
        os.remove(last)
        crc = os.path.join(commits, f".{os.path.basename(last)}.crc")
        if os.path.exists(crc):
            os.remove(crc)
    again = job(spark, None, source=landing, location=str(tmp_path / "state"), max_files=1)
    assert sorted(tuple(r) for r in again.collect()) == first


def test_scd_stream_is_the_same_from_one_file_as_from_many(spark, landing, tmp_path):
    # Made-up records: several record dates a day, a late old one, and a correction with the same date.
    rows = [extract_row(i, 20, name, date, D(2024, 3, day, 3)) for i, (name, date, day) in enumerate([
        ("A", "2024-03-01", 2), ("B", "2024-03-02", 3), ("C", "2024-03-03", 3), ("C2", "2024-03-03", 3),
        ("Late", "2024-03-01", 4), ("Again", "2024-03-03", 5), ("D", "2024-03-09", 10)])]
    notices = [(1, 20, D(2024, 3, 3, 0), D(2024, 3, 4)), (2, 20, D(2024, 3, 5, 12), D(2024, 3, 6)),
               (2, 20, D(2024, 3, 5, 12), D(2024, 3, 6)), (3, None, D(2024, 3, 1), D(2024, 3, 6)), (4, 20, None, D(2024, 3, 6))]
    gone = tmp_path / "removals"
    gone.mkdir()
    land(spark, str(gone), "notices", notices, EMPLOYEE_REMOVALS_SCHEMA)
    results = []
    for name, parts in (("one", [rows]), ("many", [[r] for r in reversed(rows)])):
        folder = tmp_path / name
        folder.mkdir()
        for i, part in enumerate(parts):
            land(spark, str(folder), f"part{i}", part)
        out = jobs.stream_scd_history(spark, None, source=str(folder), location=str(tmp_path / f"{name}-state"),
                                      max_files=1, removals=str(gone))
        results.append(sorted((r["last_name"], str(r["valid_from"])[:10], str(r["valid_to"])) for r in out.collect()))
    assert results[0] == results[1] == [
        ("A", "2024-03-01", "2024-03-02 00:00:00"), ("B", "2024-03-02", "2024-03-03 00:00:00"),
        ("C2", "2024-03-03", "2024-03-05 12:00:00"), ("D", "2024-03-09", "None")]


def test_scd_stream_stores_one_record_of_an_id_that_many_share(spark, landing, tmp_path):
    # Made-up records: a placeholder id that 500 records of each day have.
    rows = [extract_row(1000 * day + i, 99, f"N{i:03d}", f"2024-03-0{day}", D(2024, 3, day + 1, 3)) for day in (1, 2) for i in range(500)]
    land(spark, landing, "many", rows)
    out = jobs.stream_scd_history(spark, None, source=landing, location=str(tmp_path / "state"))
    assert sorted((r["last_name"], str(r["valid_from"])[:10]) for r in out.collect()) == [("N499", "2024-03-01"), ("N499", "2024-03-02")]
    stored = spark.read.parquet(str(tmp_path / "state" / "landed")).select("record_id").collect()
    assert sorted(r["record_id"] for r in stored) == [1499, 2499]


def test_history_stream_starts_with_an_empty_file_or_a_half_written_batch(spark, landing, tmp_path):
    (tmp_path / "state" / "history" / "_temporary" / "0").mkdir(parents=True)
    land(spark, landing, "empty", [])
    first = jobs.stream_extract_history(spark, None, source=landing, location=str(tmp_path / "state"))
    assert first.count() == 0
    out = run_in_steps(spark, landing, tmp_path, jobs.stream_extract_history)
    assert sorted(r["record_id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def test_current_stream_goes_on_after_a_stop_while_its_pointer_was_written(spark, landing, tmp_path):
    run_in_steps(spark, landing, tmp_path, jobs.stream_current_upsert)
    folder = tmp_path / "state" / "current"
    (folder / "._LIVE.crc").unlink(missing_ok=True)
    (folder / "_LIVE").write_text("")
    land(spark, landing, "more", [extract_row(9, 30, "New", "2024-03-05", D(2024, 3, 6, 3))])
    out = jobs.stream_current_upsert(spark, None, source=landing, location=str(tmp_path / "state"))
    assert sorted(r["employee_id"] for r in out.collect()) == [10, 11, 30]


def overdue(spark, landing, tmp_path, files, state="alerts"):
    """The standing alerts and those raised and withdrawn after each of some files of made-up events."""
    steps = []
    for i, rows in enumerate(files):
        land(spark, landing, f"{state}{i}", [("i", kind, model, "prod", at, "x", None, None, at, None) for kind, model, at in rows], RUN_EVENTS_SCHEMA)
        out = jobs.stream_overdue_runs(spark, None, source=landing, location=str(tmp_path / state), max_files=1)
        alerts = spark.read.parquet(str(tmp_path / state / "alerts")).filter(f"batch = {i}").select("alert", "model_name")
        steps.append((sorted(r.model_name for r in out.collect()), sorted(map(tuple, alerts.collect()))))
    return steps


def test_overdue_runs_raise_one_alert_when_event_time_passes_their_deadline(spark, landing, tmp_path):
    at = lambda h, m=0: D(2024, 1, 1, h, m)
    steps = overdue(spark, landing, tmp_path, [
        [("MODEL_START", "a", at(6)), ("MODEL_START", "b", at(6, 30)), ("MODEL_START", "c", at(6)), ("MODEL_END", "c", at(7))],
        [("INIT", None, at(7, 10))],  # later than a's deadline only
        [("MODEL_START", "a", at(6)), ("MODEL_END", "a", at(8)), ("model_end", "b", at(6, 40))],  # too late, and no end
        [("ERROR", "b", at(6, 50))],  # arrives late but was in time
        [("MODEL_END", "d", at(9)), ("MODEL_START", "e", at(12))],
        [("MODEL_START", "d", at(7, 59))]])  # its start arrives after its end, which was late
    assert steps == [([], []), (["a"], [("raised", "a")]), (["a", "b"], [("raised", "b")]), (["a"], [("withdrawn", "b")]),
                     (["a"], []), (["a", "d"], [("raised", "d")])]


@pytest.mark.parametrize("job, table", [
    (jobs.stream_current_upsert, "hr_extract"), (jobs.stream_extract_history, "hr_extract"), (jobs.stream_staging_quarantine, "hr_extract"),
    (jobs.stream_run_summary, "run_events"), (jobs.stream_scd_history, "hr_extract"), (jobs.stream_overdue_runs, "run_events")])
def test_streamed_tables_may_be_folders(spark, data_dir, tmp_path, job, table):
    """One file, a folder of three and an empty folder."""
    from tidemark.sources.io import read_tables

    results = []
    for name, parts in (("one", 1), ("three", 3), ("none", 0)):
        folder = tmp_path / name
        (folder / f"{table}.parquet").mkdir(parents=True)
        if table == "hr_extract":
            (folder / "employee_removals.parquet").mkdir()
        if parts:
            source = read_tables(spark, f"{data_dir}/odd", table)
            source.repartition(parts).write.mode("append").parquet(str(folder / f"{table}.parquet"))
        out = job(spark, str(folder))
        clock = {"snapshot_loaded_at"} & set(out.columns)
        results.append(sorted(map(str, out.drop(*clock).collect())))
    assert results[0] == results[1] and results[0] and results[2] == []
