"""What retention, backfills and lookups leave in stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import three_day_calendar, three_day_extract, write_tables
from tidemark.operators import scd
from tidemark.plans import employee_jobs
from tidemark.sources.io import read_tables
from tidemark.sources.versioned import VersionedTable


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"), three_day_extract(), three_day_calendar())


def test_retention_deletes_expired_dates_only(spark, tables, monkeypatch, tmp_path):
    monkeypatch.setattr(employee_jobs, "new_work_dir", lambda spark, name: str(tmp_path / name))
    before = employee_jobs.fact_history_retention(spark, tables, today="2024-03-02", days=9)
    everything = before.count()
    monkeypatch.setattr(employee_jobs, "new_work_dir", lambda spark, name: str(tmp_path / "again"))
    kept = employee_jobs.fact_history_retention(spark, tables, today="2024-03-03", days=1)
    assert 0 < kept.count() < everything
    assert [r[0] for r in kept.select(F.min("record_date")).collect()] == [dt.date(2024, 3, 2)]
    assert "record_date=2024-03-01" not in os.listdir(tmp_path / "again" / "fact")


def test_backfill_empties_dates_without_source_rows(spark, tables, tmp_path):
    fact = str(tmp_path / "fact")
    rows = employee_jobs.backfill_fact_history(spark, tables, "2024-03-01", "2024-03-02", location=fact)
    stored = sorted(map(tuple, rows.collect()))
    assert len({r[-1] for r in stored}) == 1  # all loaded by the backfill
    again = rows.where("record_date = date'2024-03-02'").select(*rows.columns)
    again.write.parquet(str(tmp_path / "rows"))
    employee_jobs.reload_fact_dates(spark, spark.read.parquet(str(tmp_path / "rows")), fact, "2024-03-01", "2024-03-02")
    assert "record_date=2024-03-01" not in os.listdir(fact)


def test_superseded_versions_of_the_same_run_can_be_dropped(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))
    other = VersionedTable(spark, str(tmp_path / "t"))
    other.write(spark.range(2))
    other.write(spark.range(1))
    other.drop_superseded()
    assert table.read().count() == 1
    assert sum(name.startswith("v0") for name in os.listdir(tmp_path / "t")) == 2  # the first one is another run's


def test_a_lookup_far_in_the_future_adds_one_pair(spark):
    history = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), None)],
                                    "k long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    probes = spark.createDataFrame([(1, dt.datetime(9999, 12, 31, 5)), (1, dt.datetime(2023, 1, 1))], "k long, at timestamp_ntz")
    out = scd.scd2_lookup(history, probes, "k", "at", ["name", "valid_from", "valid_to"])
    assert sorted((r["at"].year, r["name"]) for r in out.collect()) == [(2023, None), (9999, "a")]


def test_a_renamed_source_column_is_an_error(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/run_calendar.parquet").withColumnRenamed("status", "state") \
        .write.parquet(str(tmp_path / "renamed" / "run_calendar.parquet"))
    with pytest.raises(ValueError, match="status"):
        read_tables(spark, str(tmp_path / "renamed"), "run_calendar")


def test_no_successful_run_gives_an_empty_fact(spark, tmp_path):
    calendar = [(*row[:-1], "failed") for row in three_day_calendar()]
    tables = write_tables(spark, str(tmp_path / "tables"), three_day_extract(), calendar)
    assert employee_jobs.fact_employee_history(spark, tables).count() == 0
