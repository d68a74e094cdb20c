"""Small hand-made input tables for the replay and streaming tests."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.io import HR_EXTRACT_SCHEMA, RUN_CALENDAR_SCHEMA


def extract_row(record_id, employee_id, last_name, record_date, landed_at, first_name="Pat",
                dob="01-09-1975", hire="2015-01-01 09:00:00"):
    return (record_id, employee_id, first_name, last_name, dob, hire, record_date, 1, 1, 100, landed_at, None)


def three_day_extract():
    """Three daily full extracts in March 2024; each lands at 03:00 on its run day."""
    days = {
        1: [(1, "Ash", "2024-03-01"), (2, "Birch", "2024-03-01"), (3, "Cedar", "2024-03-01"), (5, "Oak", "2024-03-01")],
        2: [(1, "Ash", "2024-03-01"), (2, "Beech", "2024-03-02"), (4, "Elm", "2024-03-02"), (5, "Pine", "2024-03-02")],
        3: [(1, "Ash", "2024-03-01"), (2, "Beech", "2024-03-02"), (3, "Cedar", "2024-03-01"), (4, "Fir", "2024-03-02"),
            (5, "Oak", "2024-03-01")],
    }
    rows, rid = [], 0
    for day, people in days.items():
        for emp, name, rdate in people:
            rid += 1
            rows.append(extract_row(rid, emp, name, rdate, dt.datetime(2024, 3, day, 3, 0)))
    return rows


def three_day_calendar():
    return [(100 + d, dt.date(2024, 3, d), dt.datetime(2024, 3, d, 6, 0), f"inv-{d}", "prod", "success")
            for d in (1, 2, 3)]


def write_tables(spark, folder: str, extract_rows, calendar_rows) -> str:
    spark.createDataFrame(extract_rows, HR_EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/hr_extract.parquet")
    spark.createDataFrame(calendar_rows, RUN_CALENDAR_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/run_calendar.parquet")
    return folder
