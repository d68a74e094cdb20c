"""Breaks in the feed, rolling profiles, concurrent runs and people under several ids."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import extract_row
from tests.oracle import assert_same, duck
from tidemark.operators import matching
from tidemark.plans import monitoring, people
from tidemark.sources.io import HR_EXTRACT_SCHEMA


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_breaks(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(monitoring.extract_breaks(spark, tables), duck(tables), monitoring.EXTRACT_BREAKS_SQL)


def test_a_drop_in_volume_is_dated_and_weekends_are_not(spark, tmp_path):
    """Made-up weeks with few rows on weekends; from day 75 on, half of them or more are missing."""
    start = dt.datetime(2024, 1, 1, 3)
    rows = [extract_row(i, i, "A", "2024-01-01", start + dt.timedelta(days=day))
            for day in range(80) for i in range((2 if day % 7 > 4 else 20) // (3 if day >= 75 else 1))]
    spark.createDataFrame(rows, HR_EXTRACT_SCHEMA).write.parquet(f"{tmp_path}/hr_extract.parquet")
    found = monitoring.extract_breaks(spark, str(tmp_path)).filter("break_start IS NOT NULL").collect()
    assert {(r.series, str(r.break_start)) for r in found} == {("n_rows", "2024-03-16")}
    assert len(found) == 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_peak_concurrent_runs(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(monitoring.peak_concurrent_runs(spark, tables), duck(tables), monitoring.PEAK_CONCURRENT_RUNS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rolling_profiles_are_within_their_errors(spark, folder, request):
    tables = request.getfixturevalue(folder)
    landed = duck(tables).execute("SELECT CAST(landed_at AS DATE), employee_id, salary_cents FROM hr_extract").fetchall()
    found = monitoring.rolling_extract_profile(spark, tables).collect()
    assert {r.landing_date for r in found} == {day for day, *_ in landed}
    for r in found:
        rows = [x for x in landed if 0 <= (r.landing_date - x[0]).days < 28]
        ids, pay = {e for _, e, _ in rows if e is not None}, np.array([s for *_, s in rows if s is not None])
        assert r.n_rows == len(rows) and abs(r.employees - len(ids)) <= 0.05 * len(ids)
        if len(pay):
            assert (pay <= r.median_salary_cents).mean() >= 0.49 and (pay >= r.median_salary_cents).mean() >= 0.49
        else:
            assert r.median_salary_cents is None


def test_stored_summaries_are_not_made_again(spark, sf001, tmp_path):
    first = monitoring.rolling_extract_profile(spark, sf001, location=str(tmp_path)).collect()
    # Without rows, only the stored summaries can answer.
    spark.createDataFrame([], HR_EXTRACT_SCHEMA).write.parquet(f"{tmp_path}/none/hr_extract.parquet")
    again = monitoring.rolling_extract_profile(spark, f"{tmp_path}/none", location=str(tmp_path)).collect()
    exact = lambda rows: sorted(r[:3] for r in rows)  # medians depend a little on the order in which summaries are merged
    assert exact(first) == exact(again) and len(first) > 100


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_find_every_pair_within_two_edits(spark):
    """Made-up names, short and long, mistyped at random; groups must equal those over all pairs."""
    pick = random.Random(3)
    names = []
    for length in (1, 2, 3, 5, 12, 12, 24, 26, 40):
        base = "".join(pick.choice("abcé漢 ") for _ in range(length))
        for _ in range(8):
            text = list(base)
            for _ in range(pick.randrange(4)):
                i = pick.randrange(len(text) + 1)
                text[i:i + pick.randrange(2)] = pick.choice(["", "x", "a"])
            names.append("".join(text))
    rows = [(f"{i:03d}", name, pick.choice(["one day", "another day"])) for i, name in enumerate(names)] + [("n", None, "one day"), ("m", "abc", None)]
    group = {ref: ref for ref, *_ in rows}
    for (a, x, d), (b, y, e) in itertools.combinations(rows[:-2], 2):
        if d == e and edits(x, y) <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    found = matching.similar_names(spark.createDataFrame(rows, "person string, name string, born string"), "person", "name", "born").collect()
    assert {tuple(r) for r in found} == {(r, g, sizes[g]) for r, g in group.items() if sizes[g] > 1}


def test_long_chains_form_one_group(spark):
    chain = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in matching.linked_groups(chain).collect()} == {(i, 0) for i in range(51)}


def test_people_come_from_the_latest_records(spark, odd):
    found = people.people_under_several_ids(spark, odd)
    assert found.columns == ["person_ref", "group_ref", "group_size"]
    assert people.persons(spark, odd).filter("name != lower(name) OR name LIKE ' %' OR employee_id = 99999999").isEmpty()
