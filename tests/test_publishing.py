"""The change feed, figures without personal data, and the search for keys."""

import itertools
import random

import pytest

from tests.oracle import assert_same, duck
from tidemark.operators import keys
from tidemark.operators.changes import change_feed
from tidemark.operators.keys import minimal_keys
from tidemark.plans import publishing


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_change_feed(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(publishing.extract_change_feed(spark, tables), duck(tables), publishing.EXTRACT_CHANGE_FEED_SQL)


def test_applying_the_feed_gives_every_extract(spark):
    rng = random.Random(5)
    extracts = {day: {k: (rng.choice([None, "a", "b"]), rng.choice([None, 1])) for k in range(12) if rng.random() < 0.7}
                for day in (1, 2, 4, 7, 8)}
    rows = [(day, k, *v) for day, people in extracts.items() for k, v in people.items()]
    feed = change_feed(spark.createDataFrame(rows, "day int, k int, x string, y int"), "day", "k", ["x", "y"]).collect()
    table = {}
    for day, people in extracts.items():
        for r in (r for r in feed if r.day == day):
            assert (r.k in table) == (r.operation != "insert")
            if r.operation == "delete":
                del table[r.k]
            else:
                if r.operation == "update":
                    assert r.changed_columns == ",".join(c for c, old, new in zip("xy", table[r.k], (r.x, r.y)) if old != new) != ""
                table[r.k] = (r.x, r.y)
        assert table == people


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_anonymous_workforce(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = publishing.anonymous_workforce(spark, tables)
    assert_same(found, duck(tables), publishing.ANONYMOUS_WORKFORCE_SQL)
    assert found.filter("employees < 5").isEmpty()


def tells_apart(rows, at):
    """Whether no two rows are equal at these places."""
    seen = set()
    return all((value := tuple(row[i] for i in at)) not in seen and not seen.add(value) for row in rows)


def keys_by_trying_all(rows, columns):
    """Minimal identifying sets, by trying every set of columns."""
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1) if len(rows) > 1 else ():
        for at in itertools.combinations(range(len(columns)), size):
            if not any(set(key) <= set(at) for key in keys) and tells_apart(rows, at):
                keys.append(at)
    return sorted(sorted(columns[i] for i in key) for key in keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identifying_columns(spark, folder, request):
    tables = request.getfixturevalue(folder)
    con, want = duck(tables), set()
    for table, columns in publishing.KEYED_TABLES.items():
        rows = con.execute(f"SELECT {', '.join(columns)} FROM {table}").fetchall()
        want |= {(table, ",".join(key), len(key)) for key in keys_by_trying_all(rows, columns)}
    assert {tuple(r) for r in publishing.identifying_columns(spark, tables).collect()} == want


@pytest.mark.parametrize("seed", range(4))
def test_keys_of_small_random_tables(spark, seed):
    rng = random.Random(seed)
    rows = [tuple(rng.choice([None, 1, 2, 3]) for _ in "abcde") for _ in range((0, 1, 12, 30)[seed])]
    rows += rows[:3]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    assert minimal_keys(table) == keys_by_trying_all(rows, "abcde")


def test_key_search_stores_no_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(keys, "new_work_dir", lambda _, name: str(tmp_path / f"{name}-{random.random()}"))
    table = spark.range(3000).selectExpr("id % 2 a", "if(id < 1500, 0, id % 7) b", "1 - id % 2 c", "sha2(string(id div 2), 512) d")
    assert minimal_keys(table) == keys_by_trying_all([tuple(r) for r in table.collect()], "abcd") == [["a", "d"], ["c", "d"]]
    assert 0 < sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 60_000
    monkeypatch.setattr(keys, "MOST_DOUBTFUL", 0)
    assert minimal_keys(table) == [["a", "d"], ["c", "d"]]
