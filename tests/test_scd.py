import datetime as dt
import random

from pyspark.sql import functions as F

from tests.fixtures import three_day_calendar, three_day_extract, write_tables
from tidemark.context import ts_lit
from tidemark.operators import scd
from tidemark.plans import employees

D = dt.datetime

EXPECTED_HISTORY = sorted([
    (1, "Ash", D(2024, 3, 1), None),
    (2, "Birch", D(2024, 3, 1), D(2024, 3, 2)),
    (2, "Beech", D(2024, 3, 2), None),
    (3, "Cedar", D(2024, 3, 1), D(2024, 3, 2, 6)),
    (3, "Cedar", D(2024, 3, 2, 6), None),
    (4, "Elm", D(2024, 3, 2), None),
    (5, "Oak", D(2024, 3, 1), D(2024, 3, 2)),
    (5, "Pine", D(2024, 3, 2), None),
], key=str)


def history_rows(df):
    return sorted(((r["employee_id"], r["last_name"], r["valid_from"], r["valid_to"]) for r in df.collect()), key=str)


def test_three_days_replay_and_rebuild(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), three_day_extract(), three_day_calendar())
    replay = employees.EmployeeReplay(spark, tables)
    replay.scd()
    assert history_rows(replay.scd_history()) == EXPECTED_HISTORY
    assert history_rows(employees.scd_history(spark, tables)) == EXPECTED_HISTORY
    current = replay.current("merge", fact=True).read()
    assert sorted((r["employee_id"], r["last_name"]) for r in current.collect()) == \
        [(1, "Ash"), (2, "Beech"), (3, "Cedar"), (4, "Fir"), (5, "Oak")]
    fact = replay.fact_history()
    assert [fact.filter(F.col("loaded_at") <= D(2024, 3, d, 6)).count() for d in (1, 2, 3)] == [4, 7, 7]
    cols = employees.FACT_COLUMNS
    assert sorted(fact.select(*cols).collect(), key=str) == \
        sorted(employees.fact_table(spark, tables).select(*cols).collect(), key=str)
    snapshot = replay.current("delete_insert").read()
    assert sorted(snapshot.collect(), key=str) == sorted(current.collect(), key=str)


def _random_batches(seed: int, runs: int = 8, keys: int = 5):
    rnd = random.Random(seed)
    out = []
    for r in range(1, runs + 1):
        batch = []
        for k in range(keys):
            if rnd.random() < 0.7:
                day = rnd.randint(max(1, r - 3), r)
                batch.append((k, f"n{rnd.randint(0, 2)}", dt.date(2024, 1, day)))
        out.append(batch)
    return out


def test_apply_and_rebuild_agree_on_random_runs(spark):
    for seed in range(4):
        batches = _random_batches(seed)
        clocks = [D(2024, 1, r, 6) for r in range(1, len(batches) + 1)]
        state, closed = None, []
        tops = []
        for r, (batch, clock) in enumerate(zip(batches, clocks), start=1):
            b = spark.createDataFrame(batch, "k int, name string, d date").select(
                "k", "name", F.col("d").cast("timestamp_ntz").alias("updated_at"))
            out = scd.scd2_apply(state, b, "k", ["name"], clock=ts_lit(clock), loaded_at=ts_lit(clock))
            out = spark.createDataFrame(out.collect(), out.schema)
            closed += out.filter("_kind = 'closed'").collect()
            state = out.filter("_kind = 'state'").drop("_kind")
            tops += [(r, k, name, D(d.year, d.month, d.day), clock) for k, name, d in batch]
        applied = sorted([(x["k"], x["name"], x["valid_from"], x["valid_to"]) for x in closed]
                         + [(x["k"], x["name"], x["valid_from"], None) for x in state.filter("is_open").collect()],
                         key=str)
        runs = spark.createDataFrame([(r, c) for r, c in enumerate(clocks, start=1)], "run_idx int, clock timestamp_ntz")
        t = spark.createDataFrame(tops, "run_idx int, k int, name string, updated_at timestamp_ntz, "
                                        "snapshot_loaded_at timestamp_ntz")
        rebuilt = scd.scd2_rebuild(t, runs, "k", ["name"]).collect()
        assert applied == sorted([(x["k"], x["name"], x["valid_from"], x["valid_to"]) for x in rebuilt], key=str)
        per_key = {}
        for k, _, vf, vt in applied:
            per_key.setdefault(k, []).append((vf, vt))
        for spans in per_key.values():
            spans.sort()
            assert sum(1 for _, vt in spans if vt is None) <= 1
            for (f1, t1), (f2, _) in zip(spans, spans[1:]):
                assert t1 is not None and t1 <= f2


def test_lookup_is_half_open(spark):
    h = spark.createDataFrame([(1, "a", D(2024, 1, 1), D(2024, 1, 2)), (1, "b", D(2024, 1, 2), None)],
                              "k int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    probes = spark.createDataFrame([(10, 1, D(2024, 1, 2)), (11, 1, D(2023, 12, 31)), (12, None, D(2024, 1, 2)),
                                    (13, 1, None)], "id int, k int, at timestamp_ntz")
    got = {r["id"]: r["name"] for r in scd.scd2_lookup(h, probes, "k", "at", ["name", "valid_from", "valid_to"]).collect()}
    assert got == {10: "b", 11: None, 12: None, 13: None}


def test_changes_treat_null_as_a_value(spark):
    h = spark.createDataFrame([(1, "a", None, D(2024, 1, 1)), (1, "a", "x", D(2024, 1, 2)), (1, "a", "x", D(2024, 1, 3)),
                               (1, "b", None, D(2024, 1, 4))],
                              "k int, p string, q string, valid_from timestamp_ntz")
    got = sorted((str(r["changed_at"]), r["column_name"], r["old_value"], r["new_value"])
                 for r in scd.scd2_changes(h, "k", ["p", "q"]).collect())
    assert got == [("2024-01-02 00:00:00", "q", None, "x"), ("2024-01-04 00:00:00", "p", "a", "b"),
                   ("2024-01-04 00:00:00", "q", "x", None)]
