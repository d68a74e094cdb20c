"""Expected-result SQL (DuckDB) for the employee tables.

They restate, over the raw input tables, what the replay of every
successful run produces; tests compare the Spark jobs with them.
"""

from tidemark.plans import defaults
from tidemark.plans.extract import DOB_SQL, HIRE_SQL, RECORD_SQL

CUR = "employee_id, first_name, last_name, date_of_birth, hire_date, record_date"

# Successful runs numbered in start order, each run's batch, and its top row per employee.
RUN_BASE_SQL = f"""
runs AS (
  SELECT row_number() OVER (ORDER BY run_started_at, run_id) AS run_idx, execution_date, run_started_at AS clock,
         invocation_id, target, lag(run_started_at) OVER (ORDER BY run_started_at, run_id) AS prev_clock
  FROM run_calendar WHERE status = 'success'),
staged AS (
  SELECT record_id, employee_id, first_name, last_name, {DOB_SQL} AS date_of_birth, {HIRE_SQL} AS hire_date,
         {RECORD_SQL} AS record_date, landed_at, department_id FROM hr_extract),
tagged AS (
  SELECT s.*, r.run_idx FROM staged s JOIN runs r
  ON s.landed_at <= r.clock AND (r.prev_clock IS NULL OR s.landed_at > r.prev_clock)),
tops AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_idx, employee_id
                                              ORDER BY record_date DESC NULLS FIRST, record_id DESC) AS rn
                 FROM tagged) WHERE rn = 1)
"""

CURRENT_SQL = f"""
WITH {RUN_BASE_SQL},
cur AS (
  SELECT {CUR} FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY run_idx DESC) AS k
                     FROM tops WHERE employee_id IS NOT NULL) WHERE k = 1
  UNION ALL SELECT {CUR} FROM tops WHERE employee_id IS NULL)
"""

EMPLOYEES_CURRENT_SQL = CURRENT_SQL + "SELECT * FROM cur"

FACT_SQL = f"""
WITH {RUN_BASE_SQL},
spans AS (
  SELECT *, CASE WHEN employee_id IS NOT NULL THEN lead(run_idx) OVER (PARTITION BY employee_id ORDER BY run_idx) END
              AS until_run FROM tops),
fact AS (
  SELECT {CUR}, r.clock AS loaded_at, department_id FROM spans s JOIN runs r ON r.run_idx = 1 WHERE s.run_idx = 1
  UNION ALL
  SELECT {', '.join('s.' + c for c in CUR.split(', '))}, r.clock AS loaded_at, s.department_id FROM spans s JOIN runs r
  ON r.run_idx > 1 AND s.record_date = r.execution_date AND r.run_idx >= s.run_idx
     AND (s.until_run IS NULL OR r.run_idx < s.until_run))
"""

FACT_EMPLOYEE_HISTORY_SQL = FACT_SQL + f"SELECT {CUR}, loaded_at FROM fact"

RECONCILE_FACT_HISTORY_SQL = FACT_SQL + """
SELECT record_date, count(*) AS expected, count(f.employee_id) AS loaded, count(*) - count(f.employee_id) AS added
FROM (SELECT DISTINCT employee_id, record_date FROM staged WHERE employee_id IS NOT NULL AND record_date IS NOT NULL)
LEFT JOIN (SELECT DISTINCT employee_id, record_date FROM fact) f USING (employee_id, record_date)
GROUP BY record_date
"""

HEADCOUNT_SQL = FACT_SQL + """,
heads AS (SELECT record_date, department_id, count(DISTINCT employee_id) AS headcount FROM fact
          WHERE employee_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL)
"""

SCD_SQL = f"""
WITH {RUN_BASE_SQL},
st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_idx, employee_id ORDER BY record_date DESC, record_id DESC) AS rn2
                 FROM tagged WHERE employee_id IS NOT NULL AND record_date IS NOT NULL) WHERE rn2 = 1),
a AS (
  SELECT st.*, CAST(st.record_date AS TIMESTAMP) AS updated_at, r.clock AS loaded,
         lag(st.run_idx) OVER (PARTITION BY employee_id ORDER BY st.run_idx) AS prev_run,
         lead(st.run_idx) OVER (PARTITION BY employee_id ORDER BY st.run_idx) AS next_run
  FROM st JOIN runs r ON r.run_idx = st.run_idx),
b AS (
  SELECT a.*, rb.clock AS close_before, ra.clock AS close_after, (SELECT max(run_idx) FROM runs) AS last_run,
         (a.prev_run IS NULL OR a.prev_run < a.run_idx - 1) AS stretch_start
  FROM a LEFT JOIN runs rb ON rb.run_idx = a.prev_run + 1 LEFT JOIN runs ra ON ra.run_idx = a.run_idx + 1),
c AS (
  SELECT *, max(CASE WHEN prev_run IS NOT NULL AND prev_run < run_idx - 1 AND close_before > updated_at
                     THEN close_before ELSE updated_at END)
              OVER (PARTITION BY employee_id ORDER BY run_idx ROWS UNBOUNDED PRECEDING) AS m
  FROM b),
d AS (
  SELECT *, lag(m) OVER (PARTITION BY employee_id ORDER BY run_idx) AS prev_m,
         sum(CASE WHEN stretch_start THEN 1 ELSE 0 END)
           OVER (PARTITION BY employee_id ORDER BY run_idx ROWS UNBOUNDED PRECEDING) AS stretch,
         CASE WHEN (next_run IS NULL AND run_idx < last_run) OR next_run > run_idx + 1
              THEN CASE WHEN close_after > m THEN close_after ELSE m END END AS close_at
  FROM c),
e AS (SELECT *, max(close_at) OVER (PARTITION BY employee_id, stretch) AS stretch_close FROM d),
scd AS (
  SELECT employee_id, first_name, last_name, date_of_birth, hire_date, record_date,
         first_name || ' ' || last_name AS full_name, loaded AS snapshot_loaded_at,
         md5(CAST(employee_id AS VARCHAR) || '|' || strftime(m, '%Y-%m-%d %H:%M:%S')) AS scd_id,
         updated_at, m AS valid_from,
         coalesce(lead(m) OVER (PARTITION BY employee_id, stretch ORDER BY run_idx), stretch_close) AS valid_to
  FROM e WHERE stretch_start OR m > prev_m)
"""

EMPLOYEE_SCD_SQL = SCD_SQL + "SELECT * FROM scd"

AS_OF_INSTANT = "2024-04-15 12:00:00"

EMPLOYEES_AS_OF_INSTANT_SQL = SCD_SQL + f"""
SELECT employee_id, first_name, last_name, date_of_birth, hire_date, record_date, valid_from, valid_to FROM scd
WHERE valid_from <= TIMESTAMP '{AS_OF_INSTANT}' AND (valid_to IS NULL OR TIMESTAMP '{AS_OF_INSTANT}' < valid_to)
"""

EMPLOYEE_AS_OF_LOOKUP_SQL = SCD_SQL + """
SELECT l.lookup_id, l.employee_id, l.as_of, s.first_name, s.last_name, s.full_name, s.valid_from, s.valid_to
FROM name_lookups l LEFT JOIN scd s
ON s.employee_id = l.employee_id AND s.valid_from <= l.as_of AND (s.valid_to IS NULL OR l.as_of < s.valid_to)
"""


def _changes_sql() -> str:
    cols = [("first_name", "first_name"), ("last_name", "last_name"),
            ("date_of_birth", "strftime(date_of_birth, '%Y-%m-%d')"),
            ("hire_date", "strftime(hire_date, '%Y-%m-%d %H:%M:%S')")]
    lagged = ", ".join(f"lag({c}) OVER w AS old_{c}" for c, _ in cols)
    parts = []
    for c, text in cols:
        old_text = text.replace(c, f"old_{c}")
        parts.append(f"SELECT employee_id, valid_from AS changed_at, '{c}' AS column_name, {old_text} AS old_value, "
                     f"{text} AS new_value FROM l WHERE prev_from IS NOT NULL AND {c} IS DISTINCT FROM old_{c}")
    return (SCD_SQL + f", l AS (SELECT *, {lagged}, lag(valid_from) OVER w AS prev_from FROM scd "
            "WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from)) " + " UNION ALL ".join(parts))


EMPLOYEE_ATTRIBUTE_CHANGES_SQL = _changes_sql()


def _current_tests_sql() -> str:
    from tidemark.plans.audit_log import _report_sql

    items = [(c, "not_null", "") for c in CUR.split(", ")]
    items += [("employee_id", "unique", ""), ("employee_id", "positive_value", ""),
              ("first_name", "not_empty_string", ""), ("last_name", "not_empty_string", ""),
              ("date_of_birth", "date_in_past", defaults.TODAY)]
    return CURRENT_SQL + _report_sql("cur", items)


EMPLOYEE_DATA_TESTS_SQL = _current_tests_sql()


def _gate_sql() -> str:
    cols = CUR.split(", ")
    pct = [f"CASE WHEN count(*) > 0 THEN (((20000 * count(*) FILTER (WHERE {c} IS NULL) + count(*)) // (2 * count(*))) "
           f"/ 100)::DECIMAL(5,2) END AS p{i}" for i, c in enumerate(cols)]
    order = " ".join(f"WHEN p{i} = greatest({', '.join(f'p{j}' for j in range(len(cols)))}) THEN '{c}'"
                     for i, c in enumerate(cols))
    worst = f"greatest({', '.join(f'p{j}' for j in range(len(cols)))})"
    ok = " AND ".join(f"p{i} <= 5" for i in range(len(cols)))
    return (CURRENT_SQL + f", g AS (SELECT count(*) AS row_count, {', '.join(pct)} FROM cur) "
            f"SELECT row_count, CASE WHEN row_count = 0 THEN 'employee_id' ELSE CASE {order} END END AS worst_column, "
            f"{worst} AS worst_null_pct, (row_count >= 1 AND coalesce({ok}, false)) AS passed FROM g")


STAGING_QUALITY_GATE_SQL = _gate_sql()


def _fact_tests_sql() -> str:
    from tidemark.plans.audit_log import _report_sql

    items = [(c, "not_null", "") for c in CUR.split(", ") + ["loaded_at"]]
    items += [("employee_id", "positive_value", ""), ("date_of_birth", "date_in_past", defaults.TODAY)]
    return FACT_SQL + _report_sql("fact", items)


FACT_DATA_TESTS_SQL = _fact_tests_sql()

FACT_HISTORY_RETENTION_SQL = FACT_SQL + f"""
SELECT {CUR}, loaded_at FROM fact WHERE record_date IS NULL OR record_date >= DATE '{defaults.TODAY}' - INTERVAL 2555 DAY
"""

_TYPED = "record_id, employee_id, first_name, last_name, date_of_birth, hire_date, record_date"
_STAGED_LANDED = (f"SELECT record_id, employee_id, first_name, last_name, {DOB_SQL} AS date_of_birth, "
                  f"{HIRE_SQL} AS hire_date, {RECORD_SQL} AS record_date, landed_at FROM hr_extract")


def _latest_sql(where: str) -> str:
    return (f"SELECT {_TYPED} FROM (SELECT *, row_number() OVER (PARTITION BY employee_id "
            f"ORDER BY record_date DESC NULLS FIRST, record_id DESC) AS rn FROM ({_STAGED_LANDED}) WHERE {where}) "
            f"WHERE rn = 1")


MERGE_UPSERT_BATCH_SQL = f"""
WITH t AS ({_latest_sql(f"CAST(landed_at AS DATE) < DATE '{defaults.LANDING_DATE}'")}),
     b AS ({_latest_sql(f"CAST(landed_at AS DATE) = DATE '{defaults.LANDING_DATE}'")})
SELECT * FROM b
UNION ALL
SELECT * FROM t WHERE employee_id IS NULL
   OR employee_id NOT IN (SELECT employee_id FROM b WHERE employee_id IS NOT NULL)
"""

MERGED_BATCH_DIFFERENCES_SQL = f"""
WITH before AS ({_latest_sql(f"CAST(landed_at AS DATE) < DATE '{defaults.LANDING_DATE}'")}),
     after AS ({MERGE_UPSERT_BATCH_SQL}),
     counted AS (SELECT sum(o)::BIGINT AS n_old, sum(n)::BIGINT AS n_new, * EXCLUDE (o, n)
                 FROM (SELECT 1 AS o, 0 AS n, * FROM before UNION ALL SELECT 0, 1, * FROM after) GROUP BY ALL),
     known AS (SELECT max(n_old) OVER k AS most_old, max(n_new) OVER k AS most_new, * FROM counted WINDOW k AS (PARTITION BY employee_id))
SELECT CASE WHEN most_old = 0 THEN 'added' WHEN most_new = 0 THEN 'removed' ELSE 'changed' END AS difference,
       * EXCLUDE (most_old, most_new)
FROM known WHERE n_old != n_new
"""

DELETE_INSERT_BATCH_SQL = f"""
WITH s AS ({_STAGED_LANDED}),
     t AS (SELECT {_TYPED} FROM s WHERE CAST(landed_at AS DATE) < DATE '{defaults.LANDING_DATE}'),
     b AS (SELECT {_TYPED} FROM s WHERE CAST(landed_at AS DATE) = DATE '{defaults.LANDING_DATE}')
SELECT * FROM b
UNION ALL
SELECT * FROM t WHERE employee_id IS NULL
   OR employee_id NOT IN (SELECT employee_id FROM b WHERE employee_id IS NOT NULL)
"""

APPEND_BY_EXECUTION_DATE_SQL = f"""
WITH s AS (SELECT {_TYPED} FROM ({_STAGED_LANDED}))
SELECT *, TIMESTAMP '2024-03-16 06:00:00' AS loaded_at FROM s
UNION ALL SELECT *, TIMESTAMP '2024-03-16 07:00:00' FROM s WHERE record_date = DATE '{defaults.LANDING_DATE}'
UNION ALL SELECT *, TIMESTAMP '2024-03-16 08:00:00' FROM s WHERE record_date = DATE '{defaults.LANDING_DATE}'
"""


def _scd_day_sql(d: str) -> str:
    return (f"SELECT employee_id, first_name, last_name, record_date, CAST(record_date AS TIMESTAMP) AS u FROM "
            f"(SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY record_id DESC) AS rn "
            f"FROM ({_STAGED_LANDED}) WHERE employee_id IS NOT NULL AND record_date = DATE '{d}') WHERE rn = 1")


def _scd_batch_sql(hard_deletes: bool, now: str) -> str:
    d1, d2 = defaults.RECORD_DATE_1, defaults.RECORD_DATE_2
    gone = (f"UNION ALL SELECT a.employee_id, a.first_name, a.last_name, a.record_date, a.u, a.u, "
            f"greatest(TIMESTAMP '{now}', a.u) FROM a WHERE a.employee_id NOT IN (SELECT employee_id FROM b)"
            if hard_deletes else
            "UNION ALL SELECT a.employee_id, a.first_name, a.last_name, a.record_date, a.u, a.u, NULL "
            "FROM a WHERE a.employee_id NOT IN (SELECT employee_id FROM b)")
    return f"""
WITH a AS ({_scd_day_sql(d1)}), b AS ({_scd_day_sql(d2)})
SELECT a.employee_id, a.first_name, a.last_name, a.record_date, a.u AS updated_at, a.u AS valid_from,
       b.u AS valid_to FROM a JOIN b ON a.employee_id = b.employee_id
UNION ALL SELECT employee_id, first_name, last_name, record_date, u, u, NULL FROM b
{gone}
"""


SCD2_APPLY_BATCH_SQL = _scd_batch_sql(False, defaults.NOW)
SCD2_CLOSE_DELETED_SQL = _scd_batch_sql(True, "2024-03-16 06:00:00")

BACKFILL_FACT_HISTORY_SQL = f"""
SELECT employee_id, first_name, last_name, date_of_birth, hire_date, record_date,
       TIMESTAMP '{defaults.NOW}' AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, record_date ORDER BY record_id DESC) AS rn
      FROM ({_STAGED_LANDED}) WHERE employee_id IS NOT NULL
        AND record_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07') WHERE rn = 1
"""

LOAD_EMPLOYEES_RAW_SQL = """
WITH runs AS (
  SELECT execution_date, run_started_at AS clock, lag(run_started_at) OVER (ORDER BY run_started_at, run_id) AS prev_clock
  FROM run_calendar WHERE status = 'success')
SELECT employee_id, first_name, last_name, date_of_birth, hire_date, record_date FROM hr_extract e, runs r
WHERE r.execution_date = DATE '2024-03-14' AND e.landed_at <= r.clock
  AND (r.prev_clock IS NULL OR e.landed_at > r.prev_clock)
"""

EMPLOYEES_SNAPSHOT_SQL = EMPLOYEES_CURRENT_SQL
