"""Typed staging, quarantine, de-duplication and audit stamping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.functions import parse_dmy, parse_ymd, parse_ymd_hms

Parser = Callable[[Column], Column]

# How the employee extract's date text is typed.
EMPLOYEE_DATE_PARSERS: dict[str, Parser] = {
    "date_of_birth": parse_dmy,
    "hire_date": parse_ymd_hms,
    "record_date": parse_ymd,
}

STAGED_EMPLOYEE_COLUMNS = ["record_id", "employee_id", "first_name", "last_name",
                           "date_of_birth", "hire_date", "record_date"]


def stage_types(raw: DataFrame, parsers: Mapping[str, Parser],
                columns: Sequence[str] | None = None) -> DataFrame:
    """Project ``columns`` (all by default), replacing each parsed one by its typed value."""
    cols = list(columns) if columns is not None else raw.columns
    return raw.select(*[parsers[c](F.col(c)).alias(c) if c in parsers else F.col(c) for c in cols])


def parse_failures(parsers: Mapping[str, Parser]) -> Column:
    """Array of the columns whose non-NULL text failed to parse."""
    flags = [F.when(F.col(c).isNotNull() & p(F.col(c)).isNull(), F.lit(c)) for c, p in parsers.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine(raw: DataFrame, parsers: Mapping[str, Parser],
               name: str = "failed_columns") -> DataFrame:
    """Rows, unchanged, whose date text does not parse, with the failing column names."""
    return (raw.withColumn(name, parse_failures(parsers))
            .filter(F.size(name) > 0))


def stage_employees(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Type the employee extract: dates parsed, ids and names as delivered."""
    return stage_types(raw, EMPLOYEE_DATE_PARSERS, STAGED_EMPLOYEE_COLUMNS + list(extra))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order_by``.

    NULL keys form one group, as in SQL grouping.  The ``row_number() = 1``
    shape lets Spark cut each key to its top row before the shuffle, so a key
    holding a large share of the rows still sends one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def latest_record_order(date_col: str = "record_date", seq_col: str = "record_id") -> list[Column]:
    """Greatest date first with a NULL date above every date, then greatest sequence."""
    return [F.col(date_col).desc_nulls_first(), F.col(seq_col).desc()]


def filter_execution_date(df: DataFrame, date_col: str, ctx: RunContext) -> DataFrame:
    """Rows of the run's logical date."""
    return df.filter(F.col(date_col) == ctx.execution_date_col())


def audit_columns(df: DataFrame, ctx: RunContext, table: str) -> DataFrame:
    """Append load time, invocation id, target schema, target table and run start."""
    return df.withColumns({
        "_loaded_at": ctx.now_col(),
        "_invocation_id": F.lit(ctx.invocation_id),
        "_target_schema": F.lit(ctx.schema),
        "_target_table": F.lit(table),
        "_run_started_at": ctx.started_col(),
    })


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate relations by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
