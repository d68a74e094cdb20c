"""Reading and writing tables.

Tables are Parquet.  Every reader takes an explicit schema so a drifting
source fails loudly instead of changing types.  Writers never overwrite a
location the written DataFrame reads from: Parquet cannot be updated in
place, so each next state of a table goes to a new folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.versioned import VersionedTable

HR_EXTRACT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("hire_date", T.StringType()),
    T.StructField("record_date", T.StringType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("job_title_id", T.IntegerType()),
    T.StructField("salary_cents", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("remarks", T.StringType()),
])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("department_code", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

JOB_TITLES_SCHEMA = T.StructType([
    T.StructField("job_title_id", T.IntegerType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_level", T.IntegerType()),
    T.StructField("job_family", T.StringType()),
    T.StructField("is_management", T.BooleanType()),
])

RUN_CALENDAR_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("execution_date", T.DateType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("invocation_id", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()),
])

RUN_EVENTS_SCHEMA = T.StructType([
    T.StructField("invocation_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("execution_time_ms", T.LongType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

NAME_LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("requested_by", T.StringType()),
])

EMPLOYEE_REMOVALS_SCHEMA = T.StructType([
    T.StructField("removal_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("removed_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "hr_extract": HR_EXTRACT_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "job_titles": JOB_TITLES_SCHEMA,
    "run_calendar": RUN_CALENDAR_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "name_lookups": NAME_LOOKUPS_SCHEMA,
    "employee_removals": EMPLOYEE_REMOVALS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, columns: Iterable[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored table, optionally with a declared schema and a projection.

    The projection reaches the Parquet scan as its read schema.
    """
    reader = spark.read
    if schema is not None:
        stored = set(reader.parquet(location).columns)
        missing = [name for name in schema.fieldNames() if name not in stored]
        if missing:  # Parquet would read them as NULL
            raise ValueError(f"{location} has no column {', '.join(missing)}")
        reader = spark.read.schema(schema)
    df = reader.parquet(location)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, tables_dir: str, name: str,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Read one of the warehouse's input tables with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), columns,
                      schema=DECLARED_SCHEMAS.get(name))


def read_seed(spark: SparkSession, path: str, schema: T.StructType,
              max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Load a headed CSV seed with declared column types.

    Malformed rows fail the read.  ``varchar(n)`` limits cannot be declared to
    the CSV reader, so the text is read as ``string`` and, when
    ``max_lengths`` is given, a boolean ``_within_limits`` column tells which
    rows respect every limit (counted in characters).
    """
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("mode", "FAILFAST")
          .option("enforceSchema", False)
          .csv(path))
    if max_lengths:
        ok = F.lit(True)
        for name, limit in max_lengths.items():
            ok = ok & F.coalesce(F.char_length(name) <= limit, F.lit(True))
        df = df.withColumn("_within_limits", ok)
    return df


def inline_source(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A relation made from literal rows, like SQL ``VALUES``."""
    return spark.createDataFrame(list(rows), schema)


def _plain_path(p: str) -> str:
    if p.startswith("file:"):
        p = "/" + p[5:].lstrip("/")
    return p.rstrip("/")


def _reads_from(df: DataFrame, location: str) -> bool:
    loc = _plain_path(location)
    return any(f == loc or f.startswith(loc + "/") for f in map(_plain_path, df.inputFiles()))


def full_refresh(df: DataFrame, location: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Replace a table's whole contents; returns the new table.

    ``location`` holds a ``VersionedTable``: the old contents stay in place until the new ones
    are complete, so a stop in between changes nothing.  Refuses a location that the DataFrame
    itself reads, as a table that feeds on itself is no full refresh.
    """
    if _reads_from(df, location):
        raise ValueError(f"refusing to replace {location}: the DataFrame reads from it")
    table = VersionedTable(df.sparkSession, location)
    table.write(df, tuple(partition_by))
    return table.read(df.schema)


def truncate_if_exists(spark: SparkSession, table: str) -> bool:
    """Empty a stored table and keep its schema; do nothing if it is absent.

    ``table`` is a catalog table name or a Parquet location.  A catalog
    table is truncated with ``TRUNCATE TABLE``; a location gets a
    schema-only Parquet file in place of its contents.  Returns whether a
    table was found; a missing one is neither created nor an error.
    """
    from tidemark.sources import fs

    if "/" not in table and ":" not in table:
        if not spark.catalog.tableExists(table):
            return False
        if spark.catalog.getTable(table).tableType == "EXTERNAL":
            # External tables refuse TRUNCATE; an empty overwrite keeps the schema too.
            empty = spark.createDataFrame([], spark.table(table).schema)
            empty.write.insertInto(table, overwrite=True)
        else:
            spark.sql(f"TRUNCATE TABLE {table}")
        return True
    if not fs.exists(spark, table):
        return False
    schema = spark.read.parquet(table).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
    return True


def store_failures(violations: Mapping[str, DataFrame], location: str) -> dict[str, str]:
    """Save each check's failing rows in its own folder, replacing the last run's.

    A check with no failures stores an empty set with the right schema.
    Returns the folder of every check.
    """
    paths = {}
    for name, df in violations.items():
        path = f"{location.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
