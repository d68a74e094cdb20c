"""People in the employee extract who are recorded under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import matching
from tidemark.plans.extract import latest_record_per_employee

#: The id that the source gives to staff who have none yet.
PLACEHOLDER_ID = 99999999


def persons(spark: SparkSession, tables: str) -> DataFrame:
    """Each employee's latest ``date_of_birth`` and full ``name`` in lower case, by ``person_ref`` (the id as text)."""
    first, last = (F.lower(F.trim(c)) for c in ("first_name", "last_name"))
    return latest_record_per_employee(spark, tables) \
        .filter(F.col("employee_id").isNotNull() & (F.col("employee_id") != PLACEHOLDER_ID) & F.col("date_of_birth").isNotNull()) \
        .filter((first != "") & (last != "")) \
        .select(F.col("employee_id").cast("string").alias("person_ref"), "date_of_birth", F.concat(first, F.lit(" "), last).alias("name"), "employee_id")


def people_under_several_ids(spark: SparkSession, tables: str) -> DataFrame:
    """People recorded under several ids, despite typing errors: the same birth date and names within two edits."""
    return matching.similar_names(persons(spark, tables), "person_ref", "name", "date_of_birth")
