"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.context import new_work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared work folder and read back: computed once, and no longer tied to its lineage."""
    path = f"{new_work_dir(table.sparkSession, name)}/rows"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
