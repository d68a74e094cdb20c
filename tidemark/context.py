"""Run context and session helpers.

No operator reads the clock: time and identifiers come from a frozen
``RunContext`` so results are repeatable.  Scratch and state folders live
under the shared folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import fs


def _ts_text(value: dt.datetime | str) -> str:
    if isinstance(value, str):
        return value
    return value.isoformat(sep=" ")


def ts_lit(value: dt.datetime | str | None) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(_ts_text(value)).cast("timestamp_ntz")


def date_lit(value: dt.date | str | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(str(value)).cast("date")


@dataclass(frozen=True)
class RunContext:
    """Everything a run stamps into its output.

    ``now`` is the run's clock, ``run_started_at`` the scheduler's start time,
    ``execution_date`` the logical date of the run.
    """

    execution_date: str = "2024-06-30"
    now: str = "2024-07-01 06:00:00"
    invocation_id: str = "manual-0000"
    run_started_at: str = "2024-07-01 06:00:00"
    target: str = "prod"
    schema: str = "prod"

    @property
    def today(self) -> str:
        return self.now[:10]

    def now_col(self) -> Column:
        return ts_lit(self.now)

    def started_col(self) -> Column:
        return ts_lit(self.run_started_at)

    def execution_date_col(self) -> Column:
        return date_lit(self.execution_date)

    def today_col(self) -> Column:
        return date_lit(self.today)

    def with_(self, **changes) -> "RunContext":
        return replace(self, **changes)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only when neither is set and Spark runs in local mode, as on a laptop
    or in tests, a fresh local folder is made and recorded as the session's
    checkpoint dir; on a cluster a machine-local folder would not be shared,
    so an unset checkpoint dir is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the shared root."""
    root = shared_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    fs.make_folder(spark, path)
    return path
