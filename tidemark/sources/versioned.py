"""Tables stored as version folders with a pointer to the live one.

Parquet cannot be updated in place and a path being read must not be
overwritten, so every next state of a table is written to a fresh folder
(``v00001-<attempt>``, ``v00002-<attempt>`` ...) and only then does
``_LIVE`` name it.  A crash before the pointer moves leaves the previous
version live; the partial folder of the interrupted attempt is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import fs


class VersionedTable:
    """A table under ``location``; ``prefix`` starts the name of every version's folder."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = "v"):
        self.spark = spark
        self.prefix = prefix
        self.location = location.rstrip("/")
        self._written: list[str] = []

    @property
    def _pointer(self) -> str:
        return f"{self.location}/_LIVE"

    def _live(self) -> tuple[int, str] | None:
        text = fs.read_text(self.spark, self._pointer)
        if text:
            number, folder = text.strip().split(" ", 1)
            return int(number), folder
        if text is None:
            return None
        # A stop while the pointer was being written left it empty: the log, written before, has the version.
        for name in sorted(filter(str.isdigit, fs.list_names(self.spark, f"{self.location}/_log")), key=int, reverse=True):
            folder = fs.read_text(self.spark, f"{self.location}/_log/{name}")
            if folder:
                return int(name), folder.strip()
        return None

    def live_version(self) -> int | None:
        live = self._live()
        return live[0] if live else None

    def live_path(self) -> str:
        live = self._live()
        if live is None:
            raise FileNotFoundError(f"no live version under {self.location}")
        return f"{self.location}/{live[1]}"

    def exists(self) -> bool:
        return self._live() is not None

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.live_path())

    def read_appended(self, schema: StructType) -> DataFrame:
        """The rows of all committed versions, for a table whose versions each hold what one run appended.

        The prefix must end in ``=``, so that version folders read as partitions.
        """
        paths = [path for _, path in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.location).parquet(*paths).select(*schema.names)

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = (), version: int | None = None) -> int:
        """Write the next version to a fresh folder and make it live; returns its number."""
        v, folder = self.prepare(df, partition_by, version)
        self.commit(v, folder)
        return v

    def prepare(self, df: DataFrame, partition_by: tuple[str, ...] = (), version: int | None = None) -> tuple[int, str]:
        """Write the next version without making it live; returns its number and folder for ``commit``."""
        v = version if version is not None else (self.live_version() or 0) + 1
        folder = f"{self.prefix}{v:05d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location}/{folder}")
        self._written.append(folder)
        return v, folder

    def drop_superseded(self) -> None:
        """Delete the versions that this object wrote and that are no longer live."""
        live = self.live_path()
        for folder in [f for f in self._written if f"{self.location}/{f}" != live]:
            fs.remove_own_folder(self.spark, f"{self.location}/{folder}")
            self._written.remove(folder)

    def commit(self, version: int, folder: str | None = None) -> None:
        """Make ``version`` live; without a folder it keeps the live folder (no change).

        Each commit is also logged, so every committed version stays findable.
        """
        if folder is None:
            live = self._live()
            if live is None:
                raise FileNotFoundError(f"no live version under {self.location}")
            folder = live[1]
        fs.write_text(self.spark, f"{self.location}/_log/{version:05d}", folder)
        fs.write_text(self.spark, self._pointer, f"{version} {folder}")

    def committed(self) -> list[tuple[int, str]]:
        """(version, full path) of every committed version, oldest first.

        A version logged but superseded by a later commit of the same
        number (a rerun) appears once, with its last folder.
        """
        out = []
        for name in fs.list_names(self.spark, f"{self.location}/_log"):
            if name.isdigit():
                folder = fs.read_text(self.spark, f"{self.location}/_log/{name}")
                out.append((int(name), f"{self.location}/{folder.strip()}"))
        live = self.live_version()
        return [x for x in out if live is not None and x[0] <= live]
