"""Scans, seeds, literal sources and sinks."""

from tidemark.sources.io import (
    HR_EXTRACT_SCHEMA,
    DEPARTMENTS_SCHEMA,
    JOB_TITLES_SCHEMA,
    RUN_CALENDAR_SCHEMA,
    RUN_EVENTS_SCHEMA,
    NAME_LOOKUPS_SCHEMA,
    full_refresh,
    inline_source,
    read_seed,
    read_table,
    read_tables,
    store_failures,
    truncate_if_exists,
)

__all__ = [
    "HR_EXTRACT_SCHEMA",
    "DEPARTMENTS_SCHEMA",
    "JOB_TITLES_SCHEMA",
    "RUN_CALENDAR_SCHEMA",
    "RUN_EVENTS_SCHEMA",
    "NAME_LOOKUPS_SCHEMA",
    "full_refresh",
    "inline_source",
    "read_seed",
    "read_table",
    "read_tables",
    "store_failures",
    "truncate_if_exists",
]
