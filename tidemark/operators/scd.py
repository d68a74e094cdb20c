"""Slowly changing dimension type 2: versions with ``[valid_from, valid_to)``.

Two ways to build the same history:

* ``scd2_apply`` applies one batch to a state table holding one row per key
  (the open version, or the time the last one closed).  It is what a daily
  run does; closed versions are emitted once and never rewritten.
* ``scd2_rebuild`` computes the whole history of many runs at once from the
  per-run batches, with windows over each key's runs.  A key has at most one
  row per run there, so no window partition grows with the data.

Rules for each run and key: a new key opens a version at the later of its
``updated_at`` and the key's last ``valid_to``; an open version whose key
arrives with a later ``updated_at`` closes there and a new one opens; an
equal or older ``updated_at`` changes nothing, even if attributes differ;
with hard deletes, a key absent from the batch closes at the later of the
run's clock and its ``valid_from``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import full_name, surrogate_key

VERSION_COLUMNS = ["updated_at", "valid_from", "valid_to", "snapshot_loaded_at"]


def scd_id(key: str, valid_from: str = "valid_from") -> Column:
    """MD5 of the key and ``valid_from`` as ``yyyy-MM-dd HH:mm:ss``, joined by a pipe."""
    # The text cast of a wall-clock timestamp does not depend on the session time zone.
    return surrogate_key([F.col(key), F.substring(F.col(valid_from).cast("string"), 1, 19)])


def scd2_apply(state: DataFrame | None, batch: DataFrame, key: str, payload: Sequence[str],
               clock: Column, loaded_at: Column, hard_deletes: bool = True,
               params: DataFrame | None = None) -> DataFrame:
    """Apply one batch; returns rows tagged ``_kind`` = ``state`` or ``closed``.

    ``batch`` holds one row per non-NULL key with the payload and
    ``updated_at``.  ``state`` holds one row per key ever seen: the open
    version's payload and times with ``is_open``, and ``last_valid_to``.
    ``state`` rows form the next state; ``closed`` rows are the versions
    this batch closed, in history layout.  ``params``, a one-row DataFrame,
    is joined to every row so that ``clock`` and ``loaded_at`` can name its
    columns: a run's values then travel as data and every run reuses the
    same compiled plan.
    """
    payload = tuple(payload)
    types = tuple(batch.select(*payload).dtypes)
    s_cols, b_cols, rows = _apply_expressions(key, payload, types, hard_deletes, clock, loaded_at)
    b = batch.select(*b_cols)
    if state is None:
        j = b.select("*", *[F.lit(None).cast(t).alias(f"s_{c}") for c, t in types],
                     *[F.lit(None).cast(t).alias(f"s_{c}") for c, t in _STATE_TIMES])
    else:
        j = state.select(*s_cols).join(b, "_k", "full_outer")
    if params is not None:
        j = j.crossJoin(F.broadcast(params))
    return j.select(F.inline(rows))


_STATE_TIMES = (("updated_at", "timestamp_ntz"), ("valid_from", "timestamp_ntz"),
                ("snapshot_loaded_at", "timestamp_ntz"), ("is_open", "boolean"),
                ("last_valid_to", "timestamp_ntz"))
_EXPRESSIONS: dict = {}


def _apply_expressions(key: str, payload: tuple, types: tuple, hard_deletes: bool, clock: Column,
                       loaded_at: Column):
    """The projections and the per-key outcome of ``scd2_apply``.

    Column expressions do not depend on the DataFrames they are applied to,
    so a replay that applies a batch per run builds them once.
    """
    cache_key = (key, payload, types, hard_deletes, str(clock), str(loaded_at))
    if cache_key in _EXPRESSIONS:
        return _EXPRESSIONS[cache_key]
    s_cols = [F.col(key).alias("_k"), *[F.col(c).alias(f"s_{c}") for c in payload],
              *[F.col(c).alias(f"s_{c}") for c, _ in _STATE_TIMES]]
    b_cols = [F.col(key).alias("_k"), *[F.col(c).alias(f"b_{c}") for c in payload],
              F.col("updated_at").alias("b_u"), F.lit(True).alias("b_present")]
    payload_types = dict(types)
    is_open = F.coalesce(F.col("s_is_open"), F.lit(False))
    present = F.coalesce(F.col("b_present"), F.lit(False))
    advance = is_open & present & (F.col("b_u") > F.col("s_valid_from"))
    delete = is_open & ~present & F.lit(hard_deletes)
    reopen = ~is_open & present
    close_at = F.when(advance, F.col("b_u")).when(delete, F.greatest(clock, F.col("s_valid_from")))
    new_from = F.when(advance, F.col("b_u")).when(
        reopen, F.greatest(F.col("b_u"), F.coalesce(F.col("s_last_valid_to"), F.col("b_u"))))

    def version(prefix, kind, valid_from, updated_at, valid_to, loaded, open_flag, last_to):
        values = [F.col(f"{prefix}_{c}") if prefix else F.lit(None).cast(payload_types[c]) for c in payload]
        return F.struct(
            F.col("_k").alias(key),
            *[v.alias(c) for v, c in zip(values, payload)],
            updated_at.cast("timestamp_ntz").alias("updated_at"),
            valid_from.cast("timestamp_ntz").alias("valid_from"),
            valid_to.cast("timestamp_ntz").alias("valid_to"),
            loaded.cast("timestamp_ntz").alias("snapshot_loaded_at"),
            open_flag.cast("boolean").alias("is_open"),
            last_to.cast("timestamp_ntz").alias("last_valid_to"),
            F.lit(kind).alias("_kind"))

    none = F.lit(None)
    closed = version("s", "closed", F.col("s_valid_from"), F.col("s_updated_at"), close_at,
                     F.col("s_snapshot_loaded_at"), F.lit(False), close_at)
    opened = version("b", "state", new_from, F.col("b_u"), none, loaded_at, F.lit(True), none)
    kept = version("s", "state", F.col("s_valid_from"), F.col("s_updated_at"), none,
                   F.col("s_snapshot_loaded_at"), is_open, F.col("s_last_valid_to"))
    gone = version(None, "state", none, none, none, none, F.lit(False), close_at)
    rows = (F.when(advance, F.array(closed, opened))
            .when(delete, F.array(closed, gone))
            .when(reopen, F.array(opened))
            .otherwise(F.array(kept)))
    _EXPRESSIONS[cache_key] = (s_cols, b_cols, rows)
    return s_cols, b_cols, rows


def history_layout(versions: DataFrame, key: str, payload: Sequence[str], first: str = "first_name",
                   last: str = "last_name") -> DataFrame:
    """Versions in the published layout, with ``full_name`` and ``scd_id``."""
    return versions.select(
        key, *payload, full_name(first, last).alias("full_name"), "snapshot_loaded_at",
        scd_id(key).alias("scd_id"), "updated_at", "valid_from", F.col("valid_to").cast("timestamp_ntz").alias("valid_to"))


def scd2_rebuild(tops: DataFrame, runs: DataFrame, key: str, payload: Sequence[str],
                 hard_deletes: bool = True) -> DataFrame:
    """The whole history of a sequence of runs, computed in one pass.

    ``tops`` holds at most one row per (``run_idx``, key) with the payload
    and ``updated_at``; ``runs`` holds every run's ``run_idx`` (1, 2, ...)
    and ``clock`` (mark it for broadcast when small).  For each key, the running maximum over its runs of
    ``updated_at`` and of the clocks at which it was closed gives every
    ``valid_from``; a version ends where the next one of the same unbroken
    stretch of runs starts, or where the stretch ends.
    """
    payload = list(payload)
    last_run = runs.agg(F.max("run_idx").alias("_last_run"))
    clock_prev = runs.select(F.col("run_idx").alias("_gap_run"), F.col("clock").alias("_close_before"))
    clock_next = runs.select(F.col("run_idx").alias("_next_run_idx"), F.col("clock").alias("_close_after"))
    w = Window.partitionBy(key).orderBy("run_idx")
    df = (tops.select(key, "run_idx", "updated_at", *payload, "snapshot_loaded_at")
          .withColumn("_prev", F.lag("run_idx").over(w))
          .withColumn("_next", F.lead("run_idx").over(w)))
    gap_before = F.col("_prev").isNotNull() & (F.col("_prev") < F.col("run_idx") - 1) & F.lit(hard_deletes)
    df = (df.join(clock_prev, F.col("_gap_run") == F.col("_prev") + 1, "left")
          .join(clock_next, F.col("_next_run_idx") == F.col("run_idx") + 1, "left")
          .crossJoin(F.broadcast(last_run)))
    value = F.greatest(F.col("updated_at"), F.when(gap_before, F.col("_close_before")))
    running = Window.partitionBy(key).orderBy("run_idx").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_m", F.max(value).over(running))
    df = df.withColumn("_prev_m", F.lag("_m").over(w))
    stretch_start = F.col("_prev").isNull() | (F.col("_prev") < F.col("run_idx") - 1) if hard_deletes \
        else F.col("_prev").isNull()
    df = df.withColumn("_stretch_start", stretch_start)
    df = df.withColumn("_stretch", F.sum(F.col("_stretch_start").cast("int")).over(running))
    closes_after = F.lit(hard_deletes) & (
        (F.col("_next").isNull() & (F.col("run_idx") < F.col("_last_run")))
        | (F.col("_next") > F.col("run_idx") + 1))
    df = df.withColumn("_close_at", F.when(closes_after, F.greatest(F.col("_close_after"), F.col("_m"))))
    df = df.withColumn("_stretch_close", F.max("_close_at").over(Window.partitionBy(key, "_stretch")))
    versions = df.filter(F.col("_stretch_start") | (F.col("_m") > F.col("_prev_m")))
    w2 = Window.partitionBy(key, "_stretch").orderBy("run_idx")
    return versions.select(
        key, *payload, "updated_at", F.col("_m").alias("valid_from"),
        F.coalesce(F.lead("_m").over(w2), F.col("_stretch_close")).alias("valid_to"),
        "snapshot_loaded_at")


def scd2_as_of(history: DataFrame, at: Column) -> DataFrame:
    """Versions valid at one instant (half-open intervals)."""
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def scd2_lookup(history: DataFrame, probes: DataFrame, key: str, at_col: str,
                version_cols: Sequence[str]) -> DataFrame:
    """For each probe row, the version of its key valid at its instant, or NULLs.

    Each distinct pair of key and day that the probes ask about first finds
    the few versions that overlap the day; the probes then join these on
    (key, day), with the exact half-open interval test as a condition.  A key
    asked about very often is thus spread over many join partitions, and
    however late a probe's instant lies, it adds one pair.
    """
    pairs = probes.select(F.col(key).alias("_hk"), F.to_date(at_col).alias("_day")).distinct()
    versions = history.select(F.col(key).alias("_vk"), *version_cols)
    overlaps = ((F.col("_vk") == F.col("_hk")) & (F.to_date("valid_from") <= F.col("_day"))
                & (F.col("valid_to").isNull() | (F.to_date("valid_to") >= F.col("_day"))))
    h = pairs.join(versions, overlaps).drop("_vk")
    p = probes.withColumn("_pday", F.to_date(at_col))
    cond = ((p[key] == h["_hk"]) & (p["_pday"] == h["_day"]) & (h["valid_from"] <= p[at_col])
            & (h["valid_to"].isNull() | (p[at_col] < h["valid_to"])))
    return p.join(h, cond, "left").drop("_hk", "_day", "_pday")


def scd2_changes(history: DataFrame, key: str, cols: Sequence[str], at: str = "valid_from") -> DataFrame:
    """When each attribute changed between consecutive versions of a key.

    NULL differs from any value and equals NULL.  Values are reported as
    text: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``.
    """
    w = Window.partitionBy(key).orderBy(at)
    types = dict(history.dtypes)

    def text(c: Column, t: str) -> Column:
        if t.startswith("timestamp"):
            return F.substring(c.cast("string"), 1, 19)
        return c.cast("string")

    df = history.select(key, at, *[F.col(c) for c in cols],
                        *[F.lag(c).over(w).alias(f"_old_{c}") for c in cols],
                        F.lag(at).over(w).alias("_prev_at"))
    df = df.filter(F.col("_prev_at").isNotNull())
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 text(F.col(f"_old_{c}"), types[c]).alias("old_value"),
                                 text(F.col(c), types[c]).alias("new_value"),
                                 (~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias("_changed"))
                        for c in cols])
    return (df.select(key, F.col(at).alias("changed_at"), F.inline(changes))
            .filter("_changed").drop("_changed"))
