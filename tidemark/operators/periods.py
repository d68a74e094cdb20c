"""Periods ``[from, to)`` in which something held, for one date axis and for two.

On one axis, dated facts of a key become periods by windows over its dates.  On two axes, a
fact has a date that it is about and a date from which it was known.  Late facts then split
what was believed along both, which a sweep over each key's facts in the order of their
arrival works out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.staging import latest_per_key


def merge_touching(periods: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Join periods of a key that touch and have equal values (NULL equals NULL).

    ``periods`` has ``valid_from`` and ``valid_to`` (exclusive, NULL if open); those of one key must not overlap.
    """
    order = Window.partitionBy(key).orderBy("valid_from")
    same = F.lag("valid_to").over(order).eqNullSafe(F.col("valid_from"))
    for c in values:
        same = same & F.lag(c).over(order).eqNullSafe(F.col(c))
    stretch = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return periods.withColumn("_starts", F.when(same, 0).otherwise(1)).withColumn("_stretch", stretch) \
        .groupBy(key, "_stretch", *values).agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")) \
        .select(key, "valid_from", "valid_to", *values)


def periods_of(facts: DataFrame, ends: DataFrame, key: str, at: str, sequence: str, values: Sequence[str]) -> DataFrame:
    """The longest periods in which a key kept the same values.

    ``facts`` state the values of a key on the date ``at``; of several for one date, the one with
    the greatest ``sequence`` counts.  A missing value stays what it was before.  A fact holds
    until the next one or until the first later date in ``ends`` (``key``, ``at``).
    Returns ``key``, ``valid_from``, ``valid_to`` (exclusive, NULL if open) and the values.
    """
    events = facts.select(key, at, sequence, *values, F.lit(True).alias("_states")) \
        .unionByName(ends.select(key, at).distinct().withColumn("_states", F.lit(False)), allowMissingColumns=True)
    # On a date with a fact, an end has nothing to add: the fact itself ends the one before.
    dated = latest_per_key(events, [key, at], [F.col("_states").desc(), F.col(sequence).desc()])
    order = Window.partitionBy(key).orderBy(at)
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    held = dated.select(key, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"), "_states",
                        *[F.last(c, ignorenulls=True).over(before).alias(c) for c in values])
    return merge_touching(held.filter("_states").drop("_states"), key, values)


def _beliefs(facts: Iterator[tuple]) -> Iterator[tuple]:
    """The periods of one key on two axes, from (known, at, sequence, values) in order of ``known``.

    Yields (valid from, valid to, known from, known to, values).  Only periods next to a new
    fact are looked at again, so a late fact costs no more than one in time.
    """
    dates, held = [], {}  # all dates with a fact, and for each (sequence, values)
    starts, periods = [], {}  # where values change, and for each (valid to, values, known from)
    for known, landed in groupby(facts, key=itemgetter(0)):
        touched = set()
        for _, at, sequence, values in landed:
            if at not in held:
                insort(dates, at)
            elif held[at][0] >= sequence:
                continue
            held[at] = sequence, values
            touched.add(at)
        touched.update([dates[i] for i in (bisect_right(dates, at) for at in tuple(touched)) if i < len(dates)])
        for at in touched:
            i, j = bisect_left(dates, at), bisect_left(starts, at)
            changes, started = i == 0 or held[dates[i - 1]][1] != held[at][1], starts[j:j + 1] == [at]
            if changes and not started:
                starts.insert(j, at)
            elif started and not changes:
                del starts[j]
        before = (bisect_left(starts, at) - 1 for at in touched)
        for start in touched.union([starts[i] for i in before if i >= 0]):
            i = bisect_left(starts, start)
            now = (starts[i + 1] if i + 1 < len(starts) else None, held[start][1]) if starts[i:i + 1] == [start] else None
            was = periods.get(start)
            if was is not None and was[:2] != now:
                yield start, was[0], was[2], known, was[1]
                del periods[start]
            if now is not None and start not in periods:
                periods[start] = *now, known
    for start, (end, values, since) in periods.items():
        yield start, end, since, None, values


def believed_periods(facts: DataFrame, key: str, at: str, known: str, sequence: str, values: Sequence[str]) -> DataFrame:
    """What was believed when about which time.

    On day X, the belief about day Y is the fact known by X with the latest date ``at`` up to Y,
    then the greatest ``sequence``.  Returns ``key``, ``valid_from`` and ``valid_to`` (the longest
    stretch of days Y with equal values), ``known_from`` and ``known_to`` (the longest stretch of
    days X on which exactly this was believed) and the values.  Ends are exclusive, and NULL if
    open.  ``at`` and ``known`` are dates; no fact may lack them.

    Repeated facts are reduced before keys are brought together, so a key has at most one row for
    each pair of days, however many facts it has.
    """
    names = [key, "known", "at", "sequence", *values]
    reduced = latest_per_key(facts.select(F.col(key), F.col(known).alias("known"), F.col(at).alias("at"),
                                          F.col(sequence).alias("sequence"), *values), [key, "known", "at"], [F.col("sequence").desc()])
    ordered = reduced.select(*names).repartition(key).sortWithinPartitions(key, "known", "at")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        field = first.schema.field
        schema = pa.schema([field(key), *[pa.field(c, pa.date32()) for c in ("valid_from", "valid_to", "known_from", "known_to")],
                            *[field(c) for c in values]])

        def rows() -> Iterator[tuple]:
            yield from zip(*[c.to_pylist() for c in first.columns])
            for batch in batches:
                yield from zip(*[c.to_pylist() for c in batch.columns])

        def packed(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        out = []
        for one, facts_of_one in groupby(rows(), key=itemgetter(0)):
            for *bounds, held in _beliefs((row[1], row[2], row[3], row[4:]) for row in facts_of_one):
                out.append((one, *bounds, *held))
                if len(out) == 10_000:
                    yield packed(out)
                    out = []
        if out:
            yield packed(out)

    types = dict(reduced.dtypes)
    layout = [f"{key} {types[key]}", "valid_from date, valid_to date, known_from date, known_to date", *[f"{c} {types[c]}" for c in values]]
    return ordered.mapInArrow(sweep, ", ".join(layout))
