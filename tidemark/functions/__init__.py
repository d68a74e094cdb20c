"""Column functions used across the warehouse jobs.

Each returns a ``Column`` built from Spark's own expressions, so it stays
inside whole-stage code generation.  None needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted shapes of date text before parsing.
DMY_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
YMD_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
YMD_HMS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Job-level labels of the job-title dimension, levels 1 to 7.
LEVEL_LABELS = {
    1: "Entry Level",
    2: "Mid Level",
    3: "Senior",
    4: "Lead/Staff",
    5: "Director",
    6: "VP",
    7: "C-Level",
}


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shape_ok(c: Column, pattern: str, max_len: int) -> Column:
    # The length bound keeps a trailing line break from passing the pattern.
    return c.rlike(pattern) & (F.length(c) <= max_len)


def parse_dmy(c: ColumnOrName) -> Column:
    """Day-month-year text (1-2 digit day and month, 4 digit year) to a date.

    Impossible dates, other shapes and surrounding spaces give NULL.
    """
    c = _c(c)
    return F.when(_shape_ok(c, DMY_TEXT, 10), F.try_to_date(c, "d-M-yyyy"))


def parse_ymd(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    c = _c(c)
    return F.when(_shape_ok(c, YMD_TEXT, 10), F.try_to_date(c, "yyyy-MM-dd"))


def parse_ymd_hms(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a wall-clock timestamp; else NULL."""
    c = _c(c)
    return F.when(_shape_ok(c, YMD_HMS_TEXT, 19), c.try_cast("timestamp_ntz"))


def parse_date(c: ColumnOrName, fmt: str = "d-M-yyyy", strict: bool = True) -> Column:
    """Text to a date with an explicit pattern.

    Strict parsing raises on bad input (ANSI); lenient parsing gives NULL.
    """
    c = _c(c)
    return F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)


def midnight(d: ColumnOrName) -> Column:
    """A date at 00:00 as a wall-clock timestamp."""
    return _c(d).cast("timestamp_ntz")


def ts_text(c: ColumnOrName) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` plus a fraction without trailing zeros."""
    return _c(c).cast("string")


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by a space; NULL if either is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def decode_labels(c: ColumnOrName, mapping: Mapping[object, str] = LEVEL_LABELS) -> Column:
    """Map codes to labels; any other value, or NULL, gives NULL."""
    c = _c(c)
    out = None
    for key, label in mapping.items():
        out = F.when(c == F.lit(key), F.lit(label)) if out is None else out.when(c == F.lit(key), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def surrogate_key(cols: Sequence[ColumnOrName], sep: str = "|") -> Column:
    """MD5 hex of the columns as text joined by ``sep``; NULL counts as ''.

    NULL and '' collide, as do values containing the separator.
    """
    parts = [F.coalesce(_c(x).cast("string"), F.lit("")) for x in cols]
    return F.md5(F.concat_ws(sep, *parts))


def cents_to_dollars(c: ColumnOrName, precision: int = 2) -> Column:
    """Exact division by 100, rounded half away from zero to ``precision`` places."""
    value = F.round(_c(c).cast("decimal(28,6)") / F.lit(100), precision)
    return value.cast(f"decimal(28,{precision})")


def safe_divide(num: ColumnOrName, den: ColumnOrName, default: object = 0,
                integer: bool = False) -> Column:
    """``default`` when the denominator is 0 or NULL, else the quotient.

    A NULL numerator over a usable denominator stays NULL.  ``integer=True``
    truncates toward zero, as integer operands divide in PostgreSQL.
    """
    num, den = _c(num), _c(den)
    if integer:
        quotient = (num.cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    else:
        quotient = num.cast("double") / den.cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(quotient)


def audit_log_id(event_type: ColumnOrName, model: ColumnOrName, invocation_id: ColumnOrName,
                 ts: ColumnOrName) -> Column:
    """MD5 of four fields with no separator; NULL if any is NULL."""
    return F.md5(F.concat(_c(event_type).cast("string"), _c(model).cast("string"),
                          _c(invocation_id).cast("string"), ts_text(ts)))


def pct_2dp(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places, exactly.

    Works in integer arithmetic on non-negative counts, so no intermediate
    rounding can move a value across a half; NULL when ``whole`` is 0.
    """
    part, whole = _c(part).cast("long"), _c(whole).cast("long")
    hundredths = F.floor((part * 20000 + whole) / (whole * 2)).cast("long")
    value = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
    return F.when(whole > 0, value)
