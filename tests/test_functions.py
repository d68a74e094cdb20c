import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import (cents_to_dollars, decode_labels, full_name, parse_date, parse_dmy, parse_ymd,
                                parse_ymd_hms, pct_2dp, safe_divide, surrogate_key, ts_text)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_parse_dmy_accepts_one_or_two_digits_and_rejects_impossible_days(spark):
    got = one(spark, parse_dmy("s"), [("01-09-1975",), ("1-9-1975",), ("31-02-1975",), ("31-04-2024",),
                                      ("32-01-2024",), (" 01-09-1975",), ("1975-09-01",), ("unknown",), (None,),
                                      ("01-09-1975\n",)], "s string")
    assert got == [dt.date(1975, 9, 1), dt.date(1975, 9, 1), None, None, None, None, None, None, None, None]


def test_strict_parse_raises_on_bad_text(spark):
    with pytest.raises(Exception):
        one(spark, parse_date("s", "d-M-yyyy", strict=True), [("31-02-1975",)], "s string")


def test_parse_ymd_and_timestamps(spark):
    assert one(spark, parse_ymd("s"), [("2024-02-29",), ("2023-02-29",), ("2024-1-05",), ("2024-01-01\n",)],
               "s string") == [dt.date(2024, 2, 29), None, None, None]
    assert one(spark, parse_ymd_hms("s"), [("2024-01-01 09:00:00",), ("2024-01-01 24:00:00",),
                                           ("2024-02-30 10:00:00",), (" 2024-01-01 09:00:00",),
                                           ("2024-01-01 9:00:00",)], "s string") == \
        [dt.datetime(2024, 1, 1, 9), None, None, None, None]


def test_timestamp_text_drops_trailing_zeros(spark):
    got = one(spark, ts_text(F.col("t")), [(dt.datetime(2024, 1, 2, 6, 1, 41, 200000),),
                                           (dt.datetime(2024, 1, 2, 6, 1, 41),)], "t timestamp_ntz")
    assert got == ["2024-01-02 06:01:41.2", "2024-01-02 06:01:41"]


def test_full_name_is_null_when_a_part_is_null(spark):
    assert one(spark, full_name("a", "b"), [("a", None), ("a", "b")], "a string, b string") == [None, "a b"]


def test_decode_labels(spark):
    assert one(spark, decode_labels("l"), [(1,), (7,), (8,), (0,), (None,)], "l int") == \
        ["Entry Level", "C-Level", None, None, None]


def test_surrogate_key_matches_known_hash_and_treats_null_as_empty(spark):
    got = one(spark, surrogate_key(["i", "d"]), [(1, "2022-09-01"), (None, "x"), (None, None)], "i bigint, d string")
    assert got[0] == "7f15d6b086d6cd614b73af6791a2130d"
    assert got[1] == one(spark, F.md5(F.lit("|x")), [(1,)], "a int")[0]
    assert got[2] == one(spark, F.md5(F.lit("|")), [(1,)], "a int")[0]


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    assert one(spark, cents_to_dollars("c", 2), [(12345,), (None,)], "c bigint") == [Decimal("123.45"), None]
    assert one(spark, cents_to_dollars("c", 0), [(-150,), (150,), (149,)], "c bigint") == \
        [Decimal("-2"), Decimal("2"), Decimal("1")]


def test_safe_divide(spark):
    rows = [(7, 2), (7, 0), (7, None), (None, 2)]
    assert one(spark, safe_divide("n", "d"), rows, "n bigint, d bigint") == [3.5, 0.0, 0.0, None]
    assert one(spark, safe_divide("n", "d", integer=True), rows + [(-7, 2)], "n bigint, d bigint") == \
        [3, 0, 0, None, -3]


def test_pct_2dp_is_exact_half_up(spark):
    got = one(spark, pct_2dp("k", "n"), [(2, 3), (1, 8), (0, 0), (1, 6), (5, 5)], "k bigint, n bigint")
    assert got == [Decimal("66.67"), Decimal("12.50"), None, Decimal("16.67"), Decimal("100.00")]
