"""Periods on one and two date axes, against SQL over the tables and plain Python over small random ones."""

import datetime as dt
import random

import pytest

from tests.oracle import assert_same, duck
from tidemark.operators import periods
from tidemark.plans import histories

DAY = dt.timedelta(days=1)
START = dt.date(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_employee_history_as_known(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(histories.employee_history_as_known(spark, tables), duck(tables), histories.EMPLOYEE_HISTORY_AS_KNOWN_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_employee_assignment_periods(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(histories.employee_assignment_periods(spark, tables), duck(tables), histories.EMPLOYEE_ASSIGNMENT_PERIODS_SQL)


def test_beliefs_about_every_pair_of_days():
    """A late or corrected fact changes what is believed from the day it lands, and nothing before."""
    pick = random.Random(5)
    for _ in range(300):
        facts = [(START + DAY * pick.randrange(8), START + DAY * pick.randrange(8), i, pick.choice("ab")) for i in range(pick.randrange(1, 12))]
        found = list(periods._beliefs(iter(sorted(facts))))
        for x in range(9):
            for y in range(9):
                known, day = START + DAY * x, START + DAY * y
                believed = max(((at, n, v) for k, at, n, v in facts if k <= known and at <= day), default=(None, None, None))[2]
                rows = [v for a, b, c, d, v in found if a <= day and (b is None or day < b) and c <= known and (d is None or known < d)]
                assert rows == ([believed] if believed else [])
        # no two rows could be one: neither along the valid days nor along the known ones
        assert not [1 for a in found for b in found if a[4] == b[4] and (
            (a[1] == b[0] and a[2:4] == b[2:4]) or (a[3] == b[2] and a[:2] == b[:2]))]


def test_periods_end_with_removals_and_keep_missing_values(spark):
    day = lambda n: START + DAY * n
    facts = [(1, day(0), 1, 10, None), (1, day(1), 2, None, 5), (1, day(1), 1, 99, 99), (1, day(4), 3, 10, 5), (1, day(6), 4, 11, 5), (2, day(0), 5, None, None)]
    ends = [(1, day(1)), (1, day(3)), (1, day(3)), (3, day(2)), (1, day(9))]
    found = periods.periods_of(spark.createDataFrame(facts, "id long, day date, n long, a int, b int"),
                               spark.createDataFrame(ends, "id long, day date"), "id", "day", "n", ["a", "b"])
    assert sorted(map(tuple, found.collect())) == [
        (1, day(0), day(1), 10, None), (1, day(1), day(3), 10, 5), (1, day(4), day(6), 10, 5), (1, day(6), day(9), 11, 5), (2, day(0), None, None, None)]
