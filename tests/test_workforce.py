"""Monthly workforce reports, against SQL and by their own balance."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidemark.plans import workforce


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_department_turnover(spark, folder, request):
    tables = request.getfixturevalue(folder)
    out = workforce.department_turnover(spark, tables)
    assert_same(out, duck(tables), workforce.DEPARTMENT_TURNOVER_SQL)
    assert out.filter("closing != opening + joined + moved_in - moved_out - left_company").isEmpty()
    assert out.groupBy("month").agg((F.sum("moved_in") - F.sum("moved_out")).alias("d")).filter("d != 0").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payroll_by_job_level(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(workforce.payroll_by_job_level(spark, tables), duck(tables), workforce.PAYROLL_BY_JOB_LEVEL_SQL)
