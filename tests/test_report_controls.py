"""Test a quarter's report control checks when its postings need more tasks than there are cores."""

import re

from saldo.operators import skew
from saldo.queries.form101 import form101_control_checks
from saldo.queries.form101_sql import FORM101_CONTROL_CHECKS
from saldo.schemas import POSTINGS
from saldo.sources.tables import ParquetFolder
from tests.support import assert_results_equal, get_executed_plan, run_sql


def test_control_checks_match_sql_with_many_turnover_partitions(
    spark, datasets, monkeypatch
):
    folder = datasets["awkward"]
    postings_df = ParquetFolder(spark, folder).read(POSTINGS)
    quarter_row_count = postings_df.where(
        "oper_date BETWEEN '2018-01-01' AND '2018-03-31'"
    ).count()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", quarter_row_count // 6)
    failed_checks_df = form101_control_checks(spark, folder)
    (num_partitions,) = re.findall(
        r"\(account_rk#\w+, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(failed_checks_df),
    )
    assert int(num_partitions) >= 12
    assert_results_equal(
        failed_checks_df.toArrow(), run_sql(folder, FORM101_CONTROL_CHECKS)
    )
