import math
from datetime import datetime

import pytest

from gleanery.plans.cohorts import jobs, sql
from tests.support import assert_matches_sql, assert_rows, write_table

JOB_SQL_PAIRS = [
    (jobs.cohort_rates, sql.COHORT_RATES),
    (jobs.per_capita_ranking, sql.PER_CAPITA_RANKING),
    (jobs.cumulative_gap, sql.CUMULATIVE_GAP),
    (jobs.extreme_groups, sql.EXTREME_GROUPS),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("cohorts")
    write_table(
        folder,
        "nation",
        [(1, "One"), (2, "Two"), (3, "Empty")],
        "n_nationkey int, n_name string",
    )
    customers = [
        (1, 1, 5000.0, None),
        (2, 1, math.nan, "A"),
        (3, 2, math.inf, "A"),
        (4, None, 9000.0, "A"),
    ]
    write_table(
        folder,
        "customer",
        customers,
        "c_custkey long, c_nationkey int, c_acctbal double, c_mktsegment string",
    )
    orders = [
        (1, 1, 3000.0, datetime(2020, 1, 1, 23), "1-URGENT"),
        (2, 1, 1.0, datetime(2020, 1, 2), "1-URGENT"),
        (3, 1, 2001.0, datetime(2020, 1, 2), "5-LOW"),
        (4, 4, 2001.01, datetime(2020, 1, 3), "5-LOW"),
        (5, None, 1.0, datetime(2020, 1, 3), "1-URGENT"),
        (6, 2, math.nan, datetime(2020, 1, 3), "5-LOW"),
        (7, 1, 5.0, None, None),
    ]
    schema = "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
    write_table(folder, "orders", orders, schema)
    line_items = [(1, 0.0, "R", datetime(2019, 12, 31))] * 2 + [
        (1, 4.0, "N", datetime(2020, 1, 1)),
        (7, 1.0, "R", None),
    ]
    line_items += [
        (5, math.inf, "R", datetime(2022, 1, 1)),
        (99, 1.0, "R", datetime(2020, 1, 1)),
    ]
    schema = "l_orderkey long, l_extendedprice double, l_returnflag string, l_shipdate timestamp_ntz"
    return write_table(folder, "lineitem", line_items, schema)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_its_sql(spark, request, tables, job, statement):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, statement)


def test_shipment_one_day_before_order_falls_in_bucket_minus_one(spark, odd_dir):
    assert_rows(
        jobs.extreme_groups(spark, odd_dir), [("1-URGENT", 0, 4.0, -1, 0.0, 4.0, None)]
    )


def test_t_statistics_and_p_values_match_reference(spark, data_dir):
    results_df = jobs.two_sample_tests(spark, data_dir)
    assert_matches_sql(
        results_df.drop("p_value", "differs"), data_dir, sql.T_STATISTICS
    )
    for row in results_df.collect():
        assert row["p_value"] == pytest.approx(
            math.erfc(abs(row["t"]) / math.sqrt(2)), abs=1e-4
        )
        assert row["differs"] == (row["p_value"] < 0.05)
