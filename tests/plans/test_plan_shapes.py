"""Check physical plan properties that affect performance at scale but go unnoticed on small test tables."""

import re

import pytest

from gleanery.cli import discover_jobs
from tests.support import get_physical_plan

JOBS = {name: job for jobs in discover_jobs().values() for name, job in jobs.items()}

# Job name, maximum shuffle count, a filter that must be pushed down to the scan, and a column that must be pruned.
EXPECTED_PLAN_SHAPES = [
    ("order_sizes", 4, None, None),
    ("gross_yield", 2, None, None),
    ("approx_listing_quantiles", 1, None, "ads_title"),
    ("product_offers", 1, "EqualTo(kind,offers)", "context"),
    ("auction_calendar", 1, "EqualTo(kind,auction_calendar)", "final_url"),
    ("monthly_payments", 2, "StringContains(file_name,DED)", "text"),
    ("route_case_files", 2, None, "reply"),
    ("sales_feature_matrix", 2, None, "line_id"),
    ("sales_outliers", 2, None, "line_id"),
    ("seasonal_components", 2, None, "line_id"),
    ("autocorrelations", 2, None, "line_id"),
    ("stationarity_test", 2, None, "line_id"),
    ("monthly_error_report", 2, None, "line_id"),
    ("two_sample_tests", 1, None, "l_orderkey"),
    ("cohort_rates", 2, "GreaterThanOrEqual(c_acctbal,5000.0)", "c_name"),
    ("recover_labels", 3, "EqualTo(folder,mixed)", "samples"),
    ("segment_clips", 0, "GreaterThan(sample_rate,0)", "onsets"),
    ("augment_clips", 1, "EqualTo(folder,chords)", "samples_right"),
    ("dominant_region", 1, "GreaterThan(sample_rate,0)", "samples_right"),
    ("batch_score_vectors", 0, None, None),
]


@pytest.mark.parametrize(
    ("name", "shuffles", "pushed", "unread"),
    EXPECTED_PLAN_SHAPES,
    ids=[shape[0] for shape in EXPECTED_PLAN_SHAPES],
)
def test_plan_shape(spark, small_dir, name, shuffles, pushed, unread):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles
    assert pushed is None or pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread is None or f"{unread}:" not in "".join(
        re.findall("ReadSchema: .*", plan)
    )


def test_gross_yield_filters_do_not_reparse_snapshots(spark, small_dir):
    assert "regexp" not in get_physical_plan(JOBS["gross_yield"](spark, small_dir))
