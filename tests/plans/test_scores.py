import math
from datetime import datetime

import pytest

from gleanery.plans.scores import jobs, sql
from tests.support import assert_matches_sql, assert_rows, write_table

JOB_SQL_PAIRS = [
    (jobs.top_tones, sql.TOP_TONES),
    (jobs.confusion_table, sql.CONFUSION_TABLE),
    (jobs.classification_report, sql.CLASSIFICATION_REPORT),
    (jobs.tone_changes, sql.TONE_RUNS),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    tied_logits = [0.0, 2.0, 2.0, -0.0, 0.0, 0.0, 1.0]
    extreme_logits = [1e30, 0.0, 0.0, 0.0, 0.0, 0.0, -1e30]
    segments = [
        (0, "B", tied_logits),
        (0, "B", tied_logits),
        (1, "B", [math.nan] + tied_logits[1:]),
        (2, "B", tied_logits[1:]),
        (3, "B", None),
        (4, "B", [None] + tied_logits[1:]),
        (70_000, "N", tied_logits),
        (70_001, "G", extreme_logits),
        (70_002, None, extreme_logits),
    ]
    rows = [
        (1, sec, datetime(2024, 6, 1), tone, logits) for sec, tone, logits in segments
    ]
    return write_table(tmp_path_factory.mktemp("scores"), "segment_scores", rows)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_reference_sql(spark, request, tables, job, statement):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, statement)


def test_unscored_and_missing_segments_do_not_end_a_tone_run(spark, odd_dir):
    assert_rows(
        jobs.tone_changes(spark, odd_dir),
        [(1, 0, "B", None, 2), (1, 70_001, "A", "B", 2)],
    )
