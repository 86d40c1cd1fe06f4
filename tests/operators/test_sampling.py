import math
import random
import statistics
from itertools import groupby

import pytest
from gleanery.operators.classification import build_classification_report
from gleanery.operators.runs import run_length_encode
from tests.support import assert_rows, frame, records

GROUP_SIZES = {"a": 1, "b": 2, "c": 9, "d": 20, "e": 23, "f": 37, "g": 140, "hot": 600}


@pytest.fixture(scope="module")
def entries(spark):
    labels = [label for label, size in GROUP_SIZES.items() for _ in range(size)]
    rows = [
        (index, label, None if index % 9 == 0 else index % 500)
        for index, label in enumerate(labels)
    ]
    return frame(spark, rows, "id bigint, label string, source int")


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_run_length_encode_merges_runs_across_blocks_and_gaps(spark, block_bits):
    rng = random.Random(6)
    rows, expected = [], []
    for key, count in enumerate([1, 30, 400]):
        labels = [
            label
            for _ in range(count)
            for label in rng.choice("AB") * rng.choice([1, 2, 25])
        ]
        sequence, previous_label = (
            list(zip(sorted(rng.sample(range(-50, 900), count)), labels)),
            None,
        )
        rows += [(key, position, label) for position, label in sequence]
        for label, run in groupby(sequence, key=lambda pair: pair[1]):
            run = list(run)
            expected.append((key, run[0][0], label, previous_label, len(run)))
            previous_label = label
    df = frame(spark, rng.sample(rows, len(rows)), "k int, at int, label string")
    assert_rows(run_length_encode(df, ["k"], "at", "label", block_bits), expected)


def test_classification_report_handles_unpredicted_and_zero_support_labels(spark):
    rows = [("A", "A", 0.1), ("A", "A", 0.3), ("A", "C", 2.0), ("B", "A", 4.0)]
    scored_df = frame(spark, rows, "actual string, predicted string, loss double")
    expected = [
        ("A", 3, 2 / 3, 2 / 3, 2 / 3, 0.8, 0.5),
        ("B", 1, 0.0, 0.0, 0.0, 4.0, 0.5),
        ("C", 0, 0.0, 0.0, 0.0, None, 0.5),
        ("macro", 4, 2 / 9, 2 / 9, 2 / 9, 2.4, 0.5),
        ("weighted", 4, 0.5, 0.5, 0.5, 1.6, 0.5),
    ]
    assert_rows(build_classification_report(scored_df), expected)
    assert build_classification_report(scored_df.limit(0)).isEmpty()
