import numpy as np
from pyspark.sql import functions as F

from gleanery.operators.array_rows import map_arrays
from gleanery.operators.hooks import batch_predict, map_records
from tests.support import assert_rows, frame


def test_map_records_reports_record_errors_and_continues(spark):
    df = frame(spark, [(1, "1 2"), (2, ""), (3, "1 x")], "id int, text string")
    mapped_df = map_records(
        df, "text", lambda text: ({"n": int(word)} for word in text.split()), "n int"
    )
    error = "ValueError: invalid literal for int() with base 10: 'x'"
    assert_rows(mapped_df, [(1, 1, None), (1, 2, None), (3, None, error)])


def test_batch_predict_loads_model_once_per_task_and_limits_batch_size(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda batch: [[value, len(batch)] for value in batch]

    df = spark.range(0, 100, numPartitions=2).selectExpr("nullif(id, 7) AS x")
    scored_rows = batch_predict(
        df, "x", load_model, "y", "array<bigint>", batch_size=16
    ).collect()
    assert all(
        row.y is None if row.x is None else row.y[0] == row.x and row.y[1] <= 16
        for row in scored_rows
    )
    assert (len(scored_rows), load_count.value) == (100, 2)


def test_map_arrays_preserves_row_keys_and_array_shapes(spark):
    def generate_rows(values, num_rows):
        for index in range(num_rows):
            yield index, values[:index], np.outer(values, values), None

    df = frame(
        spark,
        [("a", [1.0, 2.0], 2), ("b", [3.0], 0)],
        "id string, v array<float>, n int",
    )
    schema = "i int, head array<float>, square array<array<double>>, nothing double"
    outer_product = [[1.0, 2.0], [2.0, 4.0]]
    result_df = map_arrays(df, ["v", "n"], generate_rows, schema, ["id"])
    assert_rows(
        result_df,
        [("a", 0, [], outer_product, None), ("a", 1, [1.0], outer_product, None)],
    )


def test_map_arrays_returns_large_results_in_batches(spark):
    df = spark.range(0, 12, numPartitions=1)
    result_df = map_arrays(
        df, ["id"], lambda i: [(np.full(500_000, float(i)),)], "v array<float>", ["id"]
    )
    assert_rows(
        result_df.select("id", F.size("v"), F.array_max("v")),
        [(i, 500_000, float(i)) for i in range(12)],
    )


def test_map_records_returns_large_results_in_batches(spark):
    df = spark.range(0, 12, numPartitions=1).selectExpr("id", "id AS source")
    result_df = map_records(
        df, "source", lambda i: [{"data": bytes([i]) * 5_000_000}], "data binary"
    )
    assert_rows(
        result_df.selectExpr("id", "length(data)", "ascii(string(data))"),
        [(i, 5_000_000, i) for i in range(12)],
    )
