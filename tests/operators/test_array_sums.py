import numpy as np

from gleanery.operators.array_sums import sum_arrays


def test_sums_arrays_across_partitions(spark):
    def to_array(value):
        return np.array([[1, value.as_py()], [0, value.as_py() << 50]])

    total = sum_arrays(
        spark.range(100, numPartitions=5), to_array, np.zeros((2, 2), np.int64)
    )
    assert total.tolist() == [[100, 4950], [0, 4950 << 50]]


def test_empty_input_sums_to_zero(spark):
    assert sum_arrays(
        spark.range(0), lambda value: np.ones(3), np.zeros(3)
    ).tolist() == [0, 0, 0]
