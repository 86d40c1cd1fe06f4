from datetime import date

from pyspark.sql import functions as F

from gleanery.plans.sales import jobs
from gleanery.session import SHUFFLE_PARTITIONS_KEY, setting
from tests.plans.test_sales import sales
from tests.support import write_table


def test_smoothed_values_per_partition_fit_parquet_dictionary_page(spark, tmp_path):
    date_bounds = date(2019, 1, 1), date(2023, 12, 31)
    rows = [
        row
        for department in range(16)
        for day in date_bounds
        for row in sales(department, day, [5.0])
    ]
    with setting(spark, SHUFFLE_PARTITIONS_KEY, 1):
        features_df = jobs.sales_feature_matrix(
            spark, write_table(tmp_path, "department_sales", rows)
        )
        partition_sizes = [
            count
            for _, count in features_df.select(F.spark_partition_id().alias("p"))
            .groupBy("p")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 16 * 1826
    assert max(partition_sizes) * 8 * 8 <= 1 << 20
