import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gleanery.operators import relational
from tests.support import assert_rows, frame, get_physical_plan


def test_conform_to_schema_reorders_casts_and_rejects_missing_columns(spark):
    df = frame(spark, [("x", "1", 2)], "extra string, b string, a int")
    assert relational.conform_to_schema(df, "a bigint, b int").dtypes == [
        ("a", "bigint"),
        ("b", "int"),
    ]
    with pytest.raises(AnalysisException):
        relational.conform_to_schema(df, "c int")


def test_concat_tables_aligns_columns_by_name(spark):
    dfs = frame(spark, [(1, 2)], "a int, b int"), frame(spark, [(3,)], "b int")
    assert_rows(relational.concat_tables(*dfs), [(1, 2), (None, 3)])


def test_keep_first_last_and_latest_preserve_full_rows_including_nulls(spark):
    df = frame(
        spark,
        [(None, 1, None), (None, 2, "b"), (None, 2, "c"), (7, 5, "d")],
        "k int, at int, v string",
    )
    assert_rows(
        relational.keep_first(df, ["k"], ["at", "v"]), [(None, 1, None), (7, 5, "d")]
    )
    assert_rows(
        relational.keep_last(df, ["k"], ["at", "v"]), [(None, 2, "c"), (7, 5, "d")]
    )
    assert_rows(
        relational.keep_latest(df, ["k"], "at"),
        [(None, 2, "b"), (None, 2, "c"), (7, 5, "d")],
    )


def test_update_from_lookup_changes_only_matched_rows(spark):
    df = frame(spark, [("A", 1), ("b", 2), ("c", 3), (None, 4)], "name string, old int")
    lookup_df = frame(
        spark, [("a", 10, 11), ("b", None, 12)], "name string, old int, new int"
    )
    updated_df = relational.update_from_lookup(df, lookup_df, "name", F.lower("name"))
    assert_rows(
        updated_df, [("A", 10, 11), ("b", None, 12), ("c", 3, None), (None, 4, None)]
    )


def test_null_safe_join_to_aggregate_allows_aqe_skew_join(spark):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.shuffle.partitions", "40")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = skew_session.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS k"
    )
    joined_df = relational.join_null_safe(df, df.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
