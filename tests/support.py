"""Test helpers for building small input tables and comparing results with DuckDB or expected rows."""

import contextlib
import csv
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import SCHEMAS, create_lookup_table


def write_table(folder, name, rows, schema=None):
    """Write rows (tuples, or dicts that may omit columns) as a Parquet input table and return its folder."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema or SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), Path(folder) / f"{name}.parquet"
    )
    return str(folder)


def read_table_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def index_by_key(df, *keys):
    """Return a dict of rows indexed by the key columns, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df, folder, sql, tolerance=1e-9):
    """Assert that the DataFrame's schema and rows match the result of running ``sql`` in DuckDB."""
    expected = run_sql(folder, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString(), (
        df.dtypes,
        expected.schema,
    )
    assert_rows(df, [tuple(row.values()) for row in expected.to_pylist()], tolerance)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    actual = sorted((tuple(row.values()) for row in records(df)), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r:.1500}\nexpected {expected_row!r:.1500}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_dataframes_equal(actual_df, expected_df, tolerance=0.0):
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(
        actual_df, [tuple(row.values()) for row in records(expected_df)], tolerance
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=min(tolerance, 1e-9), abs_tol=tolerance
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _close(list(left.items()), list(right.items()), tolerance)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def frame(spark, rows, schema):
    return create_lookup_table(spark, rows, schema)


def assert_column_cases(spark, func, cases, schema="x string"):
    """Assert that ``func``, applied to the ``schema`` columns, satisfies each ``(*input, expected)`` case."""
    rows = [(index, *case[:-1]) for index, case in enumerate(cases)]
    df = frame(spark, rows, f"case_index int, {schema}").repartition(1)
    results = dict(df.select("case_index", func(*df.columns[1:])).collect())
    assert [(*case[:-1], results[index]) for index, case in enumerate(cases)] == list(
        cases
    )


def copy_shuffled_tables(spark, source_dir, target_dir, *names):
    """Copy the named input tables with a different row order and file layout, and return the target directory."""
    for name in names:
        df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        df.repartition(3).sortWithinPartitions(F.rand(7)).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def read_csv_rows(warehouse, name, delimiter=";"):
    """Read an exported CSV table and return one list of rows per file."""
    files = sorted(
        path
        for folder in warehouse.folders(name)
        for path in Path(folder).rglob("*.csv")
    )
    return [
        list(csv.DictReader(io.StringIO(path.read_text()), delimiter=delimiter))
        for path in files
    ]


def get_physical_plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
