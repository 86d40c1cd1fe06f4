"""Raw input tables and their declared schemas.

``customer``, ``orders``, ``lineitem`` and ``nation`` use TPC-H column names and are read with their stored schemas.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Claim types in the case parameters sheet, ordered as in the case summary. Each has four columns.
CLAIM_TYPES = (
    "dano_moral",
    "honorario_sucumbencial",
    "outras_multas",
    "multa_475",
    "multa_ma_fe",
    "outros",
    "empr_n_devol",
)
_CLAIM_COLUMNS = ", ".join(
    f"{c} double, {c}_data_cor date, {c}_data_jur date, {c}_indice string"
    for c in CLAIM_TYPES
)

SCHEMAS = {
    "order_lines": "order_id bigint, order_date string, user_id bigint, product_id bigint, revenue string",
    "products": "product_id bigint, category string",
    "outlets": "user_id bigint, category string, city string, monthly_revenue_target bigint",
    "department_sales": "order_date date, department_id bigint, line_id string, gross_sales double",
    "listing_snapshots": """
        project_id bigint, deal string, ads_title string, link string, image string, title string,
        price string, surface string, bathrooms string, floor string, rooms string, page bigint,
        neighborhood_link string, neighborhood string, drill_down string, datetime_update timestamp_ntz""",
    "web_pages": """
        page_id bigint, kind string, url string, final_url string, fetched_at timestamp_ntz,
        context struct<deal: string, neighborhood: string, drill_down: string, chord: string, tuning: string>,
        html string""",
    "pages": "page_id bigint, url string, html string",
    "vehicle_responses": """
        response_id bigint, endpoint string, month_code string, vehicle_type string, brand_code string,
        model_code string, year_code string, body string, fetched_at timestamp_ntz""",
    "case_pages": """
        folder string, file_name string, page int, text string, reply string, cells array<array<string>>""",
    "case_params": f"""
        sheet_row bigint, folder string, n_processo string, autor string, data_distribuicao date,
        valor_causa double, in_ded_texto string, data_inicio_ded date, {_CLAIM_COLUMNS}""",
    "filing_pages": "document_id bigint, page int, text string",
    "chord_catalog": "entry_id bigint, chord string, guitar_string string, audio_id string, clean string",
    "audio_clips": """
        clip_id bigint, folder string, file_name string, tone string, sample_rate int,
        samples array<float>, samples_right array<float>, onsets array<int>""",
    "segment_scores": """
        recording_id bigint, sec int, played_at timestamp_ntz, tone string, logits array<float>""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}
# Tables whose rows are expensive to process and whose first column is a unique key.
_TABLES_WITH_UNIQUE_IDS = {
    "web_pages",
    "pages",
    "vehicle_responses",
    "audio_clips",
    "documents",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, applying its declared schema if it has one.

    Set ``spread`` before expensive per-row work: a table with too few input partitions is then
    hash-partitioned on its first column, with one partition per core. Larger tables are never shuffled,
    and predicate pushdown and column pruning apply either way.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(f"{data_dir}/{name}.parquet")
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        # With skew, one non-unique key may cover a third of the rows, which is no better than three input partitions.
        min_partitions = (
            num_cores if name in _TABLES_WITH_UNIQUE_IDS else min(num_cores, 3)
        )
        if df.rdd.getNumPartitions() < min_partitions:
            return df.repartition(num_cores, df.columns[0])
    return df


def create_lookup_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small lookup DataFrame via Arrow, so that the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
