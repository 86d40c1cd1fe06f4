"""Parse price responses and identify pending requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import parse_integer, parse_money
from gleanery.functions.strict_json import parse_json_object
from gleanery.operators.relational import keep_last
from gleanery.plans.vehicles.catalog import VEHICLE_KEYS
from gleanery.session import get_shuffle_partitions

REQUEST_KEYS = [*VEHICLE_KEYS, "month_code"]

# Price response field -> output column name.
PRICE_FIELD_MAP = {
    "Valor": "price",
    "Marca": "brand",
    "Modelo": "model",
    "AnoModelo": "model_year",
    "Combustivel": "fuel",
    "CodigoFipe": "catalog_code",
    "MesReferencia": "reference_month",
    "Autenticacao": "check_code",
    "TipoVeiculo": "type_code",
    "SiglaCombustivel": "fuel_letter",
    "DataConsulta": "queried_text",
}
# Numeric price request field -> source column or SQL expression.
NUMERIC_REQUEST_FIELDS = {
    "codigoTabelaReferencia": "month_code",
    "codigoMarca": "brand_code",
    "codigoTipoVeiculo": "vehicle_type",
    "codigoModelo": "model_code",
    "anoModelo": "substring_index(year_code, '-', 1)",
    "codigoTipoCombustivel": "substring_index(year_code, '-', -1)",
}

_OUTCOME_EXPR = f"""
    CASE WHEN codigo = '0' AND erro = 'nadaencontrado' THEN 'not_found'
         WHEN {" AND ".join(f"{key} IS NOT NULL" for key in PRICE_FIELD_MAP)} THEN 'price'
         ELSE 'failed'
    END"""


def price_answers(responses_df: DataFrame) -> DataFrame:
    """Parse each price response into a typed row with an ``outcome`` of price, not_found or failed (retryable)."""
    # Unpack with a generator to block filter pushdown, which would parse the body again.
    body_fields = F.inline(
        F.array(parse_json_object("body", ["codigo", "erro", *PRICE_FIELD_MAP]))
    )
    parsed_df = (
        responses_df.filter("endpoint = 'price'")
        .select(*REQUEST_KEYS, "response_id", body_fields)
        .selectExpr(
            *REQUEST_KEYS,
            "response_id",
            f"{_OUTCOME_EXPR} AS outcome",
            *[f"{key} AS {name}" for key, name in PRICE_FIELD_MAP.items()],
        )
    )
    return parsed_df.withColumns(
        {
            "price": F.when(F.expr("outcome = 'price'"), parse_money("price")),
            "model_year": parse_integer("model_year"),
            "type_code": parse_integer("type_code"),
        }
    )


def get_latest_prices(price_responses_df: DataFrame) -> DataFrame:
    """Return the latest price for each request that has ever returned one."""
    return keep_last(
        price_responses_df.filter("outcome = 'price'").drop("outcome"),
        REQUEST_KEYS,
        ["response_id"],
    )


def get_prices_for_month(
    catalog_df: DataFrame, price_responses_df: DataFrame, month_code: Column
) -> DataFrame:
    """Return every model-year with its price for one month. Missing prices are null, not forward-filled."""
    month_responses_df = price_responses_df.filter(F.col("month_code") == month_code)
    prices_df = get_latest_prices(
        month_responses_df.select(*REQUEST_KEYS, "response_id", "outcome", "price")
    ).drop("month_code")
    return catalog_df.join(prices_df, VEHICLE_KEYS, "left").select(
        *VEHICLE_KEYS,
        "brand",
        "model",
        month_code.alias("month_code"),
        "response_id",
        "price",
    )


def get_pending_requests(
    grid_df: DataFrame, price_responses_df: DataFrame
) -> DataFrame:
    """Return the grid's requests that have no price or "not found" response, each with its JSON request body.

    The grid must have one row per request. It is far larger than the responses, so it is never sorted or aggregated:
    it is hash-joined to one row per model-year, which maps each requested month to its failure count (-1 if completed).
    """
    attempts_df = (
        price_responses_df.dropna(subset=REQUEST_KEYS)
        .groupBy(*REQUEST_KEYS)
        .agg(F.expr("if(bool_and(outcome = 'failed'), count(*), -1) AS failures"))
        .repartition(get_shuffle_partitions(price_responses_df), *VEHICLE_KEYS)
        .groupBy(*VEHICLE_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_code, failures))) AS failures"
            )
        )
    )
    pending_df = (
        grid_df.join(attempts_df.hint("shuffle_hash"), VEHICLE_KEYS, "left")
        .withColumn("failed_attempts", F.expr("coalesce(failures[month_code], 0)"))
        .filter("failed_attempts >= 0")
    )
    numeric_fields = ", ".join(
        f"bigint({source_expr}) AS {key}"
        for key, source_expr in NUMERIC_REQUEST_FIELDS.items()
    )
    body_expr = f"to_json(struct({numeric_fields}, year_code AS ano, 'tradicional' AS tipoConsulta))"
    digits_pattern = ",".join(["[0-9]{1,18}"] * len(NUMERIC_REQUEST_FIELDS))
    is_valid = rf"concat_ws(',', {', '.join(NUMERIC_REQUEST_FIELDS.values())}) RLIKE r'^{digits_pattern}\z'"
    return pending_df.selectExpr(
        *REQUEST_KEYS,
        "failed_attempts",
        f"if({is_valid}, {body_expr}, NULL) AS request_body",
    )
