"""Compute rental yields: yearly rent divided by the purchase price of comparable homes.

Homes are grouped into cells by neighbourhood, microzone and property type. A cell with a null key appears
in the output but has no measures of its own, since its homes are not known to be comparable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import rounded_quotient
from gleanery.operators.quantiles import QUARTILES, exact_quantiles
from gleanery.operators.ranges import aggregate_ranges
from gleanery.operators.relational import join_null_safe
from gleanery.plans.housing.listings import AD_KEYS
from gleanery.session import materialize

CELL_KEYS = ["neighborhood", "microzone", "property_type"]

# Grouping keys used to impute a cell's missing measures, from finest to coarsest.
IMPUTATION_LEVELS = (
    ("neighborhood", "microzone", "property_type"),
    ("neighborhood", "microzone"),
    ("neighborhood", "property_type"),
    ("neighborhood",),
)


def filter_market_listings(listings: DataFrame) -> DataFrame:
    """Keep priced rentals and priced non-auction sales, and add ``value``: the sale price or yearly rent."""
    is_on_market = (
        "amount IS NOT NULL AND (deal = 'rent' OR deal = 'sale' AND NOT in_auction)"
    )
    return listings.filter(is_on_market).withColumn(
        "value", F.expr("amount * if(deal = 'rent', 12, 1)")
    )


def compute_gross_yields(listings: DataFrame) -> DataFrame:
    """Compute mean yearly rent divided by mean sale price for each cell."""
    value_expr = "cast(value as decimal(18,0))"
    measures = {
        "avg_price": ("sale", value_expr),
        "avg_yearly_rent": ("rent", value_expr),
    }
    cells = _aggregate_cells(filter_market_listings(listings), CELL_KEYS, measures)
    cells = cells.withColumns(
        {name: rounded_quotient(f"{name}.total", f"{name}.n", 2) for name in measures}
    )
    return _cast_to_double(
        cells.withColumn(
            "gross_yield", rounded_quotient("avg_yearly_rent", "avg_price", 4)
        ),
        [*measures, "gross_yield"],
    )


def compute_yield_changes(
    refreshed_yields: DataFrame, previous_yields: DataFrame, loaded_listings: DataFrame
) -> DataFrame:
    """Add each cell's previous yield, yield change and count of newly loaded ads to ``refreshed_yields``."""
    ad_counts = (
        filter_market_listings(loaded_listings)
        .select(*CELL_KEYS, *AD_KEYS)
        .distinct()
        .groupBy(*CELL_KEYS)
        .count()
    )
    return (
        refreshed_yields.join(
            previous_yields.selectExpr(*CELL_KEYS, "gross_yield AS previous_yield"),
            CELL_KEYS,
            "left",
        )
        .join(ad_counts, CELL_KEYS, "left")
        .selectExpr(
            "* EXCEPT (count)",
            "double(cast(gross_yield as decimal(28,4)) - cast(previous_yield as decimal(28,4))) AS yield_change",
            f"if(concat({', '.join(CELL_KEYS)}) IS NULL, NULL, coalesce(count, 0)) AS loaded_ads",
        )
    )


def estimate_rents(
    listings: DataFrame, surface_from: str, surface_to: str
) -> DataFrame:
    """Estimate each sale listing's rent and yield from comparable rentals in the same neighbourhood.

    A rental is comparable if its surface area lies between the SQL expressions ``surface_from`` and
    ``surface_to``.
    """
    market_listings = filter_market_listings(listings).filter(
        "neighborhood IS NOT NULL AND surface > 0"
    )
    bounds = (
        f"bigint(ceil({surface_from})) AS surface_from",
        f"bigint(floor({surface_to})) AS surface_to",
    )
    sales = market_listings.filter("deal = 'sale'").selectExpr(
        "project_id", *CELL_KEYS, "surface", "amount", *bounds
    )
    rentals = market_listings.filter("deal = 'rent'")
    rent_stats = aggregate_ranges(
        sales,
        rentals,
        ["neighborhood"],
        "surface_from",
        "surface_to",
        "surface",
        "amount",
    )
    return rent_stats.selectExpr(
        *sales.columns,
        "count AS comparables",
        "least AS min_rent",
        "greatest AS max_rent",
        "try_divide(double(total), count) AS mean_rent",
        "try_divide(12 * try_divide(double(total), count), amount) AS estimated_yield",
    )


def with_quartile_band(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``band``, the quartile (Q1 to Q4) of the integer column ``value_col`` within its group.

    Upper bounds are exclusive, and null values fall in Q4.
    """
    band_expr = f"""CASE WHEN {value_col} < p25 THEN 'Q1' WHEN {value_col} < p50 THEN 'Q2' WHEN {value_col} < p75 THEN 'Q3'
                    ELSE 'Q4' END"""
    quartiles = exact_quantiles(
        df, keys, value_col, QUARTILES, block=F.expr(f"floor({value_col} / 4096)")
    )
    return (
        join_null_safe(df, quartiles, keys, "left")
        .withColumn("band", F.expr(band_expr))
        .drop(*QUARTILES)
    )


def impute_from_levels(
    cells: DataFrame, measures: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Impute each null measure with the unweighted mean of the first level that has a non-null value.

    Means use only original values and are rounded to two decimal places. They are aggregated and joined
    back, which tolerates skew when one area contains most of the cells.
    """
    mean_exprs = [
        rounded_quotient(f"sum({name})", f"count({name})", 2).alias(name)
        for name in measures
    ]
    joined_df = cells
    level_cols = [f"_level_{index}" for index in range(len(levels))]
    for keys, name in zip(levels, level_cols):
        joined_df = join_null_safe(
            joined_df, cells.groupBy(*keys).agg(F.struct(*mean_exprs).alias(name)), keys
        )
    imputed_cols = {
        measure: F.coalesce(measure, *[f"{col}.{measure}" for col in level_cols])
        for measure in measures
    }
    return joined_df.withColumns(imputed_cols).drop(*level_cols)


def compute_banded_yields(listings: DataFrame) -> DataFrame:
    """Compute yearly rent per square metre divided by price per square metre for each cell and size band.

    Sales and rentals are banded separately, by the surface area quartiles of their microzone.
    """
    market_listings = filter_market_listings(listings)
    # Round up in units of 1e-10 so that precision loss cannot push a mean of exactly half a cent below the tie.
    value_per_m2 = (
        "ceil(cast(value * 10000000000BD as decimal(27,0)) / nullif(surface, 0))"
    )
    measures = {
        "sale_surface": ("sale", "surface * 10000000000BD"),
        "rent_surface": ("rent", "surface * 10000000000BD"),
        "price_m2": ("sale", value_per_m2),
        "yearly_rent_m2": ("rent", value_per_m2),
    }
    cells = _aggregate_cells(
        with_quartile_band(market_listings, ["deal", "microzone"], "surface"),
        [*CELL_KEYS, "band"],
        measures,
    )
    cells = cells.withColumns(
        {
            name: rounded_quotient(f"{name}.total", f"{name}.n * 10000000000BD", 2)
            for name in measures
        }
    )
    imputed_cells = impute_from_levels(
        materialize(cells), list(measures), IMPUTATION_LEVELS
    )
    return _cast_to_double(
        imputed_cells.withColumn(
            "rental_return", rounded_quotient("yearly_rent_m2", "price_m2", 4)
        ),
        [*measures, "rental_return"],
    )


def _aggregate_cells(
    market_listings: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate each cell into distinct sale and rent ad counts and a ``(total, n)`` struct per measure.

    ``measures`` maps each output column name to a ``(deal, expression)`` pair.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    per_ad = market_listings.groupBy(
        *keys, F.expr(f"if({keys_not_null}, deal, NULL) AS side"), "project_id"
    ).agg(
        *[
            F.expr(f"struct(sum({expr}) AS total, count({expr}) AS n) AS {name}")
            for name, (_, expr) in measures.items()
        ]
    )
    ad_count_exprs = [
        F.expr(f"sum(if(side = '{deal}', 1, NULL)) AS {deal}_ads")
        for deal in ("sale", "rent")
    ]
    sum_exprs = [
        F.expr(f"""struct(sum({name}.total) FILTER (WHERE side = '{deal}') AS total,
                       sum({name}.n) FILTER (WHERE side = '{deal}') AS n) AS {name}""")
        for name, (deal, _) in measures.items()
    ]
    return per_ad.groupBy(*keys).agg(*ad_count_exprs, *sum_exprs)


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.expr(f"double({name})") for name in columns})
