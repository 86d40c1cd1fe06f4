"""DuckDB SQL reference queries for the housing jobs."""

from gleanery.plans.sql_fragments import WHITESPACE_PATTERN, nearest, trim_whitespace


def _clean_text_sql(column: str) -> str:
    return f"nullif(nullif(nullif({trim_whitespace(column)}, ''), 'None'), 'nan')"


def _number(column: str) -> str:
    digits = f"regexp_extract(replace({column}, '.', ''), '[0-9]+')"
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 15 THEN {digits}::BIGINT END"


LISTING_VALUES = f"""
UNPIVOT (SELECT deal, neighborhood, {_number("price")} AS price, {_number("surface")} AS surface
         FROM listing_snapshots)
ON price, surface INTO NAME measure VALUE value
"""

CLEAN_LISTINGS = f"""
SELECT DISTINCT project_id, deal, {_clean_text_sql("neighborhood")} AS neighborhood, {_clean_text_sql("drill_down")} AS microzone,
       lower(regexp_split_to_array(coalesce({_clean_text_sql("title")}, {_clean_text_sql("ads_title")}), '{WHITESPACE_PATTERN}')[1])
           AS property_type,
       {_number("surface")} AS surface, {_number("price")} AS amount,
       contains(lower({_clean_text_sql("ads_title")}), 'all''asta') AS in_auction,
       CASE WHEN amount IS NULL THEN 'unpriced' ELSE 'priced' END AS class_pricing
FROM (SELECT * FROM listing_snapshots
      QUALIFY datetime_update = max(datetime_update) OVER (PARTITION BY deal, project_id))
"""

_CELL_KEYS = "neighborhood, microzone, property_type"
_SALES = "SELECT * FROM clean WHERE deal = 'sale' AND in_auction IS FALSE AND class_pricing = 'priced'"
_RENTS = "SELECT * REPLACE (12 * amount AS amount) FROM clean WHERE deal = 'rent' AND amount IS NOT NULL"


def _mean_amounts_sql(listings_query: str) -> str:
    return f"""SELECT {_CELL_KEYS}, count(DISTINCT project_id) AS ads,
                      {nearest("100 * sum(amount)", "count(*)")} AS cents
               FROM ({listings_query}) GROUP BY {_CELL_KEYS}"""


GROSS_YIELD = f"""
WITH clean AS ({CLEAN_LISTINGS}), sale AS ({_mean_amounts_sql(_SALES)}), rent AS ({_mean_amounts_sql(_RENTS)})
SELECT {_CELL_KEYS}, sale.ads AS sale_ads, rent.ads AS rent_ads, sale.cents / 100 AS avg_price,
       rent.cents / 100 AS avg_yearly_rent, {nearest("10000 * rent.cents", "sale.cents")} / 1e4 AS gross_yield
FROM (SELECT {_CELL_KEYS} FROM sale UNION SELECT {_CELL_KEYS} FROM rent)
LEFT JOIN sale USING ({_CELL_KEYS}) LEFT JOIN rent USING ({_CELL_KEYS})
"""

COMPARABLE_RENTS = f"""
WITH clean AS (SELECT * FROM ({CLEAN_LISTINGS}) WHERE neighborhood IS NOT NULL AND surface > 0), sale AS (
    SELECT project_id, {_CELL_KEYS}, surface, amount, (4 * surface + 4) // 5 AS surface_from, 6 * surface // 5 AS surface_to
    FROM ({_SALES})
)
SELECT sale.*, count(rent.amount) AS comparables, min(rent.amount) AS min_rent, max(rent.amount) AS max_rent,
       avg(rent.amount) AS mean_rent, 12 * avg(rent.amount) / nullif(sale.amount, 0) AS estimated_yield
FROM sale LEFT JOIN (SELECT * FROM clean WHERE deal = 'rent') rent
  ON rent.neighborhood = sale.neighborhood AND rent.surface BETWEEN surface_from AND surface_to
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def _band_means_sql(listings_query: str) -> str:
    return f"""
    SELECT {_CELL_KEYS}, band, count(DISTINCT project_id) AS ads,
           {nearest("100 * sum(surface)", "count(surface)")} AS area,
           floor(100 * avg(amount / nullif(surface, 0)) + 0.5 + 1e-8)::HUGEINT AS per_m2
    FROM (SELECT *, CASE WHEN surface < q[1] THEN 'Q1' WHEN surface < q[2] THEN 'Q2'
                         WHEN surface < q[3] THEN 'Q3' ELSE 'Q4' END AS band
          FROM (SELECT *, quantile_cont(surface, [0.25, 0.5, 0.75]) OVER (PARTITION BY microzone) AS q
                FROM ({listings_query})))
    GROUP BY {_CELL_KEYS}, band"""


def _impute_sql(column: str) -> str:
    levels = [
        _CELL_KEYS,
        "neighborhood, microzone",
        "neighborhood, property_type",
        "neighborhood",
    ]
    windows = [f"({column}) OVER (PARTITION BY {level})" for level in levels]
    return f"coalesce({column}, {', '.join(nearest(f'sum{window}', f'count{window}') for window in windows)})"


BANDED_YIELD = f"""
WITH clean AS ({CLEAN_LISTINGS}), sale AS ({_band_means_sql(_SALES)}), rent AS ({_band_means_sql(_RENTS)}),
filled AS (
    SELECT {_CELL_KEYS}, band, sale.ads AS sale_ads, rent.ads AS rent_ads,
           {_impute_sql("sale.area")} AS sale_area, {_impute_sql("rent.area")} AS rent_area,
           {_impute_sql("sale.per_m2")} AS sale_cents, {_impute_sql("rent.per_m2")} AS rent_cents
    FROM (SELECT {_CELL_KEYS}, band FROM sale UNION SELECT {_CELL_KEYS}, band FROM rent)
    LEFT JOIN sale USING ({_CELL_KEYS}, band) LEFT JOIN rent USING ({_CELL_KEYS}, band)
)
SELECT {_CELL_KEYS}, band, sale_ads, rent_ads, sale_area / 100 AS sale_surface, rent_area / 100 AS rent_surface,
       sale_cents / 100 AS price_m2, rent_cents / 100 AS yearly_rent_m2,
       {nearest("10000 * rent_cents", "sale_cents")} / 1e4 AS rental_return
FROM filled
"""

CHUNK_INDEX = """
SELECT deal, max_rows, (line // max_rows + 1)::INT AS chunk, count(*) AS row_count,
       min(project_id) AS first_project_id, max(project_id) AS last_project_id
FROM (SELECT deal, project_id, row_number() OVER (PARTITION BY deal ORDER BY project_id) - 1 AS line,
             unnest([1048575, 1000]) AS max_rows
      FROM (SELECT DISTINCT * FROM listing_snapshots))
GROUP BY ALL
"""
