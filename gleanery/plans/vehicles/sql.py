"""DuckDB SQL equivalents of the vehicle jobs."""

from gleanery.functions.dates import PORTUGUESE_MONTHS
from gleanery.plans.sql_fragments import WHITESPACE_PATTERN, trim_whitespace
from gleanery.plans.vehicles.prices import PRICE_FIELD_MAP

_VEHICLE_KEYS = "vehicle_type, brand_code, model_code, year_code"


def _json_responses_sql(endpoint: str) -> str:
    return f"SELECT *, try_cast(body AS JSON) AS doc FROM vehicle_responses WHERE endpoint = '{endpoint}'"


def _unnest_entries_sql(endpoint: str, json_path: str = "$[*]") -> str:
    return f"""SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
               FROM (SELECT *, json_extract(doc, '{json_path}') AS entries FROM ({_json_responses_sql(endpoint)}))"""


def _level(entries_sql: str, parent_keys: str, code_col: str, label_col: str) -> str:
    return f"""
    SELECT {parent_keys}, own AS {code_col}, name AS {label_col}
    FROM (SELECT *, entry ->> 'Value' AS own, entry ->> 'Label' AS name FROM ({entries_sql}))
    WHERE own IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {parent_keys}, own ORDER BY response_id DESC, place DESC) = 1"""


def _parse_integer(expr: str, data_type: str = "INT", pattern: str = "-?[0-9]+") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


MODEL_YEARS = f"""
SELECT {_VEHICLE_KEYS}, brand, model, year_label,
       CASE WHEN regexp_full_match(year_code, '[0-9]{{4}}-[0-9]') THEN year_code[:4]::INT
            WHEN regexp_full_match(year_code, '32000-[0-9]') THEN 2000 END AS model_year,
       CASE WHEN model_year IS NOT NULL THEN year_code[-1]::INT END AS fuel_code,
       regexp_full_match(year_code, '32000-[0-9]') AS is_new
FROM ({_level(_unnest_entries_sql("brands"), "vehicle_type", "brand_code", "brand")})
JOIN ({_level(_unnest_entries_sql("models", "$.Modelos[*]"), "vehicle_type, brand_code", "model_code", "model")})
    USING (vehicle_type, brand_code)
JOIN ({_level(_unnest_entries_sql("years"), "vehicle_type, brand_code, model_code", "year_code", "year_label")})
    USING (vehicle_type, brand_code, model_code)
"""

_MONTH_NAMES = f"""
SELECT entry ->> 'Codigo' AS code, {trim_whitespace("(entry ->> 'Mes')")} AS name FROM ({_unnest_entries_sql("months")})
"""

HISTORY_GRID = f"""
WITH months AS (
    SELECT DISTINCT code AS month_code,
           make_date(try_cast(name[-4:] AS INT), list_position({PORTUGUESE_MONTHS}, name[:-6]), 1) AS month
    FROM ({_MONTH_NAMES}) WHERE code IS NOT NULL AND regexp_full_match(name, '.+/[0-9]{{4}}')
)
SELECT {_VEHICLE_KEYS}, month_code, month, brand, model, model_year, fuel_code
FROM ({MODEL_YEARS}) JOIN months
  ON month BETWEEN make_date(if(model_year < 2001, 2001, model_year - 1), 1, 1) AND DATE '2023-07-01'
"""

_PRICE_RESPONSES = f"""
SELECT * REPLACE (
    CASE WHEN outcome = 'price' AND regexp_full_match(digits, '[0-9]{{1,12}}(,[0-9]{{1,2}})?')
         THEN replace(digits, ',', '.')::DECIMAL(18,2) END AS price,
    {_parse_integer("model_year")} AS model_year, {_parse_integer("type_code")} AS type_code)
FROM (
    SELECT {_VEHICLE_KEYS}, month_code, response_id,
           {", ".join(f"doc ->> '$.{key}' AS {name}" for key, name in PRICE_FIELD_MAP.items())},
           CASE WHEN (doc ->> '$.codigo') = '0' AND (doc ->> '$.erro') = 'nadaencontrado' THEN 'not_found'
                WHEN ({" || ".join(PRICE_FIELD_MAP.values())}) IS NOT NULL THEN 'price' ELSE 'failed' END AS outcome,
           regexp_replace(price, 'R[$]|[.]|{WHITESPACE_PATTERN}', '', 'g') AS digits
    FROM ({_json_responses_sql("price")})
)
"""

PRICE_OUTCOMES = f"SELECT response_id, {_VEHICLE_KEYS}, month_code, outcome, price FROM ({_PRICE_RESPONSES})"

PRICE_HISTORY = f"""
SELECT * EXCLUDE (outcome, digits) FROM ({_PRICE_RESPONSES}) WHERE outcome = 'price'
QUALIFY response_id = max(response_id) OVER (PARTITION BY {_VEHICLE_KEYS}, month_code)
"""

DATED_PRICES = f"""
SELECT {_VEHICLE_KEYS}, response_id, price,
       make_date(try_cast(name[-4:] AS INT), list_position({PORTUGUESE_MONTHS}, name[:-9]), 1) AS month
FROM (SELECT *, {trim_whitespace("reference_month")} AS name FROM ({PRICE_HISTORY}))
WHERE price > 0 AND regexp_full_match(name, '.+ de [1-9][0-9]{{3}}') AND month IS NOT NULL
"""

EFFECTIVE_PRICES = f"""
SELECT {_VEHICLE_KEYS}, month_code, month, price, priced_month, date_diff('month', priced_month, month)::INT AS months_old
FROM ({HISTORY_GRID}) JOIN (SELECT * RENAME (month AS priced_month) FROM ({DATED_PRICES})) USING ({_VEHICLE_KEYS})
WHERE priced_month <= month
QUALIFY rank() OVER (PARTITION BY {_VEHICLE_KEYS}, month ORDER BY priced_month DESC, response_id DESC) = 1
"""

CURRENT_PRICES = f"""
SELECT listed.*, response_id, price
FROM (SELECT {_VEHICLE_KEYS}, brand, model,
             (SELECT max({_parse_integer("code", "HUGEINT")})::VARCHAR FROM ({_MONTH_NAMES})) AS month_code
      FROM ({MODEL_YEARS})) listed
LEFT JOIN ({PRICE_HISTORY}) USING ({_VEHICLE_KEYS}, month_code)
"""


def _parse_bigint(expr: str) -> str:
    return _parse_integer(expr, "BIGINT", "[0-9]{1,18}")


PENDING_REQUESTS = f"""
SELECT {_VEHICLE_KEYS}, month_code, count(outcome) AS failed_attempts,
       '{{"codigoTabelaReferencia":' || {_parse_bigint("month_code")} || ',"codigoMarca":' || {_parse_bigint("brand_code")}
       || ',"codigoTipoVeiculo":' || {_parse_bigint("vehicle_type")} || ',"codigoModelo":' || {_parse_bigint("model_code")}
       || ',"anoModelo":' || year_code[:-3]::INT || ',"codigoTipoCombustivel":' || year_code[-1]
       || ',"ano":"' || year_code || '","tipoConsulta":"tradicional"}}' AS request_body
FROM (SELECT DISTINCT {_VEHICLE_KEYS}, month_code FROM ({HISTORY_GRID}))
LEFT JOIN ({_PRICE_RESPONSES}) USING ({_VEHICLE_KEYS}, month_code)
GROUP BY {_VEHICLE_KEYS}, month_code
HAVING count(*) FILTER (outcome <> 'failed') = 0
"""
