"""DuckDB SQL reference queries for the case file jobs."""

from gleanery.plans.cases.fields import CASE_FIELDS, PAGE_PROMPT
from gleanery.plans.sql_fragments import (
    WHITESPACE_PATTERN,
    parse_day_first_date,
    trim_whitespace,
)
from gleanery.sources.tables import CLAIM_TYPES

_PAGES = "(SELECT DISTINCT * FROM case_pages)"

_DENSE_PAGES = f"""
SELECT *, (row_number() OVER (PARTITION BY folder, file_name ORDER BY page) - 1)::INT AS page_index
FROM (
    SELECT *, median(words) OVER (PARTITION BY folder, file_name) AS median_words
    FROM (SELECT *, replace(text, chr(10), '') AS page_text,
                 len([w FOR w IN regexp_split_to_array(page_text, '{WHITESPACE_PATTERN}') IF w <> ''])::INT AS words
          FROM {_PAGES} WHERE text IS NOT NULL)
)
WHERE words > median_words
"""

PAGE_REQUESTS = f"""
SELECT folder, file_name, page, page_index, words, median_words, page_text,
       replace(replace('{PAGE_PROMPT}', '{{page_index}}', page_index::VARCHAR), '{{page_text}}', page_text)
           AS prompt
FROM ({_DENSE_PAGES})
"""

FIELD_CANDIDATES = f"""
SELECT folder, file_name, page, page_index, line_index, split_part(line, '|', 1) AS field,
       nullif(split_part(line, '|', 2), 'sem_informacao') AS value
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS line_index
      FROM (SELECT *, string_split({trim_whitespace("reply")}, chr(10)) AS lines FROM ({_DENSE_PAGES})))
WHERE length(line) - length(replace(line, '|', '')) = 1
"""

CONSOLIDATED_FIELDS = f"""
SELECT folder, file_name, field, final AS value, page_index, mentions
FROM (SELECT *, {trim_whitespace("upper(replace(spelling, 'ß', 'ss'))")} AS final,
             count(*) OVER (PARTITION BY folder, file_name, field, spelling) AS mentions
      FROM (SELECT *, replace(strip_accents(value), 'R$', '') AS spelling
            FROM ({FIELD_CANDIDATES}) WHERE value IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY folder, file_name, field, final ORDER BY page_index, line_index) = 1
"""

_FILING_PIECES = rf"""
SELECT *, string_split(regexp_replace(regexp_replace(text, '{WHITESPACE_PATTERN}+', ' ', 'g'),
                                      '({"|".join(CASE_FIELDS)}):', chr(10) || '\1:', 'gi'), chr(10))[2:] AS pieces
FROM (SELECT DISTINCT * FROM filing_pages)
"""

FILING_FACTS = f"""
WITH stated AS (
    SELECT *, lower(split_part(piece, ':', 1)) AS field, trim(regexp_extract(piece, ':([^;]*);', 1)) AS spelling
    FROM (SELECT *, unnest(pieces) AS piece FROM ({_FILING_PIECES}))
)
SELECT *, count(*) OVER (PARTITION BY document_id, field) - 1 AS alternatives
FROM (SELECT document_id, field, trim(upper(replace(strip_accents(spelling), 'R$', ''))) AS value,
             count(*) AS mentions, min(page) - 1 AS page_index
      FROM stated WHERE spelling NOT IN ('', 'sem_informacao') GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY document_id, field ORDER BY -mentions, page_index, value) = 1
"""

CHOSEN_FIELDS = f"""
SELECT folder, file_name, field, value, mentions, page_index,
       count(*) OVER (PARTITION BY folder, file_name, field) - 1 AS alternatives
FROM ({CONSOLIDATED_FIELDS})
QUALIFY row_number() OVER (PARTITION BY folder, file_name, field ORDER BY -mentions, page_index, value) = 1
"""

REVIEW_PAYLOADS = f"""
SELECT folder, file_name, count(*) AS candidates, count(DISTINCT field) AS fields,
       to_json(list(struct_pack(field, value, page_index, mentions) ORDER BY field, page_index, value))
           ::VARCHAR AS payload
FROM ({CONSOLIDATED_FIELDS}) GROUP BY folder, file_name
"""

ROUTED_FILES = """
SELECT folder, file_name, file_name LIKE '%ESTORNO%' AS is_receipt, file_name LIKE '%DED%' AS is_ledger,
       count(DISTINCT page) AS pages, count(DISTINCT page) FILTER (len(cells) > 0) AS table_pages
FROM case_pages GROUP BY folder, file_name
"""


def _amount_sql(text_expr: str) -> str:
    amount_text = (
        rf"regexp_extract({text_expr}, '[0-9]{{1,3}}(\.[0-9]{{3}})*,[0-9]{{2}}')"
    )
    return (
        f"try_cast(replace(replace({amount_text}, '.', ''), ',', '.') AS DECIMAL(18,2))"
    )


TRANSFER_RECEIPTS = f"""
SELECT folder, file_name, page,
       first_value({parse_day_first_date("printed")}) OVER (PARTITION BY folder, file_name ORDER BY page)
           AS receipt_date,
       cells[12][1] AS time_text, {_amount_sql("cells[12][4]")} AS amount
FROM (SELECT *, regexp_extract(cells[17][2], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AS printed
      FROM {_PAGES} WHERE file_name LIKE '%ESTORNO%')
"""

LEDGER_PAYMENTS = f"""
SELECT folder, file_name, page, row_index, {parse_day_first_date("entry[1]")} AS due_date, entry[2] AS instalment,
       CASE WHEN entry[6] <> '101' THEN entry[6][7:] END AS description, {_amount_sql("entry[5]")} AS amount
FROM (SELECT *, unnest(cells) AS entry, generate_subscripts(cells, 1)::INT - 1 AS row_index
      FROM {_PAGES} WHERE file_name LIKE '%DED%')
WHERE entry[1] NOT IN ('', 'Continua ...') AND (entry[6] = '101' OR starts_with(entry[6], '101 - '))
"""

MONTHLY_PAYMENTS = f"""
SELECT folder, last_day(due_date) AS month_end, count(*) AS payments,
       sum(coalesce(amount, 0))::DECIMAL(28,2) AS amount
FROM ({LEDGER_PAYMENTS}) WHERE due_date IS NOT NULL GROUP BY ALL
"""

_CASES = """(SELECT * FROM case_params WHERE folder IS NOT NULL
             QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY folder))"""

CLAIM_LINES = " UNION ALL ".join(
    f"""SELECT folder, {number} AS claim_no, '{claim}' AS claim, n_processo, autor, data_distribuicao,
               valor_causa, {claim} AS amount, {claim}_data_cor AS correction_date,
               {claim}_data_jur AS interest_date, {claim}_indice AS index_name
        FROM {_CASES}"""
    for number, claim in enumerate(CLAIM_TYPES, 1)
)

_FIRST_RECEIPT_FILES = """(SELECT folder, min(file_name) AS file_name FROM case_pages
                           WHERE file_name LIKE '%ESTORNO%' GROUP BY folder)"""

CASE_ERRORS = f"""
SELECT folder, file_name, 'no_table' AS reason FROM ({ROUTED_FILES}) WHERE is_ledger AND table_pages = 0
UNION SELECT folder, file_name, 'bad_date' FROM ({LEDGER_PAYMENTS}) WHERE due_date IS NULL
UNION SELECT folder, file_name, 'layout' FROM case_pages JOIN {_FIRST_RECEIPT_FILES} USING (folder, file_name)
      QUALIFY coalesce(len(cells[12]), 0) < 4
           OR page = min(page) OVER (PARTITION BY folder) AND coalesce(len(cells[17]), 0) < 2
UNION SELECT folder, NULL, 'no_params' FROM case_pages ANTI JOIN case_params USING (folder)
"""

PAYMENT_SCHEDULE = f"""
WITH errors AS ({CASE_ERRORS}),
cases AS (
    SELECT *, folder IN (SELECT folder FROM case_pages WHERE file_name LIKE '%DED%')
              AND folder NOT IN (SELECT folder FROM errors WHERE reason IN ('no_table', 'bad_date'))
              AS has_ledger
    FROM {_CASES}
), receipts AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY page)::INT AS number
    FROM ({TRANSFER_RECEIPTS}) JOIN {_FIRST_RECEIPT_FILES} USING (folder, file_name) JOIN cases USING (folder)
    WHERE folder NOT IN (SELECT folder FROM errors WHERE reason = 'layout')
)
SELECT folder, 'instalment' AS sheet,
       row_number() OVER (PARTITION BY folder ORDER BY month_end)::INT AS number,
       month_end AS entry_date, amount, 'ledger' AS source
FROM ({MONTHLY_PAYMENTS}) JOIN cases USING (folder) WHERE has_ledger
UNION ALL
SELECT folder, 'instalment', number, last_day(data_inicio_ded + to_months(number - 1)), amount, 'receipt'
FROM receipts WHERE NOT has_ledger AND in_ded_texto = 'X'
UNION ALL
SELECT folder, 'refund', number, receipt_date, amount, 'receipt' FROM receipts
"""
