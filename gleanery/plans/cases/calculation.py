"""Inputs to each case's damages calculation: claims, instalments, refunds and validation errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import with_row_number
from gleanery.operators.relational import concat_tables, join_null_safe, keep_first
from gleanery.plans.cases.fields import DOCUMENT_KEYS, page_block
from gleanery.plans.cases.payments import compute_monthly_totals
from gleanery.sources.tables import CLAIM_TYPES

# Maps each claim line column to the suffix appended to the claim name in the parameter sheet.
CLAIM_COLUMNS = {
    "amount": "",
    "correction_date": "_data_cor",
    "interest_date": "_data_jur",
    "index_name": "_indice",
}
CASE_COLUMNS = ["n_processo", "autor", "data_distribuicao", "valor_causa"]


def get_case_parameters(params_df: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained parameter sheet, keeping the first row per case folder."""
    return keep_first(params_df.filter("folder IS NOT NULL"), ["folder"], ["sheet_row"])


def build_claim_lines(cases_df: DataFrame) -> DataFrame:
    """Unpivot the claim columns into one row per case and claim, including empty claims."""
    stack_rows = [
        f"{claim_no}, '{claim}', {', '.join(claim + suffix for suffix in CLAIM_COLUMNS.values())}"
        for claim_no, claim in enumerate(CLAIM_TYPES, 1)
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (claim_no, claim, {', '.join(CLAIM_COLUMNS)})"
    return cases_df.selectExpr("folder", *CASE_COLUMNS, stack_expr).select(
        "folder", "claim_no", "claim", *CASE_COLUMNS, *CLAIM_COLUMNS
    )


def filter_first_receipt_file(receipts_df: DataFrame) -> DataFrame:
    """Keep only the receipts from each case's first receipt file, ordered by file name."""
    first_files_df = receipts_df.groupBy("folder").agg(
        F.expr("min(file_name) AS file_name")
    )
    return join_null_safe(receipts_df, first_files_df, DOCUMENT_KEYS, "left_semi")


def find_case_errors(
    files_df: DataFrame,
    payments_df: DataFrame,
    receipts_df: DataFrame,
    params_df: DataFrame,
) -> DataFrame:
    """Return ``(folder, file_name, reason)`` for every file or case that needs manual review.

    Reasons are a ledger with no table (``no_table``) or an unparseable due date (``bad_date``), a receipt
    file with an unexpected layout (``layout``), and a case missing from the parameter sheet (``no_params``).
    """
    missing_params_df = (
        files_df.select("folder")
        .distinct()
        .join(params_df.select("folder").distinct(), "folder", "left_anti")
    )
    return concat_tables(
        files_df.filter("is_ledger AND table_pages = 0").selectExpr(
            *DOCUMENT_KEYS, "'no_table' AS reason"
        ),
        payments_df.filter("due_date IS NULL").selectExpr(
            *DOCUMENT_KEYS, "'bad_date' AS reason"
        ),
        receipts_df.filter("NOT fits_layout").selectExpr(
            *DOCUMENT_KEYS, "'layout' AS reason"
        ),
        missing_params_df.selectExpr("folder", "'no_params' AS reason"),
    ).distinct()


def build_payment_schedule(
    cases_df: DataFrame,
    files_df: DataFrame,
    payments_df: DataFrame,
    receipts_df: DataFrame,
    errors_df: DataFrame,
) -> DataFrame:
    """Build the numbered instalments and refunds for each case.

    Instalments are the ledger's monthly totals. If a case has no valid ledger and the parameter sheet flags
    it as image-only, fall back to one instalment per receipt at monthly intervals. Refunds come directly
    from the receipts.
    """
    ledger_checks_df = concat_tables(
        files_df.filter("is_ledger").selectExpr("folder", "true AS passed"),
        errors_df.filter("reason IN ('no_table', 'bad_date')").selectExpr(
            "folder", "false AS passed"
        ),
    )
    ledger_status_df = ledger_checks_df.groupBy("folder").agg(
        F.expr("bool_and(passed) AS has_ledger")
    )
    cases_df = cases_df.select("folder", "in_ded_texto", "data_inicio_ded").join(
        ledger_status_df, "folder", "left"
    )

    ledger_entries_df = (
        compute_monthly_totals(payments_df)
        .join(cases_df.filter("has_ledger"), "folder", "left_semi")
        .selectExpr(
            "folder",
            "'instalment' AS sheet",
            "row_number() OVER (PARTITION BY folder ORDER BY month_end) AS number",
            "month_end AS entry_date",
            "amount",
            "'ledger' AS source",
        )
    )
    numbered_receipts_df = with_row_number(
        receipts_df.filter("fits_layout"),
        ["folder"],
        ["page"],
        "number",
        block=page_block(),
    )
    receipt_entries_df = (
        join_null_safe(numbered_receipts_df, cases_df, ["folder"])
        .withColumn("sheet", F.explode(F.lit(["refund", "instalment"])))
        .filter("sheet = 'refund' OR has_ledger IS NOT TRUE AND in_ded_texto = 'X'")
        .selectExpr(
            "folder",
            "sheet",
            "int(number) AS number",
            """if(sheet = 'refund', receipt_date, last_day(add_months(data_inicio_ded, int(number - 1))))
               AS entry_date""",
            "amount",
            "'receipt' AS source",
        )
    )
    return ledger_entries_df.unionByName(receipt_entries_df)
