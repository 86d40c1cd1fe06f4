"""Extract payments from the tables in bank documents: loan ledgers and transfer receipts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import parse_day_first
from gleanery.functions.numbers import find_money
from gleanery.functions.text import extract_group, split_to_columns
from gleanery.operators.relational import join_null_safe
from gleanery.plans.cases.fields import DOCUMENT_KEYS

# Maps each route to a case-sensitive file name substring. A file may match several routes.
ROUTES = {"is_receipt": "ESTORNO", "is_ledger": "DED"}
# Zero-based (row, column) positions of the cells on a transfer receipt.
RECEIPT_CELLS = {"time": (11, 0), "amount": (11, 3), "date": (16, 1)}
# Ledger column positions, the end-of-page marker, and the posting code for payments.
LEDGER_COLUMNS = {"due": 0, "instalment": 1, "posting": 4, "history": 5}
CONTINUATION_MARKER = "Continua ..."
PAYMENT_CODE = "101"


def route_files(pages: DataFrame, routes: Mapping[str, str] = ROUTES) -> DataFrame:
    """Return one row per file with a flag per route and counts of all pages and pages with a table."""
    files = (
        pages.selectExpr(*DOCUMENT_KEYS, "page", "array_size(cells) > 0 AS has_table")
        .distinct()
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.expr("count(*) AS pages"), F.expr("count_if(has_table) AS table_pages"))
    )
    flags = [matches_route(route, routes).alias(route) for route in routes]
    return files.select(*DOCUMENT_KEYS, *flags, "pages", "table_pages")


def matches_route(route: str, routes: Mapping[str, str] = ROUTES) -> Column:
    return F.contains("file_name", F.lit(routes[route]))


def parse_receipts(pages: DataFrame) -> DataFrame:
    """Parse receipt files into one row per page, using the first page's date for every page.

    ``fits_layout`` is true when the file contains all the required cells.
    """
    cell_text = {
        name: f"get(get(cells, {row}), {column})"
        for name, (row, column) in RECEIPT_CELLS.items()
    }
    cell_exists = {
        name: f"coalesce(array_size(get(cells, {row})), 0) > {column}"
        for name, (row, column) in RECEIPT_CELLS.items()
    }
    printed_date = parse_day_first(
        extract_group(F.expr(cell_text["date"]), "[0-9]{2}/[0-9]{2}/[0-9]{4}", 0)
    )
    per_page = (
        pages.filter(matches_route("is_receipt"))
        .select(
            *DOCUMENT_KEYS,
            "page",
            printed_date.alias("printed_date"),
            F.expr(f"{cell_text['time']} AS time_text"),
            find_money(F.expr(cell_text["amount"])).alias("amount"),
            F.expr(f"{cell_exists['amount']} AS has_amount"),
            F.expr(f"{cell_exists['date']} AS has_date"),
        )
        .distinct()
    )
    per_file = per_page.groupBy(*DOCUMENT_KEYS).agg(
        F.expr("min_by(printed_date, page) AS receipt_date"),
        F.expr("bool_and(has_amount) AND min_by(has_date, page) AS fits_layout"),
    )
    return join_null_safe(per_page, per_file, DOCUMENT_KEYS).select(
        *DOCUMENT_KEYS, "page", "receipt_date", "time_text", "amount", "fits_layout"
    )


def parse_ledger_postings(
    pages: DataFrame, posting_code: str = PAYMENT_CODE
) -> DataFrame:
    """Return the ledger rows posted under ``posting_code``, with parsed due dates and amounts."""
    ledger_pages = (
        pages.filter(matches_route("is_ledger"))
        .select(*DOCUMENT_KEYS, "page", "cells")
        .distinct()
    )
    return (
        ledger_pages.selectExpr(
            *DOCUMENT_KEYS, "page", "posexplode(cells) AS (row_index, entry)"
        )
        .selectExpr(
            "*",
            *[
                f"get(entry, {index}) AS {name}"
                for name, index in LEDGER_COLUMNS.items()
            ],
        )
        .withColumns(split_to_columns("history", " - ", ["code", "description"]))
        .filter(
            F.expr(f"due NOT IN ('', '{CONTINUATION_MARKER}')")
            & (F.col("code") == posting_code)
        )
        .select(
            *DOCUMENT_KEYS,
            "page",
            "row_index",
            parse_day_first("due").alias("due_date"),
            "instalment",
            "description",
            find_money("posting").alias("amount"),
        )
    )


def compute_monthly_totals(payments: DataFrame) -> DataFrame:
    """Aggregate dated payments by case and month across all ledgers. Unparseable amounts count as zero."""
    return (
        payments.filter("due_date IS NOT NULL")
        .groupBy("folder", F.expr("last_day(due_date) AS month_end"))
        .agg(
            F.expr("count(*) AS payments"), F.expr("coalesce(sum(amount), 0) AS amount")
        )
    )
