"""Job entry points for pages extracted from legal case files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.hooks import Model
from gleanery.plans.cases import calculation, fields, payments, reading
from gleanery.session import run_concurrently, materialize
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_pages")


def page_extraction_requests(
    spark: SparkSession, data_dir: str, template: str = fields.PAGE_PROMPT
) -> DataFrame:
    """Build one model request for each dense page, meaning a page above its court file's median word count."""
    return fields.build_page_requests(_read_pages(spark, data_dir), template)


def field_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored model responses for dense pages into candidate fields and values."""
    return fields.candidates(
        fields.filter_dense_pages(_read_pages(spark, data_dir), carry=["reply"])
    )


def consolidated_fields(
    spark: SparkSession, data_dir: str, count_case_variants: bool = False
) -> DataFrame:
    """Deduplicate spelling variants among each document's candidates and count their mentions."""
    return fields.consolidate_candidates(
        field_candidates(spark, data_dir), count_case_variants
    )


def field_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each document's consolidated candidates into one JSON payload for a final model review."""
    return fields.build_review_payloads(consolidated_fields(spark, data_dir))


def case_field_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the most mentioned value for each field from each court file's stored model responses."""
    warehouse = Warehouse(spark, output_dir)
    consolidated_df = warehouse.replace(
        "consolidated_fields", consolidated_fields(spark, data_dir)
    )
    return warehouse.replace(
        "case_fields", fields.select_most_mentioned_values(consolidated_df)
    )


def filing_facts(
    spark: SparkSession, data_dir: str, names: Sequence[str] = fields.CASE_FIELDS
) -> DataFrame:
    """Extract explicitly labelled fields from each filing, so that only the remaining fields need a model.

    Filings also cite other cases, so each field takes its most frequent value, with ties broken by earliest page.
    """
    document_keys = ["document_id"]
    candidates_df = fields.extract_stated_candidates(
        read_table(spark, data_dir, "filing_pages"), document_keys, names
    )
    return fields.select_most_mentioned_values(
        fields.consolidate_candidates(
            candidates_df, count_case_variants=True, document=document_keys
        ),
        document_keys,
    )


def model_field_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_page_model: Callable[[], Model],
    load_review_model: Callable[[], Model],
    page_template: str = fields.PAGE_PROMPT,
    review_template: str = fields.REVIEW_PROMPT,
    batch_size: int = 16,
) -> DataFrame:
    """Extract candidates from each dense page with one LLM, then select each document's final values with another.

    A model is a callable that takes a list of prompts and returns one response per prompt. Responses are cached,
    so a rerun with the same ``output_dir`` calls the models only for prompts with no stored response.
    """
    pages_df = _read_pages(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return reading.extract_document_fields(
        pages_df,
        warehouse,
        load_page_model,
        load_review_model,
        page_template,
        review_template,
        batch_size,
    )


def route_case_files(
    spark: SparkSession, data_dir: str, routes: Mapping[str, str] = payments.ROUTES
) -> DataFrame:
    """Classify each case file by file name as a receipt, a ledger, both or neither."""
    return payments.route_files(_read_pages(spark, data_dir), routes)


def transfer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, time and amount from fixed cell positions in bank transfer receipts."""
    return payments.parse_receipts(_read_pages(spark, data_dir)).drop("fits_layout")


def ledger_payments(
    spark: SparkSession, data_dir: str, code: str = payments.PAYMENT_CODE
) -> DataFrame:
    """Extract payment postings from loan ledger tables."""
    return payments.parse_ledger_postings(_read_pages(spark, data_dir), code)


def monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each case's ledger payments by month across all its statements."""
    return payments.compute_monthly_totals(ledger_payments(spark, data_dir))


def case_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each case's wide parameter row into the claim lines of its calculation summary."""
    return calculation.build_claim_lines(
        calculation.get_case_parameters(read_table(spark, data_dir, "case_params"))
    )


def _load_bank_documents(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the routed files, the ledger payments, and the receipts from each case's first receipt file."""
    pages_df = _read_pages(spark, data_dir)
    receipts_df = calculation.filter_first_receipt_file(
        payments.parse_receipts(pages_df)
    )
    return [
        payments.route_files(pages_df),
        payments.parse_ledger_postings(pages_df),
        receipts_df,
    ]


def case_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write errors that need manual review to ``case_errors``, and the remaining files to ``accepted_case_files``."""
    warehouse = Warehouse(spark, output_dir)
    files_df, payments_df, receipts_df = _load_bank_documents(spark, data_dir)
    params_df = read_table(spark, data_dir, "case_params")
    errors_df = warehouse.replace(
        "case_errors",
        calculation.find_case_errors(files_df, payments_df, receipts_df, params_df),
    )
    warehouse.write(
        "accepted_case_files",
        files_df.join(errors_df, fields.DOCUMENT_KEYS, "left_anti"),
    )
    return errors_df


def case_payment_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each case's numbered instalments and refunds from its ledgers and receipts.

    ``case_summaries``, ``case_instalments`` and ``case_refunds`` are clustered by folder for fast
    single-case lookups. Unparseable files are recorded in ``case_errors`` and do not block other cases.
    """
    warehouse = Warehouse(spark, output_dir)
    params_df = read_table(spark, data_dir, "case_params")
    input_dfs = [
        calculation.get_case_parameters(params_df),
        *_load_bank_documents(spark, data_dir),
    ]
    cases_df, files_df, payments_df, receipts_df = run_concurrently(
        spark, *[partial(materialize, df) for df in input_dfs]
    )
    errors_df = warehouse.replace(
        "case_errors",
        calculation.find_case_errors(files_df, payments_df, receipts_df, cases_df),
    )
    schedule_df = materialize(
        calculation.build_payment_schedule(
            cases_df, files_df, payments_df, receipts_df, errors_df
        )
    )
    output_tables = {
        "case_summaries": calculation.build_claim_lines(cases_df),
        "case_instalments": schedule_df.filter("sheet = 'instalment'"),
        "case_refunds": schedule_df.filter("sheet = 'refund'"),
    }
    run_concurrently(
        spark,
        *[
            partial(warehouse.write, name, df, cluster_by=["folder"])
            for name, df in output_tables.items()
        ],
    )
    return schedule_df
