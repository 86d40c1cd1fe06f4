import json
from datetime import date
from decimal import Decimal

import pytest

from gleanery.plans.cases import jobs, sql
from gleanery.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    write_table,
)

JOB_SQL_PAIRS = [
    (jobs.page_extraction_requests, sql.PAGE_REQUESTS),
    (jobs.field_candidates, sql.FIELD_CANDIDATES),
    (jobs.consolidated_fields, sql.CONSOLIDATED_FIELDS),
    (jobs.case_field_summary, sql.CHOSEN_FIELDS),
    (jobs.field_review_requests, sql.REVIEW_PAYLOADS),
    (jobs.filing_facts, sql.FILING_FACTS),
    (jobs.route_case_files, sql.ROUTED_FILES),
    (jobs.transfer_receipts, sql.TRANSFER_RECEIPTS),
    (jobs.ledger_payments, sql.LEDGER_PAYMENTS),
    (jobs.monthly_payments, sql.MONTHLY_PAYMENTS),
    (jobs.case_claims, sql.CLAIM_LINES),
    (jobs.case_errors, sql.CASE_ERRORS),
    (jobs.case_payment_schedule, sql.PAYMENT_SCHEDULE),
]


def receipt(amount, date_text="em 31/01/2020"):
    cells = [[None] * 4 for _ in range(17)]
    cells[11][0], cells[11][3], cells[16][1] = "10:15", amount, date_text
    return cells


def posting(due_date, amount="PG 1.000,10", history="101 - Desconto - parcial"):
    return [due_date, "001", "0,00", "0,00", amount, history]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    # The names, model responses and bank rows are synthetic test data.
    first_response = '\n autor|José\nautor|jose \nautor|Jose\nvalor|R$\nx|y|z\nfoi|sem_informacao\nnota|"ç"\\\t.'
    court_pages = [
        (1, "one\nword", "autor|Ignored"),
        (2, "", None),
        (3, "two\xa0words", "autor|Ignored"),
        (4, "three more words", first_response),
        (4, "three more words", first_response),
        (9000, "a page far later", "autor|Maria\nautor|Maria"),
        (9001, None, "autor|Ignored"),
    ]
    ledger_rows = [
        posting("1/2/2020"),
        posting("29/02/2020", "ilegível", "101"),
        posting("Continua ..."),
        posting("1/3/2020", history="1010 - Outro"),
        ["1/4/2020"],
        None,
    ]
    bank_pages = [
        ("a", "DED 1.pdf", 1, ledger_rows),
        ("a", "ESTORNO b.pdf", 1, [["wrong layout, but not the first file"]]),
        ("a", "ESTORNO a.pdf", 5000, receipt(None, "01/01/1999")),
        ("a", "ESTORNO a.pdf", 2, receipt("R$ 7,00")),
        ("b", "DED scan.pdf", 1, []),
        ("b", "ESTORNO.pdf", 1, receipt("1,00")),
        ("b", "ESTORNO.pdf", 2, receipt("2,00")[:12]),
        ("c", "DED ESTORNO.pdf", 1, [posting("31/02/2020")]),
        ("d", "ded.pdf", 1, [posting("1/2/2020")]),
    ]
    folder = tmp_path_factory.mktemp("cases")
    pages = [("a", "autos.pdf", *page, None) for page in court_pages] + [
        (*key, None, None, cells) for *key, cells in bank_pages
    ]
    write_table(folder, "case_pages", pages)
    filing_pages = [
        (
            1,
            1,
            "autor: Cited; recurso: sem_informacao; estrategia: ; valor_acao: R$ 1,00 and AUTOR:\r\nJosé\nLima;",
        ),
        *[
            (
                1,
                2,
                "so recurso_origem: autor ; autor: \xa0jose  lima ; it ends; autor: Cut",
            )
        ]
        * 2,
        (2, 1, None),
    ]
    write_table(folder, "filing_pages", filing_pages)
    case_params = [
        {"sheet_row": 1, "folder": "a", "in_ded_texto": "X", "dano_moral": 5.0},
        {
            "sheet_row": 2,
            "folder": "b",
            "in_ded_texto": "X",
            "data_inicio_ded": date(2020, 1, 31),
        },
        {"sheet_row": 3, "folder": "b", "outros": 9.0},
        {"sheet_row": 4, "folder": "c", "in_ded_texto": "X"},
        {"sheet_row": 5},
    ]
    return write_table(folder, "case_params", case_params)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_its_sql(spark, request, tables, job, statement):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, statement)


@pytest.mark.parametrize(("count_case_variants", "mentions"), [(False, 2), (True, 3)])
def test_mentions_include_accent_variants_and_optionally_case_variants(
    spark, odd_dir, count_case_variants, mentions
):
    authors_df = jobs.consolidated_fields(spark, odd_dir, count_case_variants).filter(
        "field = 'autor'"
    )
    assert_rows(
        authors_df.select("value", "page_index", "mentions"),
        [("JOSE", 0, mentions), ("MARIA", 1, 2)],
    )


def test_schedule_uses_ledger_or_falls_back_to_receipts(spark, odd_dir, out):
    schedule_df = jobs.case_payment_schedule(spark, odd_dir, out)
    warehouse = Warehouse(spark, out)
    assert_rows(
        warehouse.read("case_instalments").drop("sheet"),
        [
            ("a", 1, date(2020, 2, 29), Decimal("1000.10"), "ledger"),
            ("b", 1, date(2020, 1, 31), Decimal(1), "receipt"),
            ("b", 2, date(2020, 2, 29), Decimal(2), "receipt"),
        ],
    )
    assert_dataframes_equal(
        warehouse.read("case_refunds"), schedule_df.filter("sheet = 'refund'")
    )
    assert warehouse.read("case_summaries").count() == 3 * 7
    reasons = [
        ("b", "no_table"),
        ("c", "bad_date"),
        ("c", "layout"),
        ("d", "no_params"),
    ]
    assert_rows(warehouse.read("case_errors").select("folder", "reason"), reasons)


def test_files_without_errors_are_accepted(spark, odd_dir, out):
    jobs.case_errors(spark, odd_dir, out)
    accepted_df = Warehouse(spark, out).read("accepted_case_files")
    assert_rows(accepted_df.groupBy("folder").count(), [("a", 4), ("b", 1), ("d", 1)])


def test_route_case_files_accepts_custom_routes(spark, odd_dir):
    routed_df = jobs.route_case_files(spark, odd_dir, {"is_court_file": "autos"})
    assert_rows(routed_df.filter("is_court_file"), [("a", "autos.pdf", True, 6, 0)])


def test_model_extraction_runs_page_then_review_model_and_caches_responses(
    spark, odd_dir, out
):
    def fake_page_model(prompts):
        return [
            f"last|{prompt.split()[-1]}\nkind|petição\nchatter" for prompt in prompts
        ]

    def fake_review_model(prompts):
        documents = map(json.loads, prompts)
        return [
            "\n".join(
                f"{c['field']} | {c['value']} | {c['page_index']}" for c in d[::-1]
            )
            for d in documents
        ]

    def run_extraction(page_model, review_model):
        loaders = {
            "load_page_model": lambda: page_model,
            "load_review_model": lambda: review_model,
        }
        return jobs.model_field_extraction(
            spark, odd_dir, out, review_template="{payload}", **loaders
        )

    def unavailable_model(prompts):
        return [None] * len(prompts)

    expected = [
        ("a", "autos.pdf", "last", "LATER", 1),
        ("a", "autos.pdf", "kind", "PETICAO", 0),
    ]
    assert run_extraction(unavailable_model, unavailable_model).isEmpty()
    assert_rows(run_extraction(fake_page_model, fake_review_model), expected)
    assert run_extraction(lambda prompts: 1 / 0, lambda prompts: 1 / 0).count() == 2


def test_filing_facts_selects_most_frequent_value(spark, odd_dir):
    expected = [
        (1, "autor", "JOSE LIMA", 2, 0, 1),
        (1, "recurso_origem", "AUTOR", 1, 1, 0),
    ]
    assert_rows(jobs.filing_facts(spark, odd_dir), expected)
