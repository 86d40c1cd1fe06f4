import json
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.plans.vehicles import jobs, sql
from gleanery.plans.vehicles.catalog import VEHICLE_KEYS
from gleanery.plans.vehicles.prices import PRICE_FIELD_MAP
from gleanery.sources.warehouse import Warehouse
from tests.curves import fit_reference_exponential
from tests.support import (
    assert_matches_sql,
    assert_rows,
    index_by_key,
    get_physical_plan,
    run_sql,
    read_table_rows,
    write_table,
)

JOB_SQL_PAIRS = [
    (jobs.vehicle_catalog, sql.MODEL_YEARS),
    (jobs.vehicle_history_grid, sql.HISTORY_GRID),
    (jobs.vehicle_pending_requests, sql.PENDING_REQUESTS),
    (jobs.vehicle_price_history, sql.PRICE_HISTORY),
    (jobs.vehicle_current_prices, sql.CURRENT_PRICES),
    (jobs.vehicle_prices_in_force, sql.EFFECTIVE_PRICES),
]


def entries(*pairs):
    return [{"Label": label, "Value": value} for value, label in pairs]


def price(price_text, **overrides):
    return json.dumps(
        dict.fromkeys(PRICE_FIELD_MAP, " x ")
        | {"Valor": price_text, "AnoModelo": 32000}
        | overrides
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    months = [
        (9, "janeiro/2001"),
        (310, " julho/2023 "),
        (309, "junho/2023"),
        (311, "agosto/2023"),
        (8, "Maio/2020"),
    ]
    years = entries(
        *[
            (code, "y")
            for code in ("2024-1", "2025-1", "32000-3", "2001-1", "2000-1", "95-1")
        ]
    )
    model_key = ("1", "007", "5")
    # The error bodies and truncated responses are synthetic test data.
    responses = [
        (
            "months",
            None,
            None,
            None,
            None,
            None,
            json.dumps([{"Codigo": c, "Mes": m} for c, m in months] + [{}]),
        ),
        (
            "months",
            None,
            None,
            None,
            None,
            None,
            '[{"Codigo": 1, "Mes": "dezembro/2000"}]',
        ),
        (
            "months",
            None,
            None,
            None,
            None,
            None,
            '[{"Codigo": 999, "Mes": "maio/2023"}, {"Cod',
        ),
        (
            "brands",
            "1",
            "1",
            None,
            None,
            None,
            json.dumps(entries(("007", "Old"), ("8", "Unsold"))),
        ),
        (
            "brands",
            "2",
            "1",
            None,
            None,
            None,
            json.dumps([3, *entries(("007", "Newer"), ("007", "Newest"))]),
        ),
        (
            "brands",
            "2",
            "2",
            None,
            None,
            None,
            json.dumps(entries(("007", "Not a list"))[0]),
        ),
        (
            "models",
            "2",
            "1",
            "007",
            None,
            None,
            json.dumps({"Modelos": entries((5, None), (None, "No code"))}),
        ),
        (
            "models",
            "2",
            "2",
            "007",
            None,
            None,
            json.dumps({"Modelos": entries((5, "Orphan"))}),
        ),
        ("years", "2", *model_key, None, json.dumps(years)),
        ("years", "2", "2", "007", "5", None, json.dumps(years)),
        ("price", "311", *model_key, "2024-1", price("R$ 1.000,00")),
        ("price", "311", *model_key, "2024-1", price("R$ 2.000,5")),
        ("price", "311", *model_key, "2024-1", "<html>503</html>"),
        (
            "price",
            "310",
            *model_key,
            "2024-1",
            '{"codigo":"0","erro":"nadaencontrado"}',
        ),
        ("price", "310", *model_key, "2001-1", price("sob consulta")),
        ("price", "309", *model_key, "32000-3", price("R$ 1,00", Marca=None)),
        ("price", "309", *model_key, "32000-3", None),
        ("price", None, None, None, None, None, price("3")),
    ]
    rows = [
        (response_id, *response, datetime(2023, 9, 1))
        for response_id, response in enumerate(responses)
    ]
    return write_table(tmp_path_factory.mktemp("vehicles"), "vehicle_responses", rows)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_reference_sql(spark, request, tables, job, statement):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, statement)


def test_catalog_writes_table_per_level_and_adds_load_timestamp(
    spark, odd_dir, out, reported
):
    jobs.vehicle_catalog(spark, odd_dir, out, loaded_at=datetime(2023, 10, 1))
    warehouse = Warehouse(spark, out)
    catalog_df = (
        warehouse.read("vehicle_catalog").select("brand", "loaded_at").distinct()
    )
    assert_rows(catalog_df, [("Newest", datetime(2023, 10, 1))])
    assert [
        warehouse.read(f"vehicle_{level}").count()
        for level in ("brands", "models", "years")
    ] == [2, 2, 12]
    assert reported("vehicle_catalog") == {"rows": 6}


def test_history_grid_start_month_per_year_code(spark, odd_dir):
    start_months_df = (
        jobs.vehicle_history_grid(spark, odd_dir)
        .groupBy("year_code")
        .agg(F.min("month"))
    )
    expected = {
        "2024-1": (2023, 6),
        "32000-3": (2001, 1),
        "2001-1": (2000, 12),
        "2000-1": (2001, 1),
    }
    assert_rows(
        start_months_df, [(code, date(*month, 1)) for code, month in expected.items()]
    )


def test_pending_requests_include_failures_and_exclude_not_found(spark, odd_dir):
    pending = index_by_key(
        jobs.vehicle_pending_requests(spark, odd_dir), "year_code", "month_code"
    )
    assert ("2024-1", "310") not in pending and ("2001-1", "310") not in pending
    assert pending["32000-3", "309"]["failed_attempts"] == 2
    assert pending["32000-3", "309"]["request_body"] == (
        '{"codigoTabelaReferencia":309,"codigoMarca":7,"codigoTipoVeiculo":1,"codigoModelo":5,'
        '"anoModelo":32000,"codigoTipoCombustivel":3,"ano":"32000-3","tipoConsulta":"tradicional"}'
    )


def test_price_history_keeps_latest_price_and_quarantines_failures(spark, odd_dir, out):
    history_df = jobs.vehicle_price_history(spark, odd_dir, out)
    assert_rows(
        history_df.select("response_id", "price"),
        [(11, Decimal("2000.5")), (14, None), (17, Decimal(3))],
    )
    assert_rows(
        Warehouse(spark, out).read("vehicle_price_failures").select("response_id"),
        [(12,), (15,), (16,)],
    )


@pytest.fixture
def dated_dir(tmp_path):
    """Write prices for two vehicles: one with null keys and duplicate or unparseable months, one with only two months."""
    prices = [
        (900, "\xa0março de 2020 "),
        (700, "maio de 2021"),
        (760, "maio de 2021"),
        (500, "julho de 2023"),
    ]
    prices += [
        (0, "abril de 2020"),
        (5, "marco de 2019"),
        (5, "Maio de 2019"),
        (5, "maio de 0999"),
        (5, "maio/2019"),
    ]
    responses = [
        *((None, *monthly_price) for monthly_price in prices),
        ("1", 9, "março de 1000"),
        ("1", 8, "julho de 2023"),
    ]
    rows = [
        (
            response_id,
            "price",
            str(response_id),
            *[code] * 4,
            price(str(amount), MesReferencia=month),
            datetime(2023, 9, 1),
        )
        for response_id, (code, amount, month) in enumerate(responses)
    ]
    return write_table(tmp_path, "vehicle_responses", rows)


@pytest.mark.parametrize("tables", ["data_dir", "dated_dir"])
def test_price_trends_match_reference_exponential_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    histories = defaultdict(list)
    for row in run_sql(folder, sql.DATED_PRICES).to_pylist():
        histories[tuple(row[key] for key in VEHICLE_KEYS)].append(
            (row["month"].toordinal(), float(row["price"]))
        )
    trends = index_by_key(jobs.vehicle_price_trends(spark, folder), *VEHICLE_KEYS)
    assert trends and trends.keys() == {
        vehicle for vehicle, points in histories.items() if len(dict(points)) >= 3
    }
    for vehicle, trend in trends.items():
        days, y = np.array(histories[vehicle]).T
        x = (days - days.min()) / 365.25
        (a, b), actual = fit_reference_exponential(x, y), y[x == x.max()].mean()
        fitted = a * np.exp(b * x.max())
        assert (trend["first_month"].toordinal(), trend["points"]) == (
            days.min(),
            len(x),
        )
        assert tuple(trend.values())[6:-1] == pytest.approx(
            (a, b, actual, fitted), rel=1e-8, abs=1e-9
        )
        assert trend["difference"] == pytest.approx(actual - fitted, abs=1e-8 * actual)


def test_pending_requests_are_deduplicated_without_aggregating_grid(
    spark, odd_dir, tmp_path
):
    months = [
        {"Codigo": 309, "Mes": month}
        for month in ("maio/2005", "maio/2023", "maio/2024")
    ]
    duplicate_code_response = {
        "response_id": 99,
        "endpoint": "months",
        "body": json.dumps(months),
    }
    folder = write_table(
        tmp_path,
        "vehicle_responses",
        [*read_table_rows(odd_dir, "vehicle_responses"), duplicate_code_response],
    )
    pending_df = jobs.vehicle_pending_requests(spark, folder)
    assert_matches_sql(pending_df, folder, sql.PENDING_REQUESTS)
    plan_after_explode = get_physical_plan(pending_df).partition("Generate")[0]
    assert not any(
        operator in plan_after_explode for operator in ("Aggregate", "Sort", "Exchange")
    )
