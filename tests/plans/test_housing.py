from collections import defaultdict
from datetime import datetime

import pytest

from gleanery.plans.housing import jobs, sql
from gleanery.plans.web.jobs import load_property_listings
from gleanery.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    read_csv_rows,
    index_by_key,
    records,
    run_sql,
    read_table_rows,
    write_table,
)

JOB_SQL_PAIRS = [
    (jobs.clean_listings, sql.CLEAN_LISTINGS),
    (jobs.gross_yield, sql.GROSS_YIELD),
    (jobs.banded_yield, sql.BANDED_YIELD),
    (jobs.comparable_rents, sql.COMPARABLE_RENTS),
    (jobs.export_listing_sheets, sql.CHUNK_INDEX),
]


def ad(
    project_id,
    deal,
    price,
    surface,
    ads_title="Loft via Uno",
    area="North",
    zone="N1",
    month=9,
    **overrides,
):
    ad_fields = {
        "project_id": project_id,
        "deal": deal,
        "price": price,
        "surface": surface,
        "ads_title": ads_title,
    }
    crawl_fields = {
        "neighborhood": area,
        "drill_down": zone,
        "page": 1,
        "datetime_update": datetime(2024, month, 1),
    }
    return ad_fields | crawl_fields | overrides


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    ads = [
        ad(1, "sale", "999.000", "50 m²", month=4),
        ad(1, "sale", "100.000", "50 m²"),
        ad(1, "sale", "100.000", "50 m²"),
        ad(1, "sale", "da 200.001,00", "1.040 m²", title="\xa0LOFT grande"),
        ad(1, "rent", "500/mese", "40 m²", month=5, title="nan"),
        ad(2, "sale", "1", "8 m²", "Loft ALL'ASTA"),
        ad(3, "sale", "su richiesta", "70 m²"),
        ad(4, "sale", "90.000", "0 m²", "Villa", zone="N2 "),
        ad(5, "sale", "80.000", None, None, title="Villa"),
        ad(6, "rent", "700", "60 m²", "Villa", zone="None"),
        ad(7, "sale", "0", "30 m²", area="South", zone="S1"),
        ad(8, "rent", "300", "30 m²", area="South", zone="S1"),
        ad(9, "sale", "1.001", "200 m²", zone="N3"),
        ad(10, "sale", "9" * 16, "75 m²", "Attico"),
        ad(11, "sale", "120.000", "75 m²", "Attico"),
        ad(12, "swap", "5", "5"),
    ]
    return write_table(tmp_path_factory.mktemp("housing"), "listing_snapshots", ads)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_its_sql(spark, request, tables, job, statement):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, statement)


def test_gross_yield_matches_hand_computed_values(spark, odd_dir):
    yields = index_by_key(
        jobs.gross_yield(spark, odd_dir), "microzone", "property_type"
    )
    assert list(yields["N1", "loft"].values())[3:] == [1, 1, 150000.5, 6000.0, 0.04]
    assert list(yields[None, "villa"].values())[3:] == [None] * 5
    assert yields["S1", "loft"]["gross_yield"] is None


def test_group_without_rentals_gets_imputed_rent_and_null_count(spark, odd_dir):
    row = index_by_key(
        jobs.banded_yield(spark, odd_dir), "microzone", "property_type", "band"
    )["N3", "loft", "Q4"]
    assert (row["price_m2"], row["yearly_rent_m2"], row["rent_ads"]) == (
        5.01,
        150.0,
        None,
    )


def test_sales_and_rentals_are_written_to_separate_tables(spark, odd_dir, out):
    listings_df = jobs.clean_listings(spark, odd_dir, out)
    for deal in ("sale", "rent"):
        assert_dataframes_equal(
            Warehouse(spark, out).read(f"{deal}_listings"),
            listings_df.filter(f"deal = '{deal}'"),
        )


def test_approximate_quantiles_are_within_rank_tolerance(spark, large_dir):
    groups = defaultdict(list)
    for row in run_sql(large_dir, sql.LISTING_VALUES).to_pylist():
        groups[row["deal"], row["neighborhood"], row["measure"]].append(row["value"])
    estimates = index_by_key(
        jobs.approx_listing_quantiles(spark, large_dir),
        "deal",
        "neighborhood",
        "measure",
    )
    assert {key: row["n"] for key, row in estimates.items()} == {
        key: len(v) for key, v in groups.items()
    }
    for key, values in groups.items():
        for percentile in (25, 50, 75, 99):
            estimate = estimates[key][f"p{percentile}"]
            assert estimate in values
            assert 100 * sum(value < estimate for value in values) <= (
                percentile + 1
            ) * len(values)
            assert 100 * sum(value <= estimate for value in values) >= (
                percentile - 1
            ) * len(values)


def test_exported_sheets_match_index(spark, small_dir, out):
    index = records(
        jobs.export_listing_sheets(spark, small_dir, out, sheet_rows=40).filter(
            "max_rows = 40"
        )
    )
    sheets = read_csv_rows(Warehouse(spark, out), "listing_sheets")
    actual = [
        (len(rows), int(rows[0]["project_id"]), int(rows[-1]["project_id"]))
        for rows in sheets
    ]
    assert sorted(actual) == sorted(
        (r["row_count"], r["first_project_id"], r["last_project_id"]) for r in index
    )
    assert sum(map(len, sheets)) == len(
        run_sql(small_dir, "SELECT DISTINCT * FROM listing_snapshots")
    )


def test_comparable_rents_accepts_custom_bounds(spark, tmp_path):
    rentals = [
        ad(i, "rent", str(100 * i), f"{surface} m²")
        for i, surface in enumerate([40, 41, 61, 62, 10**14], 1)
    ]
    folder = write_table(
        tmp_path, "listing_snapshots", [ad(9, "sale", "0", "51 m²"), *rentals]
    )
    columns = [
        "surface_from",
        "surface_to",
        "comparables",
        "min_rent",
        "max_rent",
        "mean_rent",
        "estimated_yield",
    ]
    assert_rows(
        jobs.comparable_rents(spark, folder).select(*columns),
        [(41, 61, 2, 200, 300, 250.0, None)],
    )
    unbounded_df = jobs.comparable_rents(
        spark, folder, "surface + 10.5", str(2**63 - 1)
    )
    assert_rows(
        unbounded_df.select(*columns), [(62, 2**63 - 1, 2, 400, 500, 450.0, None)]
    )


def test_yield_refresh_reports_changes_and_is_idempotent(
    spark, data_dir, tmp_path, out
):
    new_rows = records(
        load_property_listings(spark, data_dir, loaded_at=jobs.NEXT_LOAD_TIME)
    )
    combined_dir = write_table(
        tmp_path / "both",
        "listing_snapshots",
        read_table_rows(data_dir, "listing_snapshots") + new_rows,
    )
    previous_yields = {
        tuple(row.values())[:3]: row["gross_yield"]
        for row in run_sql(data_dir, sql.GROSS_YIELD).to_pylist()
    }
    ads_by_group = defaultdict(set)
    new_ads = {(row["deal"], row["project_id"]) for row in new_rows}
    for row in run_sql(combined_dir, sql.CLEAN_LISTINGS).to_pylist():
        if row["amount"] is not None and (
            row["deal"] == "rent" or row["in_auction"] is False
        ):
            ads_by_group[
                row["neighborhood"], row["microzone"], row["property_type"]
            ].add((row["deal"], row["project_id"]))
    expected = []
    for row in map(
        tuple, map(dict.values, run_sql(combined_dir, sql.GROSS_YIELD).to_pylist())
    ):
        key = row[:3]
        previous = previous_yields.get(row[:3])
        change = None if None in (row[-1], previous) else round(row[-1] - previous, 4)
        expected.append(
            (
                *row,
                previous,
                change,
                None if None in key else len(ads_by_group[key] & new_ads),
            )
        )
    assert any(row[-2] for row in expected)
    for _ in range(2):
        assert_rows(jobs.property_yield_refresh(spark, data_dir, out), expected)
    read_table = Warehouse(spark, out).read
    assert read_table("raw_listings").count() == len(
        read_table_rows(combined_dir, "listing_snapshots")
    )
    assert_matches_sql(
        read_table("sale_listings").union(read_table("rent_listings")),
        combined_dir,
        sql.CLEAN_LISTINGS,
    )
    assert_matches_sql(read_table("banded_yield"), combined_dir, sql.BANDED_YIELD)
