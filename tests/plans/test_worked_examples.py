"""Test jobs on small synthetic tables with hand-computed results, as a check independent of our reference SQL."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from gleanery.plans.cases import jobs as cases
from gleanery.plans.cohorts import jobs as cohorts
from gleanery.plans.labels import jobs as labels
from gleanery.plans.retail import jobs as retail
from gleanery.plans.sales import jobs as sales
from gleanery.plans.scores import jobs as scores
from tests.support import assert_rows, write_table

CUSTOMER_SCHEMA = (
    "c_custkey bigint, c_nationkey int, c_acctbal double, c_mktsegment string"
)
ORDER_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderpriority string, o_orderdate timestamp_ntz, o_totalprice double"


def write_order_lines(folder, *orders):
    lines = [
        (n, "1/1/2024", 1, *sale)
        for n, order in enumerate(orders)
        for sale in order.items()
    ]
    write_table(folder, "products", [(1, "beer"), (2, "beer"), (3, "soda")])
    return write_table(folder, "order_lines", lines)


def write_daily_sales(folder, *periods):
    rows = [
        (start + timedelta(n), 1, "x", float(x))
        for start, amounts in periods
        for n, x in enumerate(amounts)
    ]
    return write_table(folder, "department_sales", rows)


def test_item_roles(spark, tmp_path):
    folder = write_order_lines(
        tmp_path, {1: "9", 2: "1"}, {1: "6", 2: "1", 4: "3"}, {3: "2", None: "1"}
    )
    medians = 0.5, 0.4835
    expected = [
        (1, "beer", 0.6667, 0.75, *medians, "DESTINATION"),
        (2, "beer", 0.6667, 0.1, *medians, "TRAFFIC DRIVER"),
        (3, "soda", 0.3333, 0.667, *medians, "VALUE DRIVER"),
        (4, None, 0.3333, 0.3, *medians, "COMPLEMENTARY"),
    ]
    assert_rows(retail.item_roles(spark, folder), expected)


def test_category_affinity_and_edge_scaling(spark, tmp_path):
    folder = write_order_lines(
        tmp_path, *map(dict.fromkeys, [(1, 2), (1, 3), (1, 2, 3), (None,)])
    )
    expected = [("beer", "soda", 2, 3, 2, 6, 0.3333, 0.6667, 0.3333, 2.0003)]
    expected += [("soda", "beer", 2, 2, 3, 6, 0.3333, 1.0, 0.5, 2.0)]
    assert_rows(retail.category_affinity(spark, folder), expected)
    # Products 1, 2 and 3 appear in 4, 3 and 3 of 11 pairs, so the lifts are 11/6, 11/6 and 11/9.
    high_lift = (11 / 6, 6 / 11, 1.0, 3 * math.log(17 / 6))
    low_lift = (11 / 9, 9 / 11, 0.0, 3 * math.log(20 / 9))
    edges = [
        (1, 2, 0, 1, *high_lift),
        (1, 3, 0, 2, *high_lift),
        (2, 3, 1, 2, *low_lift),
    ]
    assert_rows(retail.affinity_edge_scaling(spark, folder), edges, 1e-8)


def test_daily_sales_series(spark, tmp_path):
    folder = write_daily_sales(
        tmp_path, (date(2023, 12, 28), [10]), (date(2023, 12, 30), [20, 50, 999])
    )
    expected = [(28, 10.0, 10.0), (29, 0.0, 20.0), (30, 20.0, 20.0), (31, 50.0, 20.0)]
    expected = [
        (1, date(2023, 12, day), amount, cleaned, False)
        for day, amount, cleaned in expected
    ]
    expected += [
        (1, date(2024, 1, 1) + timedelta(days=n), 0.0, 0.0, True) for n in range(366)
    ]
    assert_rows(sales.daily_sales_series(spark, folder), expected)


def test_event_weights_round_half_to_even(spark, tmp_path):
    folder = write_daily_sales(tmp_path, (date(2023, 12, 23), [10, 30, 50, 999]))
    assert_rows(
        sales.event_weights(spark, folder),
        [(1, "pre_christmas", 2, 20.0, 1), (1, "christmas", 1, 50.0, 2)],
    )
    expected = [
        (1, date(2023, 12, day), score)
        for day, score in [(23, 1), (24, 1), (25, 2), (26, 0)]
    ]
    assert_rows(sales.learned_event_scores(spark, folder), expected)


def test_sales_outliers(spark, tmp_path):
    # P10 is 1, P25 2.5, P75 7.5 and P90 9, so the outlier threshold is 22.5 and the inlier upper bound is 19.5.
    outliers_df = sales.sales_outliers(
        spark, write_daily_sales(tmp_path, (date(2023, 1, 1), [*range(10), 32.5]))
    )
    expected = [(float(x), False, 0.0, float(x), x > 0) for x in range(10)] + [
        (32.5, True, 2.0, 4.5, False)
    ]
    assert_rows(outliers_df.drop("department_id", "day"), expected)


def test_forecast_errors_and_residuals(spark, tmp_path):
    folder = write_daily_sales(
        tmp_path, (date(2022, 1, 1), [10, 20, 30]), (date(2022, 12, 31), [8, 24, 37])
    )
    expected = [(1, 2022, 1, 2.0, 4.0, 2.0, 0.25, 0.25, None)]
    expected += [
        (1, 2023, 2, 5.5, 32.5, math.sqrt(32.5), (4 / 24 + 7 / 37) / 2, 0.1803, 7.125)
    ]
    assert_rows(sales.forecast_error_metrics(spark, folder), expected)
    expected = [
        (1, date(2022, 12, 30), 3.0, True, 0.0, 0.0, 3.0, 0.0),
        (1, date(2022, 12, 31), -2.0, False, -5.0, -5.0, 31 / 12, 5 / math.sqrt(12)),
        (
            1,
            date(2023, 1, 1),
            4.0,
            False,
            6.0,
            11.0,
            32 / 12,
            math.sqrt((26 - 16 / 12) / 11),
        ),
    ]
    assert_rows(
        sales.residual_series(spark, folder).filter(
            "day BETWEEN '2022-12-30' AND '2023-01-01'"
        ),
        expected,
    )


def test_monthly_error_report(spark, tmp_path):
    # Only 31 January and 1 February 2023 have both a baseline (364-day lag) and a residual (30-day lag minus 394-day lag).
    periods = {
        (2022, 1, 2): [1, 2],
        (2022, 2, 1): [8, 10],
        (2023, 1, 1): [2, 6],
        (2023, 1, 31): [10, 20],
    }
    folder = write_daily_sales(
        tmp_path, *((date(*start), amounts) for start, amounts in periods.items())
    )
    summary = 0.35, 0.3 / math.sqrt(2), 0.2, 0.2 / math.sqrt(2), 0.15, 0.2, 0.25
    expected = [(1, date(2023, 1, 1), 10.0, 8.0, 1.0, 9.0, 0.2, 0.1, *summary)]
    expected += [(1, date(2023, 2, 1), 20.0, 10.0, 4.0, 14.0, 0.5, 0.3, *summary)]
    assert_rows(sales.monthly_error_report(spark, folder), expected)


def test_cohort_rates_and_per_capita_ranking(spark, tmp_path):
    customers = [
        (1, 0, 5e3, "A"),
        (2, 0, 9e3, "A"),
        (3, 1, 4999.99, "A"),
        (4, 2, math.nan, "A"),
        (5, 2, 6e3, None),
    ]
    write_table(tmp_path, "customer", customers, CUSTOMER_SCHEMA)
    urgent_orders = [
        (order, customer, "1-URGENT")
        for order, customer in [(1, 1), (2, 1), (3, 3), (4, 4), (5, 99)]
    ]
    write_table(
        tmp_path,
        "orders",
        [*urgent_orders, (6, 2, None), (7, 5, "5-LOW")],
        ORDER_SCHEMA,
    )
    line_items = [(1, "R"), (1, "R"), (6, "R"), (3, "R"), (3, "N"), (5, "R")]
    write_table(
        tmp_path, "lineitem", line_items, "l_orderkey bigint, l_returnflag string"
    )
    folder = write_table(
        tmp_path, "nation", enumerate("WXYZ"), "n_nationkey int, n_name string"
    )
    assert_rows(
        cohorts.cohort_rates(spark, folder),
        [("A", 3, 2, 200 / 3, 2, 1, 50.0), (None, 1, 0, 0.0, 1, 0, 0.0)],
    )
    expected = [
        (1, 0, "W", 3, 2, 150.0),
        (2, 1, "X", 1, 1, 100.0),
        (3, 2, "Y", 0, 2, 0.0),
    ]
    assert_rows(cohorts.per_capita_ranking(spark, folder), expected)


def test_cumulative_gap_handles_very_large_prices(spark, tmp_path):
    prices = [
        (1, "1-URGENT", 1500),
        (1, "5-LOW", 500),
        (2, "5-LOW", 1e17),
        (3, "1-URGENT", 0.25),
        (3, "5-LOW", 1),
    ]
    rows = [
        (0, 0, priority, datetime(2024, 1, day), float(price))
        for day, priority, price in prices
    ]
    totals = Decimal("1500.25"), Decimal(10**17 + 501)
    expected = [
        (
            date(2024, 1, 3),
            Decimal("0.25"),
            Decimal(1),
            *totals,
            totals[0] - totals[1],
            "5-LOW",
        )
    ]
    assert_rows(
        cohorts.cumulative_gap(
            spark, write_table(tmp_path, "orders", rows, ORDER_SCHEMA)
        ),
        expected,
    )


def test_labels_from_small_catalog(spark, tmp_path):
    catalog = [
        (1, "Gm", "EADGBE", "musicguitarGmslow1mp3", "Gmslow1"),
        (2, "C#", "EADGBE", "musicguitarGmslow1mp3", "Gmslow1"),
        (3, "Gm", "DADGBE", "musicguitarGmfast2mp3", "Gmfast2DADGBE"),
        (4, None, "EADGBE", "musicguitarAslow3mp3", "Aslow3"),
    ]
    write_table(tmp_path, "chord_catalog", catalog)
    file_names = [
        "t_EADGBE_guitarGmslow1.mp3",
        "t_DADGBE_guitarGmfast2DADGBE.mp3",
        "t_EADGBE_guitarAslow3.mp3",
        "guitar",
    ]
    clips = [(n, "chords", name) for n, name in enumerate(file_names)]
    folder = write_table(
        tmp_path,
        "audio_clips",
        [*clips, (8, "mixed", "x_guitarGmstrum"), (9, "mixed", "noise")],
    )
    expected = [(0, "EADGBE", "Gmslow1", "Gm", 2), (1, "DADGBE", "Gmfast2", "Gm", 1)]
    expected += [(2, "EADGBE", "Aslow3", None, 0), (3, None, None, None, 0)]
    assert_rows(labels.label_clips(spark, folder).drop("file_name"), expected)
    assert_rows(
        labels.recover_labels(spark, folder),
        [(8, "Gm", "Gm", 2, False), (9, None, None, 0, False)],
    )
    expected = [
        (1, "Gm", 1, "G", 1),
        (2, "C#", 0, "C", 0),
        (3, "Gm", 1, "G", 1),
        (4, None, -1, None, -1),
    ]
    assert_rows(labels.label_dictionary(spark, folder), expected)
    assert_rows(
        labels.repeated_recordings(spark, folder).drop("audio_id"),
        [(1, "Gm", 2, True), (2, "C#", 2, True)],
    )


def test_top_tones_and_confusion_matrix(spark, tmp_path):
    logits = [math.log(weight) for weight in (1, 4, 1, 1, 1, 1, 1)]
    rows = [
        (1, sec, datetime(2024, 6, 1), tone, logits)
        for sec, tone in [(0, "B"), (0, "B"), (1, "A"), (2, "N")]
    ]
    rows += [
        (1, 3, datetime(2024, 6, 1), "A", [0.0] * 7),
        (1, 4, datetime(2024, 6, 1), "A", [9.0]),
    ]
    folder = write_table(tmp_path, "segment_scores", rows)
    expected = [
        (1, 0, rank, tone, 40.0 if tone == "B" else 10.0)
        for rank, tone in enumerate("BACDE", 1)
    ]
    assert_rows(scores.top_tones(spark, folder).filter("sec IN (0, 4)"), expected, 1e-5)
    observed = {
        ("A", "A"): (1, 0.5, 0.5),
        ("A", "B"): (1, 0.5, 0.5),
        ("B", "B"): (1, 1.0, 0.0),
    }
    defaults = {"A": (0, 0.0, 0.5), "B": (0, 0.0, 0.0)}
    expected = [
        (a, p, *observed.get((a, p), defaults.get(a, (0, None, None))))
        for a in "ABCDEFG"
        for p in "ABCDEFG"
    ]
    assert_rows(scores.confusion_table(spark, folder), expected)


def test_case_field_summary_and_review_requests(spark, tmp_path):
    # The model responses are synthetic test data.
    responses = [
        "autor|Short",
        "autor|Short",
        "autor|Ana\nvalor|R$ 5\nautor|José",
        "autor|Jose\nvalor|sem_informacao",
    ]
    pages = [
        ("f", "a.pdf", n, "word " * n, response)
        for n, response in enumerate(responses, 1)
    ]
    folder = write_table(tmp_path, "case_pages", pages)
    expected = [
        ("f", "a.pdf", "autor", "JOSE", 2, 0, 1),
        ("f", "a.pdf", "valor", "5", 1, 0, 0),
    ]
    assert_rows(cases.case_field_summary(spark, folder), expected)
    payload = (
        '[{"field":"autor","value":"ANA","page_index":0,"mentions":1},'
        '{"field":"autor","value":"JOSE","page_index":0,"mentions":2},'
        '{"field":"valor","value":"5","page_index":0,"mentions":1}]'
    )
    assert_rows(
        cases.field_review_requests(spark, folder), [("f", "a.pdf", 3, 2, payload)]
    )
