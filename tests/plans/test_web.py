"""Test the web jobs on handwritten pages, and on the sample pages against a pure-Python reference parser."""

import logging
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

import pytest

from gleanery.operators.extraction import First
from gleanery.plans.web import jobs, sql
from gleanery.plans.web.homes import ListingSelectors
from gleanery.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    read_csv_rows,
    read_table_rows,
    write_table,
)


class ReferenceHtmlParser(HTMLParser):
    """Minimal HTML parser for the sample pages. Assumes their records are properly nested."""

    def __init__(self, html):
        super().__init__()
        self.stack = [Element("root")]
        self.feed(html or "")

    def handle_starttag(self, tag, attributes):
        element = SubElement(self.stack[-1], tag, dict(attributes))
        if tag not in ("br", "img", "meta", "source"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.stack) if element.tag == tag
        ]
        del self.stack[depths[-1] if depths else len(self.stack) :]

    def handle_data(self, data):
        SubElement(self.stack[-1], "text").text = data


def select(root, selector):
    matches = [root]
    for tag, _, class_name in (step.partition(".") for step in selector.split()):
        descendants = [
            element
            for parent in matches
            for element in parent.iterfind(f".//{tag or '*'}")
        ]
        matches = [
            element
            for element in descendants
            if not class_name or class_name in element.get("class", "").split()
        ]
    return matches


def text(element):
    return "".join(element.itertext()).strip()


def first(root, selector, attribute=None):
    for element in select(root, selector):
        value = element.get(attribute) if attribute else text(element)
        return value and value.strip()
    return None


def flat(root, selector, attribute=None):
    value = first(root, selector, attribute)
    return value and re.sub("[\n\t]", "", value)


def groups(pattern, value):
    match = re.search(pattern, value or "")
    return match.groups() if match else (None,) * re.compile(pattern).groups


def sample(folder, kind=None, table="web_pages"):
    rows = [
        row
        for row in read_table_rows(folder, table)
        if kind is None or row["kind"] == kind
    ]
    return [(row, ReferenceHtmlParser(row["html"]).stack[0]) for row in rows]


def context(page, *keys):
    return [(page["context"] or {}).get(key) for key in keys]


def parse_sample_lots(folder):
    for page, tree in sample(folder, "auction_lots"):
        if (
            "encerrado" not in (page["final_url"] or "")
            and first(tree, "span.notice") != "Leilão não encontrado!"
        ):
            for lot in (
                lot for lot in select(tree, "ul.lots li") if "data-lot" in lot.attrib
            ):
                title = flat(lot, ".title")
                link = flat(lot, "a.link", "href")
                title_parts = ([] if title is None else title.split(" - ", 2)) + [
                    None
                ] * 3
                details = (
                    flat(lot, "img.photo", "src"),
                    flat(lot, ".status"),
                    flat(lot, ".bid", "title"),
                )
                counts = groups(
                    r"^Visitas: (\d+) \| Lances: (\d+)$", flat(lot, ".counts")
                )
                link = None if link is None else urljoin("https://bids.example/", link)
                yield *groups(r"(\d+)$", title_parts[0]), *title_parts[
                    :3
                ], *details, link, *[n and int(n) for n in counts]


def parse_sample_events(folder):
    for page, tree in sample(folder, "auction_home"):
        for position, event in enumerate(select(tree, "ul.agenda li.auction"), 1):
            name, count = groups(r"^(.+)\s\((\d+)\)$", flat(event, ".segment"))
            id_and_title = *groups(r"(\d+)", flat(event, "a.link", "href")), flat(
                event, ".title"
            )
            status = flat(event, ".status" if select(event, ".status") else ".stauts")
            details = (
                name and name.lower().strip(),
                count and int(count),
                flat(event, ".category"),
                status,
            )
            yield page["page_id"], position, *id_and_title, *details, page["fetched_at"]


def page(page_id, kind, html, url="https://site.example/a/b", **overrides):
    return {
        "page_id": page_id,
        "kind": kind,
        "url": url,
        "fetched_at": datetime(2024, 10, 1),
        "html": html,
    } | overrides


def test_sample_listings(spark, data_dir):
    icon_to_feature = {
        "#size": "surface",
        "#bath": "bathrooms",
        "#stairs": "floor",
        "#planimetry": "rooms",
    }
    expected = set()
    for row, tree in sample(data_dir, "property"):
        page_number = int(parse_qs(urlsplit(row["url"]).query).get("pag", ["1"])[0])
        deal, *location = context(row, "deal", "neighborhood", "drill_down")
        for card in select(tree, "ul.results li.result"):
            if not (first(card, ".card", "id") or "").isdigit():
                continue
            ad_fields = (
                int(first(card, ".card", "id")),
                deal,
                first(card, "a", "title"),
                first(card, "a", "href"),
            )
            for unit in select(card, ".unit") or [card]:
                features = {
                    f.get("data-type"): text(f) for f in select(unit, ".feature")
                }
                if unit is card:
                    features = {
                        icon_to_feature.get(first(f, "use", "xlink:href")): text(f)
                        for f in select(unit, ".feature")[:4]
                    }
                price = first(unit, ".price")
                price = price and re.sub("[€\xa0.]", "", price).strip()
                unit_fields = first(unit, "img", "src"), first(unit, ".title"), price
                expected.add(
                    (
                        *ad_fields,
                        *unit_fields,
                        *map(features.get, icon_to_feature.values()),
                        page_number,
                        *location,
                    )
                )
    assert_rows(
        jobs.load_property_listings(spark, data_dir).drop("datetime_update"), expected
    )


def test_sample_auctions(spark, data_dir, out):
    overview_df = jobs.auction_refresh(spark, data_dir, out)
    events = list(parse_sample_events(data_dir))
    lots = set(parse_sample_lots(data_dir))
    assert_rows(Warehouse(spark, out).read("auction_events"), events)
    assert_rows(Warehouse(spark, out).read("auction_lots"), lots)
    latest_events = {
        event[2]: event
        for event in sorted(events, key=lambda e: (e[-1], e[0], e[1]))
        if event[2]
    }
    lot_counts = Counter(
        auction
        for auction, lot in {(row[0], row[2]) for row in lots}
        if lot is not None
    )
    assert_rows(
        overview_df,
        [
            (*event[2:6], event[-1], lot_counts[key])
            for key, event in latest_events.items()
        ],
    )


def test_sample_calendar(spark, data_dir):
    expected = []
    for row, tree in sample(data_dir, "auction_calendar"):
        table_rows = [
            select(tr, "td") for tr in tree.findall(".//table[@id='calendar']//tr")[1:]
        ]
        for position, (location, day, *_) in enumerate(
            (cells for cells in table_rows if len(cells) > 1), 1
        ):
            link = first(day, "a", "data-url")
            url_parts = urlsplit(link or "")
            url_fields = [*url_parts.path.split("/"), None, None][2], parse_qs(
                url_parts.query
            ).get("auctioneer", [None])[0]
            expected.append(
                (row["page_id"], position, text(location), text(day), link, *url_fields)
            )
    assert_rows(jobs.auction_calendar(spark, data_dir), expected)


def test_sample_offers(spark, data_dir):
    def parse_price(value):
        digits = re.sub(r"R\$|\s|\.", "", value or "")
        return (
            Decimal(digits.replace(",", "."))
            if re.fullmatch(r"\d+(,\d\d?)?", digits)
            else None
        )

    expected = []
    for row, tree in sample(data_dir, "offers"):
        for position, offer in enumerate(select(tree, "li.offer"), 1):
            prices = parse_price(first(offer, "s.previous")), parse_price(
                first(offer, ".current .amount")
            )
            links = first(offer, "a.link", "href"), first(offer, "img.photo", "src")
            expected.append(
                (row["page_id"], position, first(offer, ".title"), *prices, *links)
            )
    assert_rows(jobs.product_offers(spark, data_dir), expected)


def test_sample_symbols(spark, data_dir):
    expected = []
    for row, tree in sample(data_dir, "chord_index"):
        cells = [
            select(tr, "td")[0]
            for tr in select(tree, "table.chords tr")[1:]
            if select(tr, "td")
        ]
        for position, cell in enumerate(cells, 1):
            names = [*map(text, select(cell, "b")), None, None, None][:3]
            aliases = list(map(text, select(cell, "a.alias"))) or None
            expected.append(
                (row["page_id"], position, *context(row, "chord"), *names, aliases)
            )
    assert_rows(jobs.chord_symbol_catalog(spark, data_dir), expected)


def test_sample_list_links(spark, data_dir):
    expected = []
    for row, tree in sample(data_dir, table="pages"):
        for position, item in enumerate(select(tree, "li"), 1):
            href = first(item, "a", "href")
            link = urljoin(row["url"], href)
            expected.append(
                (
                    row["page_id"],
                    position,
                    first(item, "a"),
                    href,
                    link,
                    urlsplit(link).hostname,
                )
            )
    assert_rows(jobs.extract_list_links(spark, data_dir), expected)


def test_chord_page_requests(spark, data_dir):
    assert_matches_sql(
        jobs.chord_page_requests(spark, data_dir), data_dir, sql.CHORD_PAGE_REQUESTS
    )


def test_list_links_accept_custom_selectors(spark, tmp_path):
    html = "<dl><dt><b>x</b><img src=../i.png><dt>y</dl>"
    folder = write_table(
        tmp_path,
        "pages",
        [(1, "https://Host.example/a/b/", html), (2, None, html), (3, "u", None)],
    )
    links_df = jobs.extract_list_links(
        spark, folder, "dt", First("b"), First("img", "src")
    ).filter("position = 1")
    resolved = "https://Host.example/a/i.png", "host.example"
    assert_rows(
        links_df,
        [(1, 1, "x", "../i.png", *resolved), (2, 1, "x", "../i.png", None, None)],
    )


def test_snapshots_accumulate_and_invalid_cards_are_rejected(spark, tmp_path, out):
    icons = enumerate(["size", "size", "lift", "bath", "stairs"])
    features = "".join(
        f"<i class=feature><use xlink:href='#{icon}'></use>{n}</i>" for n, icon in icons
    )
    html = f"<article><p class=card id=7><b class=price>€&nbsp;1.500 </b>{features}</article>"
    html += "<article><p class=card id=ad>"
    page_context = {"deal": "rent", "neighborhood": "North", "drill_down": "Ca' N/1"}
    pages = [
        page(
            page_id,
            "property",
            html,
            "https://homes.example/?x=1&pag=3",
            context=page_context,
        )
        for page_id in (1, 2)
    ]
    folder = write_table(tmp_path, "web_pages", pages)
    selectors = ListingSelectors(card="article")
    for day in (1, 2, 2):
        jobs.load_property_listings(
            spark, folder, out, selectors, datetime(2024, 11, day)
        )
    warehouse = Warehouse(spark, out)
    listing = (
        7,
        "rent",
        None,
        None,
        None,
        None,
        "1500",
        "1",
        "3",
        None,
        None,
        3,
        "North",
        "Ca' N/1",
    )
    assert_rows(
        warehouse.read("raw_listings"),
        [(*listing, datetime(2024, 11, day)) for day in (1, 2)],
    )
    assert_rows(
        warehouse.read("rejected_cards").select("card_id").distinct(), [("ad",)]
    )
    assert [
        len(rows) for rows in read_csv_rows(warehouse, "microzone_listings_csv")
    ] == [1]


def test_microzones_come_from_the_last_breadcrumb_only(spark, tmp_path):
    html = """<ul class=crumbs><li><a class=zone>City</a>
        <li><a class=zone href=/pt/vendita-case/x> X</a><a class=zone>Y</a></ul>"""
    pages = [
        page(1, "property", html),
        page(2, "property", html),
        page(3, "property", html + "<ul class=crumbs><li>"),
    ]
    zones_df = jobs.microzone_links(spark, write_table(tmp_path, "web_pages", pages))
    assert_rows(
        zones_df,
        [(None, "X", "/pt/vendita-case/x", "/affitto-case/x"), (None, "Y", None, None)],
    )


def test_media_manifest_file_names(spark, tmp_path, out):
    html = """<audio id=musicguitarAmslslowowmp3><source src=a.mp3><source src=a.ogg></audio><audio></audio>
        <img src=/charts/sub/Am-x-1.png alt="Am, frets: x 1 frets: 2"><img src=a/b.p-ng><img src=c alt=none>"""
    folder = write_table(
        tmp_path,
        "web_pages",
        [page(1, "chord_media", html, context={"chord": "Am", "tuning": "T"})],
    )
    for _ in range(2):
        media_df = jobs.chord_media_manifest(spark, folder, out)
    assert_rows(
        media_df.drop("page_id", "chord", "tuning"),
        [
            ("audio", 1, "a.mp3", "guitarAmslow", "t_T_guitarAmslslowow.mp3", None),
            ("audio", 2, None, None, None, None),
            (
                "image",
                1,
                "/charts/sub/Am-x-1.png",
                "sub/Amx1",
                "t_T_sub/Amx1.png",
                "x1",
            ),
            ("image", 2, "a/b.p-ng", "b", "t_T_b.png", None),
            ("image", 3, "c", "c", "t_T_c.png", None),
        ],
    )
    # The export is idempotent: the job ran twice, but each audio file is listed once.
    assert sum(map(len, read_csv_rows(Warehouse(spark, out), "chord_audio_csv"))) == 2


def test_page_status_precedence(spark, tmp_path):
    offer = "<li class=offer>"
    notice = "<span class=notice> Leil&atilde;o não encontrado! </span>"
    pages = [
        page(1, "offers", "", final_url="https://guard.example/"),
        page(2, "offers", offer, final_url="https://GUARD.example:443/encerrado"),
        page(
            3,
            "offers",
            notice,
            final_url="https://x.example/encerrado?from=guard.example",
        ),
        page(4, "offers", notice + offer * 2),
        page(
            5, "offers", f"<script>'{offer}'</script><span class=notice></span>{notice}"
        ),
        page(6, "unknown", offer),
        page(7, "offers", offer),
    ]
    status_df = jobs.page_status(spark, write_table(tmp_path, "web_pages", pages)).drop(
        "kind"
    )
    expected_statuses = [
        "failed",
        "blocked",
        "closed",
        "not_found",
        "empty",
        "empty",
        "usable",
    ]
    assert_rows(status_df, zip(range(1, 8), expected_statuses, [0, 1, 0, 2, 0, 0, 1]))


def test_crawl_frontier(spark, tmp_path):
    card = "<ul class=results><li class=result></ul>"
    pager = "<p class=pager><a>1</a><a> 3 </a>"
    pages = [
        page(1, "property", card + pager, "u"),
        page(2, "property", card + pager + "<i class=skip>2</i>", "u"),
        page(3, "property", card + pager, "u?pag=2"),
        page(4, "property", "", "u?pag=3"),
        page(5, "property", pager, "no-cards"),
        page(6, "property", card + pager + "<a>next</a>", "no-number"),
        page(7, "offers", "<li class=next><a href=../c?page=2>"),
        page(8, "offers", "<li class=next><a>"),
    ]
    assert_rows(
        jobs.page_frontier(spark, write_table(tmp_path, "web_pages", pages)),
        [
            ("property", "u?pag=2", 2, True),
            ("property", "u?pag=3", 1, False),
            ("offers", "https://site.example/c?page=2", 1, False),
        ],
    )


def test_auction_refresh_retries_failed_writes_and_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, caplog, reported
):
    baseline = Warehouse(spark, tmp_path / "calm")
    flaky = Warehouse(spark, tmp_path / "disturbed")
    expected_df = jobs.auction_refresh(spark, small_dir, baseline.root)
    tables_to_fail = ["auction_events", "auction_lots", "finished_lot_pages"]
    original_append = Warehouse.append

    def fail_once_per_table(self, name, *args):
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise OSError(f"lost the connection while writing {name}")
        return original_append(self, name, *args)

    monkeypatch.setattr(Warehouse, "append", fail_once_per_table)
    assert_dataframes_equal(
        jobs.auction_refresh(spark, small_dir, flaky.root), expected_df
    )
    assert sum(record.levelno == logging.WARNING for record in caplog.records) == 3
    jobs.auction_refresh(spark, small_dir, flaky.root)
    for table in (
        "raw_auction_events",
        "auction_events",
        "raw_auction_lots",
        "auction_lots",
        "finished_lot_pages",
    ):
        assert_dataframes_equal(
            flaky.read(table).drop("loaded_at"), baseline.read(table).drop("loaded_at")
        )
    assert (
        reported("auction_lots")["clean_rows"] == baseline.read("auction_lots").count()
    )
    exported_rows = [
        row for rows in read_csv_rows(flaky, "auction_list_csv") for row in rows
    ]
    assert len(exported_rows) == reported("auction_events")["raw_rows"]
    assert re.fullmatch(
        r"\d\d/\d\d/2024 \d\d:\d\d:\d\d", exported_rows[0]["fetched_at"]
    )


def test_lots_are_deduplicated_across_batches(spark, data_dir):
    assert_rows(
        jobs.load_auction_lots(spark, data_dir, batches=3),
        set(parse_sample_lots(data_dir)),
    )


def test_lots_are_loaded_even_if_event_load_keeps_failing(
    spark, small_dir, out, monkeypatch
):
    monkeypatch.setattr(jobs, "load_auction_events", lambda *args: 1 / 0)
    with pytest.raises(ExceptionGroup):
        jobs.auction_refresh(spark, small_dir, out)
    assert Warehouse(spark, out).exists("auction_lots")
