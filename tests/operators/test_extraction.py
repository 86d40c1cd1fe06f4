import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.operators.elements import parse_page_elements
from gleanery.operators.extraction import Count, Each, First, extract, extract_records
from gleanery.operators.markup import Page, parse_attributes
from tests.support import assert_rows, frame, index_by_key

# All pages are synthetic, and many are intentionally malformed.
# Each case is (HTML, CSS selector, text of the elements a browser would match).
CASES = [
    ("<ul><li>a<li>b</ul>c", "li", ["a", "b"]),
    ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", "li", ["abc", "b", "d"]),
    ("<ul><li><div>a<li>b</ul>", "li", ["a", "b"]),
    ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
    ("<DIV CLASS='new  Price'>a</div><div class=Price-x>b</div>", "div.Price", ["a"]),
    (
        "<script>'<li>x</li>'</script><!-- <li>y --><style><li></style><li>z",
        "li",
        ["z"],
    ),
    (
        "<title><li>x</title><textarea><li>y</textarea><template><li>t</template>",
        "li",
        [],
    ),
    ("<li>a &amp; b&nbsp;&#x27;&atilde &bogus;", "li", ["a & b\xa0'ã &bogus;"]),
    (
        "<li>a<script>b</script>&#" + "9" * 5000 + ";",
        "li",
        ["a\N{REPLACEMENT CHARACTER}"],
    ),
    ("<li>1 < 2 <3\r\nx", "li", ["1 < 2 <3\nx"]),
    ('<li>a</li><li class="cut', "li", ["a"]),
    ("<li>a<!-- cut <li>b", "li", ["a"]),
    ('<li title="a > b">c', "li", ["c"]),
    ("<div>a</span>b</div>c", "div", ["ab"]),
    ("<span>a<div>b</span>c</div>d", "span", ["abcd"]),
    ("<div/>a<br/>b<img>c", "div", ["abc"]),
    ("<svg><use/><use/>a</svg>", "svg > use", ["", ""]),
    ("<table><tr><td>a<td>b<tr><th>c</table>d", "tr", ["ab", "c"]),
    ("<table><td>a</table>", "table > tbody > tr > td", ["a"]),
    ("<table><tr><td>a<table><tr><td>b</table>c<td>d</table>", "td", ["abc", "b", "d"]),
    ("<tr><td>a</td></tr>", "td", []),
    ("<ul><li><a>a<li>b</ul>", "li a", ["a", "b"]),
    ("<a>a<a>b</a>c", "a", ["a", "b"]),
    ("<b>a<i>b</b>c</i>d", "i", ["b", "c"]),
    ("<table><tr><td><b>a<td>b</table>", "b", ["a"]),
    ("<h1>a</h2>b", "h1", ["a"]),
    ("<dl><dt>a<dd>b<dt>c</dl>", "dt", ["a", "c"]),
    ("<p id=x data-lot>a<p id=y data-lot=2>b<p>c", "p[data-lot]", ["a", "b"]),
    ("<p id=x data-lot>a<p id=y data-lot=2>b", "#y[data-lot='2']", ["b"]),
    ("<div><div><p>a</div></div>", "div p", ["a"]),
    ("<li><a href=/x>one<div>two</a>three</div>", "a", ["one", "two"]),
    ("<b>1<i>2<p>3</b>4</p>5", "i", ["2", "345"]),
    (
        "<table id=calendar><a href=/x>promo</a><tr><td>a</table>",
        "table#calendar a",
        [],
    ),
    ("<div><table><tr><td>a</td>b<p>c<tr><td>d</table></div>", "div", ["bcad"]),
    ("<table><b><tr><td>a</td></tr>b</table>c", "b", ["", "b", "c"]),
    (
        '<script><!-- document.write("<script></script><li>x</li>") --></script><li>real</li>',
        "li",
        ["real"],
    ),
    (
        "<script><!-- </script><li>a<script><!--><script></script><li>b",
        "li",
        ["a", "b"],
    ),
    ("<image src=a.png>", "img[src]", [""]),
    ('<li class="offer\xa0x">a<li class="x\toffer">b', "li.offer", ["b"]),
    ("<p><b class=a><b class=b><b class=c><b class=d>x</p>y", "b", [*"xxxx", *"yyyy"]),
    ("<p><b id=a x><b X ID='a'><b id=a x><b id=a x>x</p>y", "b", [*"xxxx", *"yyy"]),
]


def get_element_text(page, element):
    return "".join(page.texts[element.text_start : element.text_end])


def test_html_parsing_matches_browser_behavior(spark):
    pages_df = frame(
        spark,
        [(index, case[0]) for index, case in enumerate(CASES)],
        "id int, html string",
    )
    fields = {f"case_{index}": Each(case[1]) for index, case in enumerate(CASES)}
    texts_by_id = {
        row["id"]: row[f"case_{row['id']}"]
        for row in extract(pages_df, fields).collect()
    }
    assert [
        (html, selector, texts_by_id[index])
        for index, (html, selector, _) in enumerate(CASES)
    ] == CASES


def test_parse_attributes():
    anchor = Page(
        "<a HREF=/x/?a=1&copy=2&amp;b&notes href=other title='&quot;&#65;&copy x' hidden>"
    ).elements[1]
    values = [
        parse_attributes(anchor.source).get(name)
        for name in ("href", "title", "hidden", "absent")
    ]
    assert values == ["/x/?a=1&copy=2&b&notes", '"A© x', "", None]


def test_extract_records_keeps_position_and_returns_null_for_missing_fields(spark):
    pages = [(1, "<li><a href=' x '> a </a><a>b</a><li><i></i>"), (2, None), (3, "")]
    fields = {
        "text": First("a"),
        "href": First("a", "href", trim=False),
        "links": Count("a"),
    }
    records_df = extract_records(
        frame(spark, pages, "id int, html string"), "li", fields
    )
    assert_rows(records_df, [(1, 1, "a", " x ", 2), (1, 2, None, None, 0)])


@pytest.mark.parametrize("selector", ["li:first-child", "a, b", "a + b", ""])
def test_unsupported_selectors_fail_before_the_job_starts(spark, selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        extract(frame(spark, [], "html string"), {"x": First(selector)})


def test_parse_page_elements_returns_element_and_text_arrays(spark):
    pages_df = frame(spark, [("a<p id=x lang=en>b<br></p>c",)], "html string")
    (page,) = parse_page_elements(pages_df, attributes={"id"}).collect()
    assert page["_elements"] == [
        ("", {}, 0, 3, 0, 3),
        ("p", {"id": "x"}, 0, 3, 1, 2),
        ("br", {}, 1, 3, 2, 2),
    ]
    assert page["_texts"] == ["a", "b", "c"]


def test_selectors_match_reference_ancestor_traversal(spark):
    def matches(element, tokens):
        *prefix, tag = tokens
        if element.tag != tag or not prefix:
            return element.tag == tag
        if prefix[-1] == ">":
            return matches(element.parent, prefix[:-1])
        while element.index:
            if matches(element := element.parent, prefix):
                return True
        return False

    rng = random.Random(1)
    tags = ["<div>", "<ul>", "<span>", "</div>", "</ul>", "</span>"]
    sources = ["".join(f"{rng.choice(tags)}{i}" for i in range(40)) for _ in range(150)]
    selectors = [
        "div span",
        "div > span",
        "ul div > span",
        "ul > div span",
        "div div div",
        "ul > ul span > div",
    ]
    fields = {
        f"found_{index}": Each("ul", Each(selector))
        for index, selector in enumerate(selectors)
    }
    rows = index_by_key(
        extract(
            frame(spark, enumerate(sources), "id int, html string").coalesce(2), fields
        ),
        "id",
    )
    for page_id, page in enumerate(map(Page, sources)):
        scopes = [
            page.elements[e.index + 1 : e.end] for e in page.elements if e.tag == "ul"
        ]
        for name, selector in zip(fields, selectors):
            expected = [
                [
                    get_element_text(page, e)
                    for e in scope
                    if matches(e, selector.split())
                ]
                for scope in scopes
            ]
            assert rows[page_id][name] == expected


def test_deep_and_wide_pages_are_matched_in_linear_time(spark):
    pages_df = frame(
        spark, [("<div>" * 50_000 + "<p><b>x</b>" * 50_000,)], "html string"
    )
    start_time = time.monotonic()
    result_df = extract(
        pages_df, {"nested": Count("div div"), "texts": Each("div > p", First("div b"))}
    )
    assert_rows(result_df, [(49_999, ["x"] * 50_000)])
    assert time.monotonic() - start_time < 60


def test_deep_nesting_does_not_hit_recursion_limit():
    page = Page("<span>" * 20_000 + "x")
    assert get_element_text(page, page.elements[1]) == "x"


@pytest.mark.parametrize(
    "parts",
    [
        ["<span>", "</div>"],
        ["<p><button>", "<span>", "</p></i>"],
        ["<div>", "<li></li>"],
        ["<b>", "<div>", "</b>"],
        ["<i><b>", "<table>", "x</b>"],
    ],
    ids="".join,
)
def test_parses_one_megabyte_of_unbalanced_tags_within_time_limit(parts):
    start_time = time.process_time()
    page = Page(
        "".join(part * (1_000_000 // len("".join(parts))) for part in parts) + "end"
    )
    assert (
        get_element_text(page, page.root).endswith("end")
        and time.process_time() - start_time < 20
    )


TAGS = "a b p li ul div table tr td tbody svg script h1 br body select option".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "x",
    "<",
    "<!--",
    "-->",
    "<a b='",
    "&",
]


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_element_ranges_stay_in_bounds_for_arbitrary_markup(html):
    page = Page(html)
    for element in page.elements[1:]:
        assert element.parent.index < element.index < element.end <= len(page.elements)
        assert get_element_text(page, element) in get_element_text(page, page.root)
