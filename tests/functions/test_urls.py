from urllib.parse import quote, urljoin

from gleanery.functions import urls
from tests.support import assert_column_cases


def test_resolve_url_matches_urljoin(spark):
    base = "http://a/b/c/d;p?q"
    links = "g ./g g/ /g //g ?y g?y #s g?y#s ;x . ./ .. ../ ../g ../.. ../../g ../../../g /./g /../g".split()
    links += [
        "",
        "g.",
        "..g",
        "./g/.",
        "g/../h",
        "g?y/../x",
        "g#s/../x",
        "mailto:someone@example.com",
    ]
    cases = [(base, link, urljoin(base, link)) for link in links]
    assert_column_cases(spark, urls.resolve_url, cases, "base string, link string")


def test_resolve_url_normalizes_only_dot_segments(spark):
    cases = [
        ("https://Shop.Example", "é b", "https://Shop.Example/é b"),
        ("https://a/b", "https://X/y/../z//w", "https://X/z//w"),
        ("https://a/b?q#f", "#", "https://a/b?q#"),
        (None, "https://x/", None),
        ("https://a/", None, None),
    ]
    assert_column_cases(spark, urls.resolve_url, cases, "base string, link string")


def test_url_host(spark):
    cases = [
        ("https://me@Guard.Example:8/x", "guard.example"),
        ("//a?b", "a"),
        ("mailto:a@b", None),
    ]
    assert_column_cases(spark, urls.url_host, [*cases, ("/x//y", None), (None, None)])


def test_query_parameter(spark):
    cases = [
        ("/a?xname=1&name=&name=Jo%C3%A3o+S&name=z", "João S"),
        ("/a?name=100%#name=2", "100%"),
        ("/a#?name=1", None),
        ("/a&name=1", None),
    ]
    assert_column_cases(spark, lambda url: urls.query_parameter(url, "name"), cases)


def test_path_segment(spark):
    assert_column_cases(
        spark,
        lambda url: urls.path_segment(url, 2),
        [("/a/12?x=/b", "12"), ("/a?x/y", None), ("/a/", "")],
    )


def test_encode_path(spark):
    paths = ["C#7(b9)", "Am\\C/E", "a b+*~%2F", "AΔ"]
    assert_column_cases(
        spark, urls.encode_path, [(path, quote(path)) for path in paths]
    )
