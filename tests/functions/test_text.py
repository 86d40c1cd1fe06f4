from pyspark.sql import functions as F

from gleanery.functions import text
from tests.support import assert_column_cases


def test_strip_handles_unicode_whitespace(spark):
    cases = [
        ("\t a b\xa0\N{EM SPACE}\n", "a b"),
        ("\N{ZERO WIDTH SPACE}a", "\N{ZERO WIDTH SPACE}a"),
    ]
    assert_column_cases(spark, text.strip, [*cases, (" ", ""), (None, None)])


def test_words_are_split_on_any_whitespace(spark):
    assert_column_cases(
        spark,
        text.word_count,
        [("", 0), (" \xa0", 0), ("a\xa0b\tc  d ", 4), ("é", 1), (None, None)],
    )
    assert_column_cases(
        spark, text.first_word, [("\xa0Villa\tvia", "Villa"), ("", None)]
    )


def test_split_to_columns_returns_null_for_missing_fields(spark):
    def split_fields(x):
        return F.array(*text.split_to_columns(x, " - ", ["a", "b", "c"]).values())

    assert_column_cases(
        spark,
        split_fields,
        [("1 - 2 - 3 - 4", ["1", "2", "3 - 4"]), ("1 - ", ["1", "", None])],
    )


def test_remove_first_matches_literally(spark):
    cases = [
        ("a.a.a", ".a", "a.a"),
        ("abc", "x", "abc"),
        ("abc", "", "abc"),
        ("abc", None, None),
    ]
    assert_column_cases(spark, text.remove_first, cases, "x string, needle string")


def test_fold_accents_handles_nfc_and_nfd(spark):
    decomposed = "Sa\N{COMBINING TILDE}o"
    assert_column_cases(
        spark,
        text.fold_accents,
        [("Ação", "Acao"), (decomposed, "Sao"), ("øß²", "øß²"), (None, None)],
    )


def test_without_extension_and_slugify(spark):
    assert_column_cases(
        spark, text.without_extension, [("a.b.mp3", "a.b"), ("plain", "plain")]
    )
    cases = [
        ("Rain - Roof, heavy 2", "rain_roof_heavy"),
        ("Wind", "wind"),
        ("a  b_c", "a__b"),
    ]
    assert_column_cases(spark, lambda x: text.slugify(x, 3), cases)


def test_fill_template_supports_columns_and_escaped_braces(spark):
    assert_column_cases(
        spark, lambda _: text.fill_template("{{{x}}} 100%"), [("a{x}", "{a{x}} 100%")]
    )
