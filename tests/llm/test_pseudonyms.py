"""Tests for PII pseudonymization. All personal data and keys in this file are synthetic."""

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address, IPv6Address

import pytest

from gleanery.llm import jobs
from gleanery.llm.pseudonyms import KeyedPermutation, pseudonymize
from gleanery.session import setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import (
    assert_dataframes_equal,
    index_by_key,
    records,
    read_table_rows,
)

VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "123 45 6789": "ssn",
    "192.0.2.33": "ip",
    "192.000.002.033": "ip",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "1850-01-01": "date",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "02/29/2024": "date",
    "+1 (212) 555-0100": "phone",
    "212-555-0100": "phone",
    "+44 20 7946 0958": "phone",
    "Zoë.Doe+7@mail.example.com": "email",
    "zoë.doe+7@mail.example.com": "email",
}
NON_PII_TEXT = """2023-02-29 0000-01-01 666-12-3456 300.1.1.1 1.2.3.4.5 3.1415926535897 DE00370400440532013000 a@b +1 2,
    1700000000001 1700000000004 1700000000000001 9780306406157 9fe4111111111111111ab2 face::add 2024:10:05"""


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    return (
        sum(
            int(c)
            for i, d in enumerate(reversed(extract_digits(text)))
            for c in str(int(d) * (1 + i % 2))
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("size", [2, 3, 10, 64, 257, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [
        KeyedPermutation("k").of_number("d", number, size) for number in range(size)
    ]
    assert sorted(permuted) == list(range(size)) and all(
        before != after for before, after in enumerate(permuted)
    )
    assert [
        KeyedPermutation("k", inverse=True).of_number("d", number, size)
        for number in permuted
    ] == list(range(size))


@pytest.mark.parametrize(("size", "half"), [(10, 2), (64, 3), (700, 5)])
def test_permutation_matches_reference_feistel_network(size, half):
    def round_function(round_index, value):
        message = f"d|{size}|{round_index}|{value}".encode()
        key = hashlib.sha256(b"k").digest()
        return hashlib.blake2b(message, key=key).digest()[-1] % 2**half

    table = [divmod(number, 2**half) for number in range(4**half)]
    for round_index in range(10):
        table = [
            (right, left ^ round_function(round_index, right)) for left, right in table
        ]
    positions = table = [right * 2**half + left for left, right in table]
    while max(positions[:size]) >= size:
        positions = [
            position if position < size else table[position] for position in positions
        ]
    order = sorted(range(size), key=positions.__getitem__)
    assert [
        KeyedPermutation("k").of_number("d", number, size) for number in order
    ] == order[1:] + order[:1]


def test_date_pseudonyms_are_consistent_across_unambiguous_formats(spark):
    def format_date_variants(day):
        formats = ["%Y/%m/%d", "%d/%m/%Y"] + ["%m/%d/%Y"] * (
            day.day > 12 or day.day == day.month
        )
        return " ".join(
            day.strftime(fmt.replace("/", separator))
            for separator in "-/."
            for fmt in formats
        )

    dates = [date(2019, 12, 1) + timedelta(offset) for offset in range(400)] + [
        date.max
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, list(map(format_date_variants, dates))),
        "k",
        era=range(2020, 2030),
    )
    texts = [row["text"] for row in records(pseudonymized_df)]
    pseudonymized_dates = [date.fromisoformat(text[:10]) for text in texts]
    assert texts == list(map(format_date_variants, pseudonymized_dates)) and len(
        set(pseudonymized_dates)
    ) == len(dates)
    assert all(
        new != old and new.year // 10 == old.year // 10
        for old, new in zip(dates, pseudonymized_dates)
    )


def test_detects_pii_adjacent_to_letters_and_after_context_keyword(spark):
    values = "4111111111111111", "212-555-0100", "jo@example.org"
    templates = ["{} {} {}", "卡号{}，电话{}。邮箱{}是", "card_{} tel{}x12 <{}>"]
    texts = [
        *(template.format(*values) for template in templates),
        "Account no. 1700000000001",
    ]
    plain_row, *embedded_rows, keyword_row = records(
        pseudonymize(documents(spark, texts), "k")
    )
    assert len(plain_row["pii"]) == 3 and keyword_row["pii"] == [
        {"kind": "account", "start": 12, "end": 25}
    ]
    assert [row["text"] for row in embedded_rows] == [
        template.format(*plain_row["text"].split()) for template in templates[1:]
    ]


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    pseudonyms = {}
    docs_df = documents(spark, [f"😀 {value}." for value in VALUES])
    for row, (value, kind) in zip(
        records(pseudonymize(docs_df, "k")), VALUES.items(), strict=True
    ):
        assert row["pii"] == [{"kind": kind, "start": 2, "end": 2 + len(value)}]
        pseudonyms[value] = row["text"][2:-1]
        assert pseudonyms[value] != value and re.sub(
            r"\w", "x", pseudonyms[value]
        ) == re.sub(r"\w", "x", value)
    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in VALUES.items()
        if kind == "card"
    )
    assert not passes_luhn(pseudonyms["4111111111111112"])
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.33"])
    assert [
        str(int(octet)) for octet in pseudonyms["192.000.002.033"].split(".")
    ] == pseudonyms["192.0.2.33"].split(".")
    assert IPv6Address(pseudonyms["2001:db8::8a2e:370:7334"]) == IPv6Address(
        pseudonyms["2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    )
    assert (
        extract_digits(pseudonyms["123 45 6789"])
        == extract_digits(pseudonyms["123-45-6789"])
        and "1700" <= pseudonyms["1850-01-01"] < "1900"
    )
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0100"]) == "1" + extract_digits(
        pseudonyms["212-555-0100"]
    )
    assert datetime.strptime(
        pseudonyms["29/02/2024"], "%d/%m/%Y"
    ).date() == date.fromisoformat(pseudonyms["2024-02-29"])
    assert (
        pseudonyms["Zoë.Doe+7@mail.example.com"].lower()
        == pseudonyms["zoë.doe+7@mail.example.com"]
    )


def test_inverse_restores_text_only_with_same_key(spark):
    docs_df = documents(
        spark,
        [
            ", ".join(VALUES),
            f"{'x' * 500}@example.org {'1' * 200_000} {'a.' * 200_000} 192.0.2.1",
        ],
    )
    pseudonymized_df = pseudonymize(docs_df, "k")
    assert_dataframes_equal(
        pseudonymize(pseudonymized_df, "k", inverse=True).drop("pii"), docs_df
    )
    assert (
        pseudonymize(pseudonymized_df, "other", inverse=True)
        .join(docs_df, "text")
        .isEmpty()
    )


def test_edge_case_rows_and_invalid_values_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, NON_PII_TEXT]
    rows = records(
        pseudonymize(
            with_conflicting_columns(
                documents(spark, [(None, t) for t in texts * 2]), "pii"
            ),
            "k",
        )
    )
    assert [(row["text"], row["pii"]) for row in rows] == [
        (text, []) for text in texts * 2
    ]
    assert (
        preserves_conflicting_columns(rows)
        and pseudonymize(documents(spark, []), "k").isEmpty()
    )


def test_filters_by_pii_kind_and_adjusts_offsets_for_zero_padded_dates(spark):
    (row,) = records(
        pseudonymize(
            documents(spark, ["1.2.2003 192.0.2.1 2003-02-01T10:00"]), "k", ["date"]
        )
    )
    assert [(span["start"], span["end"]) for span in row["pii"]] == [(0, 10), (21, 31)]
    assert " 192.0.2.1 " in row["text"]
    with pytest.raises(ValueError, match="shoe size"):
        pseudonymize(documents(spark, []), "k", ["shoe size"])


def test_replaces_all_pii_in_sample_data(spark, data_dir):
    with setting(spark, jobs.PSEUDONYM_SECRET_CONF, "k"):
        rows_by_id = index_by_key(jobs.pseudonymized_texts(spark, data_dir), "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        pii_values = re.findall(
            r"\b\d{16}\b|\S+@[\w.]+\w|\(\d{3}\) 555-\d{4}|\b\d+\.\d+\.\d+\.\d+\b",
            doc["text"],
        )
        text = rows_by_id[doc["doc_id"]]["text"]
        assert not any(value in text for value in pii_values) and (
            pii_values or text == doc["text"]
        )
