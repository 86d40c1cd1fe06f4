"""All credentials in this file are fake test data."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gleanery.llm import jobs
from gleanery.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    redact_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import (
    index_by_key,
    get_physical_plan,
    records,
    read_table_rows,
    write_table,
)

RANDOM_KEY = "q7Zk2Lx9Rt4Vb8Nw1Hs6Jd3Fg5Ym0Cp"


def reference_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_report_matches_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "abc",
        "AKIA",
        "0123ABCD",
        "deadbeef",
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "😀 token=abcdef " * 20_000,
        "a" * 300_000,
    ]
    texts += [
        "".join(rng.choices(fragments, [2, 2, 1, 1, 4, 2, 1, 2, 3, 6, 9, 1, 1], k=80))
        for _ in range(200)
    ]
    texts += [row["text"] for row in read_table_rows(small_dir, "documents")]
    rows = index_by_key(
        jobs.secret_report(spark, write_table(tmp_path, "documents", enumerate(texts))),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        row, expected = rows[doc_id], reference_pattern_matches(text or "")
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in row["spans"].split(",") if span and "entropy" not in span
        ] == expected


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_flags_high_entropy_runs_not_covered_by_other_spans(spark):
    rng = random.Random(5)
    alphabets = [
        *(char_class.alphabet for char_class in CHARACTER_CLASSES),
        "0123456789abcdef",
        "abcDEF",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ_",
    ]

    def make_fragment():
        run = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(5, 45)))
        return run + rng.choice([*"  é😀", "", " token="])

    rows = records(
        find_secrets(
            documents(
                spark, ["".join(make_fragment() for _ in range(12)) for _ in range(80)]
            )
        )
    )
    entropy_span_count = 0
    for row in rows:
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in (
                span.split(":") for span in reference_pattern_matches(row["text"])
            )
        ]
        for kind, alphabet, window_size, min_bits in CHARACTER_CLASSES:
            for run in re.finditer(f"[{re.escape(alphabet)}]+", row["text"]):
                is_high_entropy = any(
                    entropy(run[0][i:][:window_size]) > min_bits - 1e-9
                    for i in range(len(run[0]) - window_size + 1)
                )
                if is_high_entropy and not any(
                    re.fullmatch(pattern, run[0]) for pattern in ALLOW_LIST[:3]
                ):
                    spans.append((kind, *run.span()))
        spans.sort(key=lambda span: span[1])
        expected = [
            span
            for i, span in enumerate(spans)
            if "entropy" not in span[0] or all(span[2] > prev[2] for prev in spans[:i])
        ]
        assert [tuple(span.values()) for span in row["secrets"]] == expected
        entropy_span_count += sum("entropy" in kind for kind, _, _ in expected)
    assert entropy_span_count > 100


@pytest.mark.parametrize(
    "entry", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, entry):
    rng = random.Random(4)
    runs = [
        "".join(
            rng.choices(entry.alphabet[: rng.randint(1, 70)], k=rng.randint(15, 90))
        )
        for _ in range(60)
    ]
    peaks_df = documents(spark, runs).select(
        "text", peak_entropy(F.col("text"), entry.alphabet, entry.window)
    )
    for run, peak in peaks_df.collect():
        windows = [
            run[start : start + entry.window]
            for start in range(len(run) - entry.window + 1)
        ]
        assert peak == pytest.approx(max(map(entropy, windows), default=None), abs=1e-8)


def test_detects_and_redacts_secrets(spark):
    cases = {
        f"é😀 {RANDOM_KEY}.": (["entropy_base64"], "é😀 [REDACTED]."),
        f"{'x1' * 248}{RANDOM_KEY}{'x1' * 300} diluted": (
            ["entropy_base64"],
            "[REDACTED] diluted",
        ),
        "id 9F3A61C07BE4D285A1C94E7B end": (["entropy_hex"], "id [REDACTED] end"),
        f"token={RANDOM_KEY}": (["assign"], "[REDACTED]"),
        f"{'😀' * 255}secret: {'0f' * 300}\n{'é' * 600}": (
            ["assign", "hex"],
            f"{'😀' * 255}[REDACTED]\n{'é' * 600}",
        ),
        "b token=abcdef " * 3000: (["assign"] * 3000, "b [REDACTED] " * 3000),
    }
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "123e4567-e89b-42d3-a456-9f0c4174b8d0",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    cases |= {
        text: ([], text) for text in [*EDGE_CASE_TEXTS, *non_secrets, "xY1" * 1_000_000]
    }
    docs = with_conflicting_columns(
        documents(spark, [*cases, (None, ""), (None, "")]), "secrets"
    )
    rows = records(
        find_secrets(docs).withColumn(
            "safe", redact_spans(F.col("text"), F.col("secrets"))
        )
    )
    assert len(rows) == len(cases) + 2 and preserves_conflicting_columns(rows)
    assert {
        row["text"]: ([span["kind"] for span in row["secrets"]], row["safe"])
        for row in rows
    } == cases


def test_allow_list_applies_only_to_entropy_findings(spark):
    docs = documents(spark, ["TheQuickBrownFoxJumpsOverLazyDogs", "password=example"])
    for allow_list, expected in (((), [1, 1]), ((".*",), [0, 1])):
        assert [
            len(row["secrets"])
            for row in records(find_secrets(docs, allow_list=allow_list))
        ] == expected


def test_plan_has_no_shuffle_or_python_udfs(spark, tmp_path):
    secrets_df = find_secrets(
        spark.read.parquet(
            f"{write_table(tmp_path, 'documents', [])}/documents.parquet"
        )
    )
    assert secrets_df.isEmpty() and not re.search(
        "Python|Arrow|Exchange", get_physical_plan(secrets_df)
    )
