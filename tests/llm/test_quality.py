import random
import re
from collections import Counter, defaultdict

from gleanery.llm import jobs
from gleanery.llm.quality import METRIC_COLUMNS, QualityThresholds, assess_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    index_by_key,
    get_physical_plan,
    records,
    read_table_rows,
    write_table,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_reference(spark, small_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "x\r\nx\n \n \nx",
        make_random_text(1, 250_000),
        "b " * 700_000,
    ]
    texts += [
        "".join(rng.choices("ab#é😀 \x1c  \n\x0b", k=rng.randint(0, 400)))
        for _ in range(200)
    ]
    texts += [row["text"] for row in read_table_rows(small_dir, "documents")]
    report_df = jobs.quality_report(
        spark, write_table(tmp_path, "documents", enumerate(texts))
    )
    rows = index_by_key(report_df, "doc_id")
    for doc_id, text in enumerate(texts):
        row, expected = rows[doc_id], reference_metrics(text or "")
        assert [row[name] for name in METRIC_COLUMNS] == expected
        assert row["base_failed"] == (
            expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    menu = make_random_text(100, 60)
    rows = [
        (i, f"{make_random_text(i, 90)}\n\n Page  {i} OF 99\t\n{menu}", "a")
        for i in range(5)
    ]
    rows += [
        (5, f"page 1234 of 7\n{menu.upper()}\n{make_random_text(5, 20)}", "a"),
        (6, f"{menu}\n{make_random_text(6, 20)}", "b"),
    ]
    rows += [(10 + i, make_random_text(7, 80), "a") for i in range(9)]
    rows += [
        (20 + i, f"{make_random_text(20 + i, 80)}\nfooter", None) for i in range(6)
    ]
    rows += [
        (30 + i, f"{make_random_text(30 + i, 80)}\nrare\nrare", "c") for i in range(5)
    ]
    result = index_by_key(assess_quality(documents(spark, rows, SCHEMA)), "doc_id")
    assert (result[0]["removed_lines"], result[0]["clean_text"]) == (
        [2, 3],
        make_random_text(0, 90) + "\n",
    )
    assert (result[5]["removed_lines"], result[5]["base_failed"]) == ([0, 1], False)
    assert [doc_id for doc_id, row in result.items() if not row["kept"]] == [5]
    assert (result[20]["clean_text"], result[20]["removed_chars"]) == (
        make_random_text(20, 80),
        6,
    )
    assert all(
        result[doc_id]["clean_text"] == result[doc_id]["text"] for doc_id in (6, 10, 30)
    )
    lenient_df = assess_quality(
        documents(spark, rows, SCHEMA), limits=QualityThresholds(max_line_share=0.9)
    )
    assert {
        row["doc_id"] for row in records(lenient_df) if row["removed_lines"]
    } == set(range(20, 26))


def test_filter_decisions_match_brute_force_line_counts_per_host(spark):
    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    rng, line_pool, rows, texts_by_host_line = (
        random.Random(2),
        [make_random_text(seed, 15) for seed in range(40)],
        [],
        defaultdict(set),
    )
    for i in range(150):
        shared_lines = [
            f"{rng.choice([str.upper, str.lower])(line)}\t{i}"
            for line in rng.sample(line_pool, rng.randint(1, 6))
        ]
        unique_line = make_random_text(100 + i, rng.randint(5, 70))
        rows.append(
            (
                i,
                "\n".join([*shared_lines, "", unique_line]),
                rng.choice(["a", "a", "b", None]),
            )
        )
    rows += [(200 + i, *rows[0][1:]) for i in range(9)]
    for _, text, host in rows:
        for line in text.split("\n"):
            texts_by_host_line[host, normalize_line(line)].add(text)
    result = records(assess_quality(documents(spark, rows, SCHEMA)))
    for row in result:
        lines = [
            line
            for line in row["text"].split("\n")
            if not line
            or len(texts_by_host_line[row["source"], normalize_line(line)]) <= 5
        ]
        is_mostly_boilerplate = (
            2 * reference_metrics("\n".join(lines))[1] < row["word_chars"]
        )
        assert (row["clean_text"], row["kept"]) == (
            "\n".join(lines),
            not row["base_failed"] and not is_mostly_boilerplate,
        )
    assert (
        min(
            Counter(row["kept"] for row in result if not row["base_failed"])[is_kept]
            for is_kept in (False, True)
        )
        > 15
    )


def test_handles_edge_case_rows(spark):
    valid_texts = [f"{make_random_text(seed, 80)}\nfooter" for seed in range(6)]
    rows = [
        (None if i % 2 else 1, text, None)
        for i, text in enumerate([*valid_texts, *EDGE_CASE_TEXTS])
    ] * 2
    result = records(
        assess_quality(
            with_conflicting_columns(documents(spark, rows, SCHEMA), "kept", "n_words")
        )
    )
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    for row in result:
        expected = (
            (True, 6, row["text"][:-7])
            if row["text"] in valid_texts
            else (False, 0, row["text"])
        )
        assert (row["kept"], row["removed_chars"], row["clean_text"]) == expected
    assert assess_quality(documents(spark, [], SCHEMA)).isEmpty()


def test_selecting_only_filter_decision_does_not_shuffle_text(spark, small_dir):
    decisions_df = assess_quality(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).select("doc_id", "kept")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(decisions_df)
    )
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
