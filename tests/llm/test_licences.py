import random
import re
import textwrap
import time
from itertools import pairwise

import pytest

from gleanery.llm import jobs
from gleanery.llm.licence_templates import (
    PROPRIETARY_LICENCE,
    TEMPLATES,
    UNKNOWN_LICENCE,
)
from gleanery.llm.licences import find_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import (
    index_by_key,
    get_physical_plan,
    records,
    read_table_rows,
    write_table,
)


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def extract_bigrams(*texts):
    return {bigram for text in texts for bigram in pairwise(split_words(text))}


TEMPLATE_BIGRAMS = [
    (name, extract_bigrams(text), extract_bigrams(*re.findall(r"(?s)\[(.*?)]", text)))
    for name, text in TEMPLATES
]


def longest_wording(licence):
    return " ".join(
        max(
            (template for name, template in TEMPLATES if name == licence), key=len
        ).split()
    )


def brute_force_best_match(text, min_dice):
    """Return the best (licence, Dice score) over all word spans and all templates whose required bigrams are present."""
    bigrams = list(pairwise(split_words(text)))
    scores = []
    for name, template_bigrams, required_bigrams in TEMPLATE_BIGRAMS:
        for start in range(len(bigrams)) if required_bigrams.issubset(bigrams) else ():
            matched, num_unmatched = set(), 0
            for bigram in bigrams[start:]:
                matched |= {bigram} & template_bigrams
                num_unmatched += bigram not in template_bigrams
                if (
                    dice := 2
                    * len(matched)
                    / (len(template_bigrams) + len(matched) + num_unmatched)
                ) >= min_dice and required_bigrams <= matched:
                    scores.append(
                        (
                            name == PROPRIETARY_LICENCE,
                            name == UNKNOWN_LICENCE,
                            -dice,
                            -len(template_bigrams),
                            name,
                        )
                    )
    return (min(scores)[-1], -min(scores)[2]) if scores else (None, None)


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng, texts = random.Random(2), []
    for _, template in TEMPLATES:
        words, corruption_rate = re.findall(r"[^\W_]+", template), rng.choice(
            [0, 0.05, 0.15, 0.3]
        )
        texts.append(
            " ".join(
                (
                    word
                    if rng.random() > corruption_rate
                    else rng.choice(["", "zz", "the x"])
                )
                for word in words
            )
        )
    # The corrupted licence texts are synthetic. Also embed some of them in random text with random line breaks.
    for seed, text in enumerate(texts[:30] + texts[30::10]):
        words = split_words(
            f"{make_random_text(seed, 30)} {text} {make_random_text(seed + 1, 30)}"
        )
        texts.append("".join(word + rng.choice("     \n") for word in words))
    for row in records(find_licences(documents(spark, texts), min_dice=min_dice)):
        assert (row["licence"], row["dice"]) == brute_force_best_match(
            row["text"], min_dice
        )


def test_detects_multi_paragraph_licence_in_long_text(spark):
    cases = {}
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        # The copyright holder is fictitious, and one variant is deliberately truncated.
        full_text = longest_wording(name).replace(
            "THE COPYRIGHT HOLDER OR", "A MADE-UP NAME OR ITS"
        )
        for licence_text in (full_text, full_text.partition(" HOWEVER")[0]):
            paragraphs = map(
                textwrap.fill, re.split(r" (?=[123]\. |THIS SOFTWARE IS)", licence_text)
            )
            notice = "\n\n".join(
                ["Copyright (c) 2020 A Made-Up Name\nAll rights reserved.", *paragraphs]
            )
            cases[notice] = (
                name,
                f"{make_random_text(1, 300)}\n\n{notice}\n\n{make_random_text(2, 900)}",
            )
    rows_by_text = index_by_key(
        find_licences(
            documents(spark, [*cases, *(text for _, text in cases.values())])
        ),
        "text",
    )
    for notice, (name, text) in cases.items():
        assert rows_by_text[text]["licences"] == [name, "LicenseRef-Proprietary"]
        assert (rows_by_text[text]["licence"], rows_by_text[text]["dice"]) == (
            name,
            rows_by_text[notice]["dice"],
        )


def test_inline_notice_matches_only_its_own_licence(spark):
    prefix, suffix = (
        " ".join(split_words(make_random_text(seed, 300))) for seed in (1, 2)
    )
    cases = {
        f"{prefix} {' '.join(split_words(template))} {suffix}": (name, 1.0, [name])
        for name, template in TEMPLATES
    }
    # Both licence names are fictitious.
    for unknown_notice in (
        "this work is licensed under the Teapot License",
        "SPDX-License-Identifier: Teapot",
    ):
        cases[f"{prefix} {unknown_notice} {suffix}"] = (
            UNKNOWN_LICENCE,
            1.0,
            [UNKNOWN_LICENCE],
        )
    rows = records(find_licences(documents(spark, list(cases))))
    assert {
        row["text"]: (row["licence"], row["dice"], row["licences"]) for row in rows
    } == cases


def test_detects_adjacent_and_repeated_notices(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT"]
    cases = {
        " ".join(map(longest_wording, names)): names,
        "Released under the ISC License.\n" * 5000: ["ISC"],
    }
    assert {
        row["text"]: row["licences"]
        for row in records(find_licences(documents(spark, list(cases))))
    } == cases


def test_distinguishes_similar_licences_regardless_of_line_wrapping(spark):
    licence_by_notice = {
        "This work is licensed under the Creative Commons Attribution-NonCommercial 2.5 License.": "CC-BY-NC-2.5",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 1.0 License.": UNKNOWN_LICENCE,
        "This work is licensed under the terms of the GNU GPL, version 2.": "GPL-2.0",
        "This work is licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "This work is licensed under the Apache License, Version 1.0.": UNKNOWN_LICENCE,
        "SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "It cannot be combined with the Apache License, Version 2.0.": None,
        longest_wording("GPL-2.0").replace(
            "version 2] of the License", "version 1"
        ): "GPL-1.0",
        longest_wording("GPL-2.0")
        .replace("GNU", "GNU Library")
        .replace("program", "library"): "LGPL-2.0",
        longest_wording("GPL-2.0").replace("GNU", "GNU Affero"): UNKNOWN_LICENCE,
    }
    cases = {
        textwrap.fill(text, width): name
        for text, name in licence_by_notice.items()
        for width in range(26, 90, 5)
    }
    for row in records(find_licences(documents(spark, list(cases)))):
        assert (row["licence"], row["licences"]) == (
            name := cases[row["text"]],
            [name] if name else [],
        ), row["text"]


def test_processes_megabyte_documents_within_time_limit(spark):
    def make_notices(*names):
        # The copyright holders are fictitious.
        licence_texts = [textwrap.fill(longest_wording(name)) for name in names] * (
            1020 // len(names)
        )
        return "\n\n".join(
            f"Part {i}\nCopyright (c) 2020 Nobody {i}\n{text}"
            for i, text in enumerate(licence_texts)
        )

    cases = [
        ["BSD-3-Clause"],
        [
            "Apache-2.0",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-4-Clause",
            "GPL-3.0",
            "MIT",
        ],
    ]
    result_df = find_licences(
        documents(spark, [make_notices(*names) for names in cases])
    )
    start_time = time.monotonic()
    assert [
        (len(row["text"]) > 10**6, row["licences"]) for row in records(result_df)
    ] == [(True, expected) for expected in cases]
    assert time.monotonic() - start_time < 60


def test_detects_embedded_licences_and_handles_edge_cases(spark):
    mit_text = max((template for name, template in TEMPLATES if name == "MIT"), key=len)
    header = textwrap.indent(
        f"Copyright (c) 2020 A Made-Up Name\n{textwrap.fill(' '.join(mit_text.split()))}",
        "# ",
    )
    cases = {
        f"{header}\n#\n{make_random_text(1, 900)}": ["MIT"],
        f"{make_random_text(2, 90)}. RELEASED UNDER THE MIT LICENCE! {make_random_text(3, 90)}": [
            "MIT"
        ],
        f"{make_random_text(4, 200_000)}\nLicensed under CC BY-NC 4.0.\nCopyright 1999 Nobody, all rights reserved": [
            "CC-BY-NC-4.0",
            "LicenseRef-Proprietary",
        ],
        "You need a license to fish here, and some rights are reserved for residents.": [],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    docs_df = with_conflicting_columns(
        documents(spark, [*cases, (None, ""), (None, "")]), "dice", "licences"
    )
    rows = records(find_licences(docs_df))
    assert len(rows) == len(cases) + 2 and preserves_conflicting_columns(rows)
    assert {row["text"]: row["licences"] for row in rows} == cases


def test_breaks_ties_by_licence_name(spark):
    result_df = find_licences(
        documents(spark, ["Free for all"]),
        [("b", "free for all"), ("a", "Free, for all!")],
    )
    assert result_df.select("licence", "dice", "licences").first() == ("a", 1.0, ["a"])


def test_licence_report_on_sample_data(spark, data_dir):
    rows_by_id = index_by_key(jobs.licence_report(spark, data_dir), "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        has_notice = re.search(
            "(?im)^.{0,20}(licensed|released) under |^All rights reserved", doc["text"]
        )
        assert bool(rows_by_id[doc["doc_id"]]["licence"]) == bool(has_notice)


def test_physical_plan_has_no_shuffle_or_python_udf(spark, tmp_path):
    result_df = find_licences(
        spark.read.parquet(
            f"{write_table(tmp_path, 'documents', [])}/documents.parquet"
        )
    )
    assert result_df.isEmpty() and not re.search(
        "Python|Arrow|Exchange", get_physical_plan(result_df)
    )
