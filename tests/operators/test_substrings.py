import random

from gleanery.operators.substrings import substring_join
from tests.support import assert_rows, frame, get_physical_plan


def test_substring_join_matches_brute_force_for_10k_patterns(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab%_. É́\U0001f3b8", k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    substrings = [
        text[rng.randint(0, 20) :][: rng.randint(0, 30)]
        for text in rng.choices(texts, k=5000)
    ]
    patterns = [*substrings, *(pattern + rng.choice("ab") for pattern in substrings)]
    files_df = frame(spark, enumerate([*texts, None]), "id int, name string")
    joined_df = substring_join(
        files_df,
        ["id"],
        "name",
        frame(spark, [(p,) for p in [*patterns, None]], "p string"),
        "p",
    )
    assert_rows(
        joined_df,
        [
            (i, p)
            for p in set(patterns) - {""}
            for i, text in enumerate(texts)
            if p in text
        ],
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_substring_join_avoids_cross_product_for_patterns_with_common_prefix(spark):
    files_df = spark.range(50_000).selectExpr(
        "id", "'the_recording_' || id || '.mp3' AS name"
    )
    patterns_df = spark.range(0, 100_000, 2).selectExpr(
        "'recording_' || id || '.' AS p"
    )
    assert substring_join(files_df, ["id"], "name", patterns_df, "p").count() == 25_000
    assert substring_join(files_df, ["id"], "name", patterns_df.limit(0), "p").isEmpty()
