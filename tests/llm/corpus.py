"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import math
import os
import random
import re

from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "é ΟΔΟΣ İstanbul K  \n x  y　\t\u0085 z\x1c\x00\x0b \U0001f600\U0001f9e0 中文，字",
    "it's  we'll\n\n'S <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12,5 ²½",
]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = [
    "_",
    "rest",
    "row",
    "start",
    "end",
    "variant",
    "digest",
    "host",
    "label",
    "sketch",
    "rank",
    "size",
    "a.b",
]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a documents DataFrame. A row given as bare text uses its index as its ID."""
    return frame(
        spark,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
        schema,
    ).coalesce(3)


def with_conflicting_columns(docs_df, *extra_columns):
    return docs_df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def make_random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def embeddings(spark, vectors, partitions=3):
    """Create an embeddings DataFrame with sequential IDs and labels cycling through null, 1 and 2."""
    rows = [
        (i, None if vector is None else list(vector), i % 3 or None)
        for i, vector in enumerate(vectors)
    ]
    return frame(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(partitions)


def make_invalid_vectors(dimensions):
    padding = [0.5] * (dimensions - 1)
    return [
        None,
        [],
        [None, *padding],
        [math.nan, *padding],
        [*padding, math.inf],
        [*padding, -math.inf],
        [1.0, 2.0, *padding],
    ]
