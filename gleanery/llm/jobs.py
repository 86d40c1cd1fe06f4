"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.vectors import all_finite
from gleanery.llm import (
    bpe,
    licences,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    quality,
    quality_model,
    quantization,
    repeats,
    secret_scan,
    toxicity,
    whitening,
)
from gleanery.llm.defaults import EOS_TOKEN_ID, default_tokenizer_path
from gleanery.llm.embeddings import is_valid_vector
from gleanery.llm.frames import set_default_arrow_batch_size, left_join_results
from gleanery.session import materialize_parquet
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse

# Spark config key for the pseudonymization secret. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_SECRET_CONF = "spark.gleanery.pseudonyms.secret"
# Selects the 20% of documents held out for evaluation. No classifier is trained on their labels.
HELD_OUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the token ids and decoded text."""
    tokenized_df = bpe.encode_and_decode(
        _read_documents(spark, data_dir), tokenizer_file or default_tokenizer_path()
    )
    return tokenized_df.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_text_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove spans duplicated from earlier documents, and return removal counts and a digest of the remaining text."""
    return repeats.find_repeats(_read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        _array_size("repeats").alias("n_spans"),
        F.sha2(
            repeats.remove_spans_from_bytes(F.col("text"), F.col("repeats")), 256
        ).alias("kept_sha256"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their spans.

    The key is read from the Spark config ``spark.gleanery.pseudonyms.secret``. If it is unset, the job logs a
    warning and uses an empty key. This is only suitable for testing, as anyone can reverse those pseudonyms.
    """
    if not (key := spark.conf.get(PSEUDONYM_SECRET_CONF, "")):
        logging.getLogger("gleanery").warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_SECRET_CONF
        )
    pseudonymized_df = pseudonyms.pseudonymize(_read_documents(spark, data_dir), key)
    return pseudonymized_df.select(
        "doc_id", "text", _array_size("pii").alias("n_pii"), "pii"
    )


def licence_report(
    spark: SparkSession, data_dir: str, min_dice: float = 0.8
) -> DataFrame:
    """Return the licences whose text appears in each document, and the best match among them."""
    matches_df = licences.find_licences(
        read_table(spark, data_dir, "documents"), min_dice=min_dice
    )
    return matches_df.select("doc_id", "licence", "dice", "licences")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and boilerplate counts, and whether it passes the filters."""
    return quality.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *quality.METRIC_COLUMNS,
        "base_failed",
        "kept",
        _array_size("removed_lines").alias("n_boilerplate_lines"),
        F.col("removed_chars").alias("boilerplate_chars"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each chunk's position and a checksum of its ids."""
    return packing.pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_file or default_tokenizer_path(),
        EOS_TOKEN_ID,
        payload=lambda ids: F.crc32(ids).alias("ids_crc32"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_rows: int = 12_000
) -> DataFrame:
    """Score every document for toxicity. 20% of documents, selected by id, are ``held_out``: their labels are unused.

    The classifier is trained on at most ``max_rows`` labelled documents. ``predicted`` thresholds the score at 0.5,
    and ``flagged`` at the ``threshold`` for the document's language.
    """
    is_held_out = F.expr(HELD_OUT_CONDITION)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return toxicity.assess_toxicity(
        _read_documents(spark, data_dir), train_labels_df, max_rows
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "threshold",
        "flagged",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(
        neighbours.CodeIndex.build(vectors_df), queries_df, k
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate group, and flag the one to keep."""
    similarity_config = near_duplicates.Likeness(shingle_words, min_percent)
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, data_dir), similarity_config
    )


def whitened_components(
    spark: SparkSession,
    data_dir: str,
    components: int = 32,
    scale: int = 64,
    offset: int = 1_000_000,
    model_dir: str | None = None,
) -> DataFrame:
    """Whiten the embeddings, quantized as ``floor(scale * x) + offset``, and return one row per vector and component.

    ``deviation`` is the vector's squared distance from the mean, multiplied by the square of the vector count ``n``.
    It is exact, or null if it overflows a bigint. Vectors with an element outside the bigint range are dropped.
    If ``model_dir`` is set, the model fitted on the quantized vectors is saved there as ``whitening``.
    """
    quantize_expr = f"transform(embedding, x -> try_add(floor({scale:d} * double(x)), {offset:d})) AS embedding"
    in_range = F.expr(
        f"greatest(array_max(embedding), -array_min(embedding)) < {2.0**63 / scale}D"
    )
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        all_finite("embedding") & in_range
    )
    quantized_df = materialize_parquet(
        embeddings_df.selectExpr("vec_id", quantize_expr)
    )
    model = whitening.WhiteningModel.fit(quantized_df, components)
    if model_dir:
        model.save(Warehouse(spark, model_dir), "whitening")
    whitened_df = model.apply(
        whitening.with_exact_deviation(
            quantized_df.filter(is_valid_vector(len(model.mean))), model.count
        )
    )
    exploded_df = whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return exploded_df.select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    parts: int = 8,
    entries: int = 16,
    iterations: int = 6,
    model_dir: str | None = None,
) -> DataFrame:
    """Product-quantize each embedding to one byte per subvector; return its code, error and its label's total error.

    If ``model_dir`` is set, the ``codebooks`` are saved there for decoding these codes and encoding new vectors.
    """
    encoded_df, codebooks = quantization.compress_vectors(
        read_table(spark, data_dir, "embeddings"), parts, entries, iterations
    )
    if model_dir:
        codebooks.save(Warehouse(spark, model_dir), "codebooks")
    encoded_df = materialize_parquet(encoded_df)
    label_errors_df = encoded_df.groupBy("label").agg(
        F.expr("try_sum(error) AS label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return left_join_results(
        encoded_df, label_errors_df, {"label": F.col("label")}
    ).select(
        "vec_id",
        F.expr("lower(hex(code)) AS code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = 20_000,
    threshold: float = 0.3,
    model_dir: str | None = None,
) -> DataFrame:
    """Score document quality with learned rules. 20% of documents, selected by id, are ``held_out`` from training.

    The rules are fitted on at most ``max_rows`` labelled documents. ``predicted`` is 1 if the score is at least
    ``threshold``. If ``model_dir`` is set, the rules are saved there as ``quality_rules``.
    """
    docs_df = _read_documents(spark, data_dir)
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT {HELD_OUT_CONDITION}"
    )
    rules = quality_model.fit_quality_rules(docs_df, train_labels_df, max_rows)
    if model_dir:
        rules.save(Warehouse(spark, model_dir), "quality_rules")
    scored_df = quality_model.score_quality(docs_df, rules)
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents", spread=True)


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")
