"""Extract fields from court files with caller-supplied language models: per page, then per document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gleanery.functions.numbers import parse_integer
from gleanery.functions.text import fill_template, strip
from gleanery.operators.hooks import Model, batch_predict
from gleanery.operators.relational import keep_first
from gleanery.plans.cases import fields
from gleanery.plans.cases.fields import DOCUMENT_KEYS
from gleanery.session import materialize, get_shuffle_partitions
from gleanery.sources.warehouse import Warehouse


def extract_document_fields(
    pages: DataFrame,
    warehouse: Warehouse,
    load_page_model: Callable[[], Model],
    load_review_model: Callable[[], Model],
    page_template: str = fields.PAGE_PROMPT,
    review_template: str = fields.REVIEW_PROMPT,
    batch_size: int = 16,
) -> DataFrame:
    """Return one value per document and field.

    The page model extracts candidates from text-dense pages, and the review model selects among them.
    """
    requests = fields.build_page_requests(pages, page_template).drop("page_text")
    responses = query_model_cached(
        warehouse, "page_replies", requests, load_page_model, batch_size
    )
    consolidated = warehouse.replace(
        "model_candidates", fields.consolidate_candidates(fields.candidates(responses))
    )
    prompt = fill_template(review_template).alias("prompt")
    requests = fields.build_review_payloads(consolidated).select(*DOCUMENT_KEYS, prompt)
    responses = query_model_cached(
        warehouse, "review_replies", requests, load_review_model, batch_size
    )
    return warehouse.replace("model_fields", parse_reviewed_values(responses))


def query_model_cached(
    warehouse: Warehouse,
    cache_table: str,
    requests: DataFrame,
    load_model: Callable[[], Model],
    batch_size: int,
) -> DataFrame:
    """Replace each request's ``prompt`` with the model's ``reply``.

    Model calls are slow and costly, so replies are cached in ``cache_table``, keyed by prompt hash.
    Duplicate prompts are sent once, and later runs send only prompts that are new or got a null reply.
    """
    requests = materialize(requests.selectExpr("*", "sha2(prompt, 256) AS digest"))
    cache_misses = warehouse.missing(
        cache_table, requests.select("digest", "prompt").distinct(), ["digest"]
    )
    cache_misses = cache_misses.repartition(
        get_shuffle_partitions(cache_misses), "digest"
    )
    predictions = batch_predict(
        cache_misses, "prompt", load_model, "reply", "string", batch_size
    )
    replies = warehouse.append(
        cache_table, predictions.select("digest", "reply").filter("reply IS NOT NULL")
    )
    return requests.join(replies, "digest", "left").drop("digest", "prompt")


def parse_reviewed_values(review_responses: DataFrame) -> DataFrame:
    """Parse the ``field | value | page_index`` lines of each document's review, keeping the first per field."""
    lines = fields.parse_reply_lines(
        review_responses, ["field", "value", "page_index"]
    ).withColumns(
        {
            "field": strip("field"),
            "value": strip("value"),
            "page_index": parse_integer(strip("page_index")),
        }
    )
    return keep_first(lines, [*DOCUMENT_KEYS, "field"], ["line_index"]).drop(
        "line_index"
    )
