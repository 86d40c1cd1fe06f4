"""Extract chord symbols, audio files and fingering charts from the pages of a guitar chord site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import SPACE_PATTERN, remove
from gleanery.functions.urls import encode_path
from gleanery.operators.extraction import Each, First, extract, explode_records

CHORD_BASE_URL = "https://frets.example/chord/guitar/"
# Guitar tunings in the site's notation. The first is standard tuning, the site's default.
TUNINGS = ("EADGBE", "DADGBE", "DsGsCsFsAsDs", "DGCFAD")
INDEX_ROW_SELECTOR = "table.chords tr"


def extract_chord_symbols(pages_df: DataFrame) -> DataFrame:
    """Extract one row per chord from the index tables, with its symbol, name, family and alternate symbols."""
    cell_fields = {"bold": Each("b"), "aliases": Each("a.alias")}
    page_fields = {
        "chords": Each(INDEX_ROW_SELECTOR, {"cells": Each("td", cell_fields)})
    }
    data_rows = F.expr(
        "filter(chords, (chord, index) -> index > 0 AND size(chord.cells) > 0)"
    )
    tables_df = extract(
        pages_df.selectExpr("page_id", "context.chord AS tone", "html"), page_fields
    )
    return explode_records(
        tables_df.withColumn("chords", data_rows), "chords"
    ).selectExpr(
        "page_id",
        "position",
        "tone",
        "get(cells[0].bold, 0) AS chord",
        "get(cells[0].bold, 1) AS chord_name",
        "get(cells[0].bold, 2) AS chord_family",
        "if(size(cells[0].aliases) > 0, cells[0].aliases, NULL) AS alternate_symbols",
    )


def extract_chord_media(pages_df: DataFrame) -> DataFrame:
    """Extract one row per audio file or chart, with its output file name.

    ``media_id`` omits the playing style, so all recordings of a fingering share the same ID.
    """
    page_fields = {
        "sounds": Each(
            "audio",
            {"link": First("source", "src", False), "label": First(None, "id", False)},
        ),
        "charts": Each(
            "img",
            {"link": First(None, "src", False), "label": First(None, "alt", False)},
        ),
    }
    media_df = extract(
        pages_df.select("page_id", "context.chord", "context.tuning", "html"),
        page_fields,
    ).selectExpr(
        "page_id",
        "chord",
        "tuning",
        "stack(2, 'audio', sounds, 'image', charts) AS (media, items)",
    )
    is_audio = F.expr("media = 'audio'")
    chart_id = F.expr(
        "replace(replace(element_at(split(link, '/', 3), -1), '-'), '.png')"
    )
    base_name = F.when(
        is_audio, F.concat(remove("label", "music|mp3"), F.lit(".mp3"))
    ).otherwise(F.concat(chart_id, F.lit(".png")))
    return explode_records(media_df, "items").select(
        "page_id",
        "media",
        "position",
        "chord",
        "tuning",
        "link",
        F.when(is_audio, remove("label", "music|fast|strum|slow|mp3"))
        .otherwise(chart_id)
        .alias("media_id"),
        F.concat(F.lit("t_"), "tuning", F.lit("_"), base_name).alias("file_name"),
        F.when(
            ~is_audio, remove(F.get(F.split("label", "frets:"), 1), SPACE_PATTERN)
        ).alias("frets"),
    )


def build_page_requests(
    catalog_df: DataFrame, tunings: Sequence[str] = TUNINGS
) -> DataFrame:
    """Build the page URL and a path-safe chord name for every distinct chord in every tuning."""
    query_string = F.expr(f"if(tuning = '{TUNINGS[0]}', '', '?tuning=' || tuning)")
    chords_df = catalog_df.select("chord").filter("chord IS NOT NULL").distinct()
    return chords_df.withColumn("tuning", F.explode(F.lit(list(tunings)))).withColumns(
        {
            "url": F.concat(F.lit(CHORD_BASE_URL), encode_path("chord"), query_string),
            "safe_name": F.replace(
                F.translate("chord", "/\\", "__"), F.lit("#"), F.lit("sharp")
            ),
        }
    )
