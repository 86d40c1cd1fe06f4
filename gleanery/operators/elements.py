"""Parse stored HTML pages into arrays of elements. This is the only page processing that runs in Python."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gleanery.operators.markup import Page, parse_attributes

# Zero-based indices into a page's elements and text nodes. Ends are exclusive, and the unnamed root is its own parent.
_POSITION_FIELDS = {
    "parent": "parent.index",
    "end": "end",
    "text_start": "text_start",
    "text_end": "text_end",
}
_ELEMENT_SCHEMA = f"tag: string, attributes: map<string, string>, {', '.join(f'{name}: int' for name in _POSITION_FIELDS)}"
# Buffered pages are flushed as an output batch once they contain this many elements.
_ELEMENTS_PER_BATCH = 20_000


def parse_page_elements(
    pages: DataFrame, html_col: str = "html", attributes: Collection[str] | None = None
) -> DataFrame:
    """Replace ``html_col`` with ``_elements`` and ``_texts`` arrays in document order. Null is parsed as an empty page.

    The descendants of the element at index ``i`` are those after ``i`` and before its ``end``, and its text consists
    of the text nodes from ``text_start`` to ``text_end``. Only the requested ``attributes`` are kept (all by default).
    Elements stay nested in their page's row, so no shuffle is needed to regroup them by page.
    """

    def build_output_batch(
        batch: pa.RecordBatch, parsed_pages: list[Page]
    ) -> pa.RecordBatch:
        elements = [element for page in parsed_pages for element in page.elements]
        sources = pa.array([element.source for element in elements]).dictionary_encode()
        attribute_maps = [
            parse_attributes(source, attributes)
            for source in sources.dictionary.to_pylist()
        ]
        columns = {
            "tag": pa.array([element.tag for element in elements]),
            "attributes": pa.array(
                attribute_maps, pa.map_(pa.string(), pa.string())
            ).take(sources.indices),
            **{
                name: np.fromiter(map(attrgetter(attr_path), elements), np.int32)
                for name, attr_path in _POSITION_FIELDS.items()
            },
        }
        offsets = np.cumsum(
            [0, *(len(page.elements) for page in parsed_pages)], dtype=np.int32
        )
        element_lists = pa.ListArray.from_arrays(
            offsets, pa.record_batch(columns).to_struct_array()
        )
        texts = pa.array([page.texts for page in parsed_pages], pa.list_(pa.string()))
        passthrough = batch.drop_columns([html_col])
        return pa.record_batch(
            [*passthrough.columns, element_lists, texts],
            names=[*passthrough.column_names, "_elements", "_texts"],
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages, element_count = [], 0
            for end, source in enumerate(batch[html_col], 1):
                parsed_pages.append(Page(source.as_py() or ""))
                element_count += len(parsed_pages[-1].elements)
                if element_count >= _ELEMENTS_PER_BATCH or end == len(batch):
                    yield build_output_batch(
                        batch[end - len(parsed_pages) : end], parsed_pages
                    )
                    parsed_pages, element_count = [], 0

    parsed_fields = StructType.fromDDL(
        f"_elements array<struct<{_ELEMENT_SCHEMA}>>, _texts array<string>"
    )
    return pages.mapInArrow(
        parse_partition, StructType([*pages.drop(html_col).schema, *parsed_fields])
    )
