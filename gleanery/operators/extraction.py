"""Extract nested records from a column of stored HTML pages using CSS selectors.

A layout maps output column names to extraction rules::

    {"offers": Each("li.offer", {"title": First(".title"), "link": First("a", "href")})}

Each page is parsed once into an array of elements, in the task that read it. Spark then matches the selectors and
builds the records with filters and transforms over that array. No join is needed, so pages are never shuffled and the
same layouts work on streams. Selectors support tags, ``.class``, ``#id``, ``[attribute]``, ``[attribute=value]``,
and the descendant and child (``>``) combinators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from gleanery.functions.text import WHITE_SPACE
from gleanery.operators.elements import parse_page_elements


@dataclass(frozen=True)
class First:
    """Extract the first match's text or attribute, or null if none. Without a selector, use the current element."""

    selector: str | None = None
    attribute: str | None = None
    trim: bool = True


@dataclass(frozen=True)
class Each:
    """Extract an array with one ``item`` per match, in document order."""

    selector: str
    item: Layout = First()


@dataclass(frozen=True)
class Count:
    """Count the elements that match the selector."""

    selector: str


Layout = First | Each | Count | Mapping[str, "Layout"]


class _SelectorStep(NamedTuple):
    """One selector step. It matches a child (if ``is_child``) or any descendant of a match of the step ``before``."""

    before: _SelectorStep | None
    is_child: bool
    tag: str
    classes: tuple[str, ...]
    # (name, value) pairs; an empty value only checks that the attribute is present.
    attributes: tuple[tuple[str, str], ...]


_CONDITION_PATTERN = r"""\.([\w-]+)|#([\w-]+)|\[([\w:-]+)(?:=["']?([^\]"']+)["']?)?\]"""
_STEP_PATTERN = rf"\s*(>?)\s*(?=\S)([\w-]*+)((?:{_CONDITION_PATTERN})*)(?![^\s>])"


def extract(
    pages_df: DataFrame, layout: Mapping[str, Layout], html_col: str = "html"
) -> DataFrame:
    """Replace ``html_col`` with the columns defined by ``layout``. A null page is treated as empty."""
    rules = list(_parts(layout))
    steps = [
        step
        for rule in rules
        if rule.selector is not None
        for step in _parse_selector(rule.selector)
    ]
    output_attrs = {rule.attribute for rule in rules if isinstance(rule, First)}
    selector_attrs = {name for step in steps for name, _ in step.attributes} | {
        "class" for step in steps if step.classes
    }
    # Compute the descendant masks once per page rather than once per record.
    ancestor_steps = dict.fromkeys(
        step.before for step in steps if step.before and not step.is_child
    )
    mask_names = {step: f"_within_{i}" for i, step in enumerate(ancestor_steps)}
    record_sql = _layout_sql(layout, "0", mask_names)
    for step, name in reversed(mask_names.items()):
        record_sql = _let_sql(name, _descendant_mask_sql(step, mask_names), record_sql)
    elements_df = parse_page_elements(pages_df, html_col, output_attrs | selector_attrs)
    return elements_df.selectExpr("*", f"inline(array({record_sql}))").drop(
        "_elements", "_texts"
    )


def extract_records(
    pages_df: DataFrame,
    container_selector: str,
    fields: Mapping[str, Layout],
    html_col: str = "html",
) -> DataFrame:
    """Return one row per element matching ``container_selector``, with its ``position`` on the page and its fields."""
    return explode_records(
        extract(pages_df, {"_records": Each(container_selector, fields)}, html_col),
        "_records",
    )


def explode_records(df: DataFrame, records_col: str) -> DataFrame:
    """Explode the array column ``records_col`` into one row per struct, with a 1-based ``position``."""
    other_cols = [name for name in df.columns if name != records_col]
    exploded_df = df.selectExpr(
        *other_cols, f"posexplode({records_col}) AS (_index, _record)"
    )
    return exploded_df.selectExpr(*other_cols, "_index + 1 AS position", "_record.*")


def _parts(layout: Layout) -> Iterator[First | Each | Count]:
    if isinstance(layout, Mapping):
        for field in layout.values():
            yield from _parts(field)
    else:
        yield layout
        if isinstance(layout, Each):
            yield from _parts(layout.item)


def _parse_selector(selector: str) -> list[_SelectorStep]:
    if not re.fullmatch(f"(?:{_STEP_PATTERN})+", selector):
        raise ValueError(f"Unsupported selector: {selector!r}")
    steps = [None]
    for combinator, tag, condition_text, *_ in re.findall(_STEP_PATTERN, selector):
        conditions = re.findall(_CONDITION_PATTERN, condition_text)
        classes = tuple(class_name for class_name, *_ in conditions if class_name)
        attributes = tuple(
            (key or "id", value or element_id)
            for class_name, element_id, key, value in conditions
            if not class_name
        )
        steps.append(
            _SelectorStep(steps[-1], bool(combinator), tag.lower(), classes, attributes)
        )
    return steps[1:]


def _layout_sql(
    layout: Layout, scope_index: str, mask_names: Mapping[_SelectorStep, str]
) -> str:
    """Build the SQL that evaluates ``layout`` against the element at ``scope_index``."""
    if isinstance(layout, Mapping):
        return f"struct({', '.join(f'{_layout_sql(field, scope_index, mask_names)} AS `{name}`' for name, field in layout.items())})"
    if layout.selector is None:
        return _content_sql(layout, scope_index)
    index_var = f"_in_{scope_index}"
    predicate = f"{index_var} > {scope_index} AND {_match_sql(_parse_selector(layout.selector)[-1], index_var, mask_names)}"
    matches = f"filter(sequence({scope_index}, _elements[{scope_index}].end - 1), {index_var} -> {predicate})"
    if isinstance(layout, Count):
        return f"size({matches})"
    if isinstance(layout, Each):
        return f"transform({matches}, {index_var} -> {_layout_sql(layout.item, index_var, mask_names)})"
    return f"get(transform(slice({matches}, 1, 1), {index_var} -> {_content_sql(layout, index_var)}), 0)"


def _content_sql(rule: First, index: str) -> str:
    element = f"_elements[{index}]"
    text_offsets = f"sequence({element}.text_start, {element}.text_end)"
    texts = (
        f"transform({text_offsets}, (_end, _nth) -> if(_nth > 0, _texts[_end - 1], ''))"
    )
    content = (
        f"{element}.attributes[r'{rule.attribute}']"
        if rule.attribute
        else f"array_join({texts}, '')"
    )
    return f"btrim({content}, '{WHITE_SPACE}')" if rule.trim else content


def _match_sql(
    step: _SelectorStep, index: str, mask_names: Mapping[_SelectorStep, str]
) -> str:
    """Build a SQL predicate: true if the non-root element at ``index`` matches ``step``, otherwise false or null."""
    element = f"_elements[{index}]"
    parent = f"{element}.parent"
    classes = f"{element}.attributes['class']"
    predicates = (
        [f"get({mask_names[step.before]}, {index}) IS TRUE"]
        if step.before and not step.is_child
        else []
    )
    if step.tag:
        predicates.append(f"{element}.tag = '{step.tag}'")
    for name in step.classes:
        predicates.append(
            rf"contains({classes}, '{name}') AND {classes} RLIKE r'(?<![^\t\n\f\r ]){name}(?![^\t\n\f\r ])'"
        )
    for name, value in step.attributes:
        predicates.append(
            f"{element}.attributes['{name}'] "
            + (f"= r'{value}'" if value else "IS NOT NULL")
        )
    if step.is_child:
        predicates.append(
            f"{parent} > 0 AND {_match_sql(step.before, parent, mask_names)}"
            if step.before
            else f"{parent} = 0"
        )
    return " AND ".join(predicates)


def _descendant_mask_sql(
    step: _SelectorStep, mask_names: Mapping[_SelectorStep, str]
) -> str:
    """Build the SQL for a boolean array that is true at the index of every descendant of the step's matches.

    The matches' index ranges may nest. Pairing their starts with their ends in sorted order covers the same indices,
    and lets each range start where the previous one ends, so the cost does not grow with the nesting depth.
    """
    matches = f"filter(sequence(0, size(_elements) - 1), _place -> _place > 0 AND {_match_sql(step, '_place', mask_names)})"
    sorted_ends = (
        "array(0) || sort_array(transform(_found, _place -> _elements[_place].end))"
    )
    gap_length = "_place + 1 - _ends[_nth]"
    run_length = "_ends[_nth + 1] - greatest(_place + 1, _ends[_nth])"
    segments = f"transform(_found, (_place, _nth) -> array_repeat(false, {gap_length}) || array_repeat(true, {run_length}))"
    return _let_sql(
        "_found", matches, _let_sql("_ends", sorted_ends, f"flatten({segments})")
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates ``value`` once. A column would be inlined into the lambdas that use it."""
    return f"transform(array({value}), {name} -> {body})[0]"
