"""Functions for numeric arrays such as signals and classifier logits. Arguments are SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(values: str) -> Column:
    """Check that an array is non-empty and contains no null, NaN or infinity. Never returns null."""
    # Unlike ``forall``, these support codegen. ``array_contains`` returns false only if there are no nulls either.
    return F.expr(
        f"""(NOT array_contains({values}, float('nan'))
             AND array_min({values}) > float('-inf') AND array_max({values}) < float('inf')) IS TRUE"""
    )


def pad_or_truncate(values: str, length: str) -> Column:
    """Truncate a float array, or right-pad it with zeros, to exactly ``length`` values."""
    return F.expr(
        f"concat(slice({values}, 1, {length}), array_repeat(0F, {length} - size({values})))"
    )


def arg_max(values: str) -> Column:
    """Return the zero-based index of the largest value. Ties go to the lowest index."""
    return F.expr(f"int(array_position({values}, array_max({values})) - 1)")


def log_softmax(logits: str, index: str) -> Column:
    """Return the log probability of the class at ``index``. Numerically stable for large logits."""
    # Store the max logit in the accumulator so that it is computed once rather than once per class.
    return F.expr(f"""aggregate(
            {logits},
            named_struct('top', double(array_max({logits})), 'total', 0D),
            (so_far, logit) -> named_struct('top', so_far.top, 'total', so_far.total + exp(logit - so_far.top)),
            so_far -> get({logits}, {index}) - so_far.top - ln(so_far.total))""")


def top_k_indices(values: str, k: int) -> Column:
    """Return the zero-based indices of the ``k`` largest values, largest first. Ties go to the lower index."""
    ranked = f"sort_array(transform({values}, (value, index) -> named_struct('rank', -value, 'index', index)))"
    return F.expr(f"slice({ranked}, 1, {k:d}).index")
