"""Expressions over an array of logits. Arguments are column names or SQL expressions.

The maximum logit is subtracted before ``exp``, so results stay finite for logits of any magnitude.
Ties always go to the lower class index.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, ln

from shelfmark.functions.sql import let


def all_finite(values: str) -> Column:
    """Check that the array is non-empty and has no null, NaN or infinite elements."""
    # array_contains returns null instead of false when there is no match and the array has a null element.
    return expr(
        f"""(NOT array_contains({values}, float('NaN'))
             AND array_min({values}) > float('-inf') AND array_max({values}) < float('inf')) IS TRUE"""
    )


def _with_max_logit(logits: str, body: str) -> str:
    return let("peak", f"double(array_max({logits}))", body)


def softmax(logits: str) -> Column:
    """Compute class probabilities in double precision."""
    weights = _with_max_logit(logits, f"transform({logits}, z -> exp(z - peak))")
    probabilities = let(
        "mass",
        "aggregate(weights, 0D, (total, w) -> total + w)",
        "transform(weights, w -> w / mass)",
    )
    return expr(let("weights", weights, probabilities))


def max_probability(logits: str) -> Column:
    """Return the probability of the top class."""
    return expr(
        _with_max_logit(
            logits, f"1 / aggregate({logits}, 0D, (total, z) -> total + exp(z - peak))"
        )
    )


def cross_entropy(logits: str, label: str) -> Column:
    """Return the negative log probability of the 0-based class ``label``."""
    return expr(f"double(array_max({logits})) - get({logits}, {label})") - ln(
        max_probability(logits)
    )


def argmax_class(logits: str) -> Column:
    """Return the 0-based index of the largest logit, ignoring nulls."""
    return expr(f"int(array_position({logits}, array_max({logits})) - 1)")


def mask_class(logits: str, label: str) -> Column:
    """Return the logits with the entry for the 0-based class ``label`` set to null."""
    return expr(
        f"concat(slice({logits}, 1, {label}), array(NULL), slice({logits}, {label} + 2, size({logits})))"
    )


def class_rank(logits: str, label: str) -> Column:
    """Return the 1-based rank of the 0-based class ``label``."""
    higher_ranked = f"filter({logits}, (z, i) -> z > own OR (z = own AND i < {label}))"
    return expr(let("own", f"get({logits}, {label})", f"size({higher_ranked}) + 1"))
