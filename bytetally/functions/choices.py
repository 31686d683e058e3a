"""Helpers for building ``CASE WHEN`` expressions from ordered rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_match(
    rules: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or ``default`` if none match."""
    (condition, label), *remaining_rules = rules
    case_expr = when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def first_word_match(text: Column, labels: Mapping[str, str], default: str) -> Column:
    """Return the label of the first keyword in ``labels`` that ``text`` contains (case-sensitive), or ``default``."""
    return first_match(
        ((text.contains(keyword), label) for keyword, label in labels.items()), default
    )
