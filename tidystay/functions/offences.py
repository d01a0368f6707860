"""Violation checks for each type of column-level data quality rule."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystay.functions.text import has_capital, has_special, matches

# A predicate that takes a non-null string value and the rule's argument, and is true on a violation.
ViolationCheck = Callable[[Column, Column], Column]

VIOLATION_CHECKS: dict[str, ViolationCheck] = {
    "blank": lambda value, _: value == "",
    "special": lambda value, _: has_special(value),
    "upper": lambda value, _: has_capital(value),
    "contains": lambda value, argument: value.contains(argument),
    "not_digits": lambda value, _: ~matches(value, "[0-9]+"),
    "not_in": lambda value, argument: ~F.array_contains(
        F.split(argument, r"\|"), value
    ),
}
KINDS_WITH_ARGUMENT = ("contains", "not_in")


def offends(
    rule_kind: Column,
    value: Column,
    argument: Column,
    checks: Mapping[str, ViolationCheck] = VIOLATION_CHECKS,
) -> Column:
    """Check whether a value violates the rule selected per row by the ``rule_kind`` column."""
    return F.coalesce(
        *(
            F.when(rule_kind == name, check(value, argument))
            for name, check in checks.items()
        )
    )
