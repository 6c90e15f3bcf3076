"""Validation rules, given as a mapping from rule name to the condition that a valid row meets.

A condition that evaluates to null counts as a violation, so nulls cannot bypass validation.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that the row violates, or null if the row is valid."""
    return F.coalesce(
        *[F.when(condition, None).otherwise(name) for name, condition in rules.items()]
    )


def all_violations(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules that the row violates, in the order of ``rules``."""
    violations = [
        F.when(condition, "").otherwise(name) for name, condition in rules.items()
    ]
    return F.array_remove(F.array(*violations), "")
