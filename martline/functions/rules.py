"""Ordered validation rules that determine a row's rejection reason."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))
