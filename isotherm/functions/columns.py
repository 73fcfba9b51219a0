"""Helpers for building and combining column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [to_column(value).alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def stack_cases(label: str, cases: Mapping[object, Mapping[str, ColumnLike]]) -> Column:
    """Unpivot ``cases`` into one row each, with the key in column ``label`` followed by the aliased expressions."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(key).alias(label), *alias_columns(row))
                for key, row in cases.items()
            ]
        )
    )
