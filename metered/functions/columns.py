"""Small helpers shared by the column expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[str, Column]


def as_column(col: ColumnLike) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col
