"""Text rendering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column) -> Column:
    """Round half up to one decimal and print it with exactly one digit after the point."""
    return F.round(x, 1).cast("decimal(38,1)").cast("string")


def render(*parts) -> Column:
    """Concatenate literals (``str``) and columns; any null part makes the whole null."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

