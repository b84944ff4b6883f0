"""Silver typing: parse time text, keep every row and every column."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from marketlake.functions.expressions import parse_time
from marketlake.schemas import ORDER_TIME_COLUMNS, REVIEW_TIME_COLUMNS


def _parse_columns(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: parse_time(c) for c in names if c in df.columns})


def silver_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows with the five order time texts parsed to timestamps.

    Ids and status stay as written (no trimming or case change); unparsable
    times become NULL; no row is dropped and column order is kept.
    """
    return _parse_columns(raw_orders, ORDER_TIME_COLUMNS)


def silver_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Raw review rows with creation and answer times parsed; score left as text."""
    return _parse_columns(raw_reviews, REVIEW_TIME_COLUMNS)


def silver_passthrough(raw: DataFrame) -> DataFrame:
    """Sources that need no typing beyond their declared types are copied as is."""
    return raw


_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_SEPARATOR_RUN = re.compile(r"[\s\-_]+")


def snake_case(name: str) -> str:
    """``' Order Approved At '`` -> ``order_approved_at``; ``customerId`` -> ``customer_id``.

    Trim; put an underscore between a lower-case letter or digit and a following
    upper-case letter; lower-case; collapse every run of spaces, hyphens and
    underscores into one underscore.
    """
    s = _CAMEL_BOUNDARY.sub("_", name.strip())
    return _SEPARATOR_RUN.sub("_", s.lower())


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; raise when two names collide.

    Only the schema changes (a projection), so this costs nothing per row.
    """
    new = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(
                f"columns {seen[n]!r} and {old!r} both become {n!r} in snake case"
            )
        seen[n] = old
    return df.toDF(*new)
