"""Row filters.  All are plain ``where`` predicates, so Catalyst pushes the
ones on raw columns into the parquet scan."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import contains_any, trimmed
from waybill.functions.time import ntz, relative_day_range


def filter_values(
    df: DataFrame,
    include: dict[str, object | Sequence] | None = None,
    exclude: dict[str, Sequence] | None = None,
) -> DataFrame:
    """Conjunction of ``=``, ``IN`` and ``NOT IN`` tests; a NULL fails all three."""
    cond = F.lit(True)
    for column, value in (include or {}).items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(column).isin(list(value))
        else:
            cond = cond & (F.col(column) == F.lit(value))
    for column, values in (exclude or {}).items():
        cond = cond & F.col(column).isNotNull() & ~F.col(column).isin(list(values))
    return df.where(cond)


def not_in_ignore_case(c: Column, values: Sequence[str]) -> Column:
    """Case-insensitive ``NOT IN``: both sides lower-cased."""
    return ~F.lower(c).isin([v.lower() for v in values])


def filter_time_range(df: DataFrame, column: str, start: _dt.datetime, end: _dt.datetime | None = None) -> DataFrame:
    """Inclusive ``BETWEEN start AND end``, or ``>= start`` when ``end`` is None."""
    c = F.col(column)
    cond = c >= ntz(start) if end is None else c.between(ntz(start), ntz(end))
    return df.where(cond)


def filter_relative_days(
    df: DataFrame, column: str, as_of: _dt.datetime, from_days: int, to_days: int | None = None
) -> DataFrame:
    """Rows whose date lies ``from_days``..``to_days`` days before ``as_of``'s date."""
    return df.where(relative_day_range(F.col(column), as_of, from_days, to_days))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Case-sensitive ``LIKE 'prefix%'`` without wildcard semantics."""
    return df.where(F.col(column).startswith(prefix))


def matches_any(columns: Sequence[str], needles: Sequence[str], sep: str = ",") -> Column:
    """Substring match of any needle anywhere in ``a || sep || b ...``.

    Uses ``concat`` so a NULL part makes the whole text NULL, which counts as
    no match.
    """
    parts: list[Column] = []
    for i, name in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(name))
    return contains_any(F.concat(*parts), needles)


def drop_header_rows(df: DataFrame, column: str, header: str) -> DataFrame:
    """Remove header lines mixed into concatenated CSV input."""
    return df.where(F.col(column).isNull() | (trimmed(F.col(column)) != header))


def mismatch(a: Column, b: Column) -> Column:
    """The two values differ; two NULLs count as equal, one NULL differs."""
    return ~a.eqNullSafe(b)
