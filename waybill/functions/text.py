"""Text helpers evaluated inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute_marker(name: str) -> str:
    """The compact serialization that precedes a string attribute's value in a blob."""
    return '{"name":"' + name + '","type":"string","value":"'


def blob_attribute(blob: Column, name: str) -> Column:
    """Value of a named string attribute found by text search in a blob.

    Takes the text after the *last* occurrence of the attribute's marker, up
    to the next double quote.  No marker, or no closing quote (truncated
    text), gives NULL.
    """
    marker = attribute_marker(name)
    rest = F.substring_index(blob, marker, -1)
    found = F.coalesce(F.instr(blob, marker) > 0, F.lit(False)) & (F.instr(rest, '"') > 0)
    return F.when(found, F.substring_index(rest, '"', 1))


def contains_any(text: Column, needles: Sequence[str]) -> Column:
    """True when ``text`` contains any needle (case-sensitive substring);
    false when ``text`` is NULL."""
    hit = F.lit(False)
    for needle in needles:
        hit = hit | text.contains(needle)
    return F.coalesce(hit, F.lit(False))


def prefix_before(text: Column, sep: str = "-") -> Column:
    """The part before the first ``sep``; the whole text when there is none."""
    return F.substring_index(text, sep, 1)


def split_field(text: Column, sep: str, n: int) -> Column:
    """The ``n``-th (1-based) ``sep``-delimited field; empty text when absent."""
    return F.split_part(text, F.lit(sep), F.lit(n))


def trimmed(text: Column) -> Column:
    """The text without white space around it, tabs and line ends included."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def null_if_blank(text: Column) -> Column:
    return F.when(trimmed(text) != "", trimmed(text))


def default_if_null(c: Column, token: str) -> Column:
    """Render NULL as a text token; non-text values are cast to text first."""
    return F.coalesce(c.cast("string"), F.lit(token))


def join_fields(columns: Sequence[Column], sep: str, skip_nulls: bool = False) -> Column:
    """Concatenate with a separator: NULL if any part is NULL (SQL ``CONCAT``),
    or, with ``skip_nulls``, skipping NULL parts (``CONCAT_WS``)."""
    if skip_nulls:
        return F.concat_ws(sep, *columns)
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def fill_template(template: str, *bindings: Column) -> Column:
    """Substitute columns into a ``%s`` template, e.g. a key into a path."""
    return F.format_string(template, *bindings)
