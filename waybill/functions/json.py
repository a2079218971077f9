"""JSON columns: validity tests and one-pass parsing.

``json_object_keys`` returns NULL for anything that is not a well-formed JSON
object (NULL, truncated text, HTML error pages, arrays), so it is the validity
test.  ``from_json`` on malformed text yields a struct of NULLs, which is the
"missing or unparseable gives NULL" behaviour the reports want; callers that
must tell the two apart pair it with :func:`is_json_object`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c: Column | str) -> Column:
    """True when the text is a JSON object, false otherwise (never NULL)."""
    return F.json_object_keys(_col(c)).isNotNull()


def is_whole_json_object(c: Column | str) -> Column:
    """True when the text is one JSON object by the standard and nothing else (never NULL).

    Spark's parsers stop at the end of the first value and accept single quotes.  Put
    in brackets, the text is parsed to its end; put in braces too, it cannot close the bracket itself."""
    text = _col(c)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_brackets = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<MAP<STRING, STRING>>", strict)
    in_braces = F.json_object_keys(F.concat(F.lit('{"_":'), text, F.lit("}")))
    return is_json_object(text) & F.coalesce((F.size(in_brackets) == 1) & (F.size(in_braces) == 1), F.lit(False))


def has_key(c: Column | str, key: str) -> Column:
    """True when the text is a JSON object with top-level ``key``, even if its value is null."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(c)), key), F.lit(False))


def parse_document(c: Column | str, schema: str) -> Column:
    """Parse JSON text once into a struct holding only the fields in ``schema``."""
    return F.from_json(_col(c), schema)


def nonempty_object_at(c: Column | str, path: str) -> Column:
    """True when the value at ``path`` (e.g. ``$.shipment``) is an object with at least one key."""
    keys = F.json_object_keys(F.get_json_object(_col(c), path))
    return F.coalesce(F.size(keys) > 0, F.lit(False))


def array_values(arr: Column, field: str) -> Column:
    """Every element's ``field`` of an array of structs, in order."""
    return F.transform(arr, lambda x: x[field])


def array_at(arr: Column, index: int) -> Column:
    """Element at a 1-based index, negative from the end; NULL when out of range."""
    return F.try_element_at(arr, F.lit(index))


def sorted_distinct_joined(values: Column, sep: str = ";") -> Column:
    """Distinct non-NULL values sorted and joined; NULL when there are none."""
    cleaned = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    return F.when(F.size(cleaned) > 0, F.array_join(cleaned, sep))


def attribute_map(attributes: Column) -> Column:
    """Map attribute name -> value of an ``[{name, type, value}]`` bag; the last
    occurrence of a name wins.  Elements with a NULL name are skipped."""
    named = F.filter(attributes, lambda a: a["name"].isNotNull())
    keys = F.array_distinct(F.transform(named, lambda a: a["name"]))
    values = F.transform(keys, lambda k: F.element_at(F.filter(named, lambda a: a["name"] == k), -1)["value"])
    return F.map_from_arrays(keys, values)
