"""Command bodies and deterministic identifiers.

Bodies are built with ``to_json(struct(...))``: keys keep the struct's field
order, values are escaped properly, and NULLs can be kept as explicit
``null``.  Identifiers are hashes of (kind, key, run_id), so a retried run
produces byte-identical commands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_body(fields: Column, keep_nulls: bool = True) -> Column:
    """Compact JSON text of a struct (or map/array) column."""
    return F.to_json(fields, KEEP_NULLS) if keep_nulls else F.to_json(fields)


def stable_hash(*parts: Column) -> Column:
    """SHA-256 hex of an unambiguous encoding (a JSON array) of the parts."""
    return F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)


def command_id(kind: Column | str, key: Column, run_id: Column | str) -> Column:
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    run_col = F.lit(run_id) if isinstance(run_id, str) else run_id
    return stable_hash(kind_col, key, run_col)


def request_id(prefix: str, *parts: Column, length: int = 10) -> Column:
    """``prefix`` followed by the first ``length`` hex digits of a hash of the parts."""
    return F.concat(F.lit(prefix), F.substring(stable_hash(*parts), 1, length))
