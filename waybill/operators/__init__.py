"""Reusable DataFrame operators: filters, joins and lookups, skew-safe
aggregates and positions, set operations, request flattening and connected
components."""
