"""Column functions: JSON parsing and tests, status vocabulary, text, time and
command payloads.  All build Spark expressions; none runs Python per row."""
