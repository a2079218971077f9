"""Readers (tables, day and shard scans, upload sheets, JSON lines, JDBC) and
writers (reports, capped exports, outboxes, ledgers, versions, buckets)."""
