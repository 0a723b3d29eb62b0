"""Readers: tables, raw text lines, delimited files, records, JDBC selects."""
