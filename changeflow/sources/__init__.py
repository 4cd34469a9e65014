"""Readers: topics and consumer positions, JDBC tables, live key-value lookups, text streams and bounded-batch replay."""
