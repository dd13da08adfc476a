"""Readers and writers: declared-schema table scans, CSV, JDBC, checked loads."""
