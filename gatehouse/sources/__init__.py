"""Readers and writers: landed envelopes, tables, CSV, JSON archive, JDBC."""
