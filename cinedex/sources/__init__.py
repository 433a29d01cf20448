"""Readers and writers: catalog and legacy tables, logs, the document store."""
