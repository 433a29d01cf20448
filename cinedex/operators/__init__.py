"""Catalog operators: documents, API records, quality rules, migration, edits, search."""
