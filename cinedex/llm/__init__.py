"""Training-data preparation: de-duplication, filters, formatting and mixing of text."""
