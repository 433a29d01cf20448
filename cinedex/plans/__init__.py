"""Reusable plan shapes: skew-aware joins, global ranking, paging, top-k."""
