"""cinedex: a film catalog's data work as Spark jobs.

The catalog is five relational tables (films, genres, people and the two
link tables between them).  The library migrates legacy rows into it,
checks its quality, applies admin edits, denormalizes films into nested
search documents, keeps a document store current in batch and streaming
jobs, and answers the list, lookup, paging and search queries of the
admin site and the public API.  Every job is a DataFrame-to-DataFrame
plan; I/O stays at the edges.
"""

__version__ = "0.1.0"
