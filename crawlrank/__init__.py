"""Crawl ingest and link analysis on Spark DataFrames.

The package turns a stream or table of crawled pages into keyed documents,
derives the link graph between them, ranks pages with PageRank (to
convergence or for a fixed number of rounds) and merges the ranks back into
the document store.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
