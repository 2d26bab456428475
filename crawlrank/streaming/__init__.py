"""Structured Streaming: the crawl record source, ingest into the document
store and link table, and streaming crawl monitors."""
