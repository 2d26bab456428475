"""Readers and writers: the crawl record table, the document store, the link
table, text edge lists, and the shared folder for intermediate tables."""
