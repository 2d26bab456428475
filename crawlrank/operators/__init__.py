"""DataFrame → DataFrame operators: messages, documents, links, ranks, PageRank,
crawl analytics, host views and estimates."""
