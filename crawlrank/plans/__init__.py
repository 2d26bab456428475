"""Jobs over a crawl catalog folder.

Every function here takes ``(spark, catalog)``, where ``catalog`` is a folder
holding the tables ``crawl_records``, ``document_store``, ``relationships``,
``edge_list`` and ``rank_runs`` as Parquet, and returns a DataFrame.  Jobs
that write (a new store version, an appended link table, a stream's
checkpoint) write under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""
