"""Working off a long crawl backlog in batches of limited size.

A file stream can only cut between files, so a backlog that lies in large files is cut by ``seq`` instead:
a plan of ``seq`` ranges is written first, and each batch reads its own range of the records.
Every few batches the documents written since are folded into a new base version of the store, so readers never
merge more than that many batches.

All progress is kept in tables in the work folder.  A run that was stopped goes on with the batch it was
in; that batch writes the same folders again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlrank.operators.crawl import SEQ_SPAN
from crawlrank.sources import storage
from crawlrank.sources.store import DocumentStore
from crawlrank.streaming.ingest import IngestTargets, ingest_batch

# Batches a reader merges with the base version at most.
FOLD_AFTER = 4

REPORT = ("batch bigint, first_seq bigint, last_seq bigint, records bigint, "
          "invalid bigint, inserted bigint, replaced bigint")


def seq_ranges(records: DataFrame, max_records: int) -> DataFrame:
    """``batch, first_seq, last_seq, records``: the records in ``seq`` order, cut after every ``max_records``.

    Places in that order are found without a global sort: records are counted per range of ``SEQ_SPAN``, and
    numbered within their range.  Records that share a ``seq`` stay together, in the batch of the first.
    """
    spans = records.select("seq", F.floor(F.col("seq") / F.lit(SEQ_SPAN)).alias("span"))
    # One row per range of a million offsets reaches this window.
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spans.groupBy("span").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.rank().over(Window.partitionBy("span").orderBy("seq")) - 1
    placed = spans.join(before, "span").select("seq", F.floor(place / F.lit(max_records)).alias("cut"))
    cuts = placed.groupBy("cut").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("records"))
    return cuts.select(F.row_number().over(Window.orderBy("cut")).cast("long").alias("batch"), "first_seq", "last_seq", "records")


def _table(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """The small table at ``location``, written from ``df`` unless an earlier run has finished it."""
    if not storage.committed(spark, location):
        df.coalesce(1).write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def current_store(spark: SparkSession, store: DocumentStore, work: str) -> DocumentStore:
    """The version of ``store`` that readers should use during or after a run in ``work``."""
    if storage.has_data(spark, f"{work}/versions"):
        versions = spark.read.schema("location string, batch bigint").parquet(f"{work}/versions")
        newest = versions.agg(F.max_by("location", "batch")).first()[0]
        if newest:
            return DocumentStore(base=newest, updates=f"{newest}-updates")
    return DocumentStore(base=store.base, updates=f"{work}/document-updates")


def work_off(records: DataFrame, store: DocumentStore, work: str, *, max_records: int | None = None,
             fold_after: int = FOLD_AFTER, batches: int | None = None) -> DataFrame:
    """Ingest all ``records`` into ``store`` in batches; returns one row per batch with what it did.

    A batch takes the next ``max_records`` records by ``seq`` (default: a tenth of them all).  Invalid ones go to
    ``work/quarantine``.  ``inserted`` counts the pages written whose id had no row before the batch, ``replaced`` the others.
    ``current_store`` gives the resulting store.  ``batches`` ends the run early, after so many batches;
    the next run in the same folder goes on from there, by the plan of the first run.
    """
    spark = records.sparkSession
    size = max_records or max(1, -(-records.count() // 10))
    plan = _table(spark, seq_ranges(records, size), f"{work}/plan").orderBy("batch").collect()
    for row in plan[:batches]:
        report = f"{work}/reports/part={row['batch']}"
        if not storage.committed(spark, report):
            _ingest_range(records, row, current_store(spark, store, work), work, report)
        version = f"{work}/versions/batch={row['batch']}"
        if row["batch"] % fold_after == 0 and not storage.committed(spark, version):
            folded = current_store(spark, store, work).compact(spark, storage.new_location(spark, "document_store"))
            spark.createDataFrame([(folded.base,)], "location string").coalesce(1).write.mode("overwrite").parquet(version)
    if not plan[:batches]:
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(f"{work}/reports").select("batch", "first_seq", "last_seq", "records", "invalid", "inserted", "replaced")


def _ingest_range(records: DataFrame, row, store: DocumentStore, work: str, report: str) -> None:
    """Ingest one range of the plan, then write its report, which marks the batch as done."""
    spark, batch = records.sparkSession, row["batch"]
    targets = IngestTargets(store=store, quarantine=f"{work}/quarantine", name="backlog")
    ingest_batch(records.where(F.col("seq").between(row["first_seq"], row["last_seq"])), batch, targets)
    key = f"backlog-{batch}"
    updates = spark.read.schema("id string, batch string").parquet(store.updates)
    known = updates.where(F.col("batch") != key).select("id")
    if store.base is not None:
        known = known.unionByName(spark.read.parquet(store.base).select("id"))
    written = updates.where(F.col("batch") == key).select("id")
    pages = written.join(known.withColumn("known", F.lit(True)).distinct(), "id", "left").agg(
        F.count_if(F.col("known").isNull()).alias("inserted"), F.count("known").alias("replaced"))
    invalid = spark.read.schema("seq bigint").parquet(f"{work}/quarantine/batch={key}").count()
    done = [F.lit(row[c]).cast("long").alias(c) for c in ("batch", "first_seq", "last_seq", "records")]
    pages.select(*done, F.lit(invalid).cast("long").alias("invalid"), "inserted", "replaced").coalesce(1).write.mode("overwrite").parquet(report)
