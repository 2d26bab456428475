"""The document store and the link table as Parquet locations.

Parquet files cannot be changed in place, and overwriting a table while it
is being read destroys it, so every batch keyed write produces a complete new
version at a new location.

Streaming ingest cannot afford to rewrite the whole store every micro-batch.
It appends the documents of each batch to its own ``batch=N`` folder under
``updates`` instead; the current store is the base version with each id
replaced by its newest update (highest crawl ``seq``).  Rewriting one batch
folder (a replay after a restart) leaves the current store unchanged.
``compact`` folds the updates into a new base version.

The link table works the same way: a base bag of links plus appended
``batch=<key>`` folders.  A batch whose folder was committed is never written
again, so a replay appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators.documents import BROADCAST_ROWS, _conform, compare_stores
from crawlrank.schemas import DOCUMENT, DOCUMENT_COLUMNS, LINK
from crawlrank.sources import storage


class CompactionError(RuntimeError):
    """A compacted store doesn't hold the rows that readers saw before."""


def write_version(df: DataFrame, location: str) -> None:
    """Write a complete table to a new location; fails if something is already there."""
    df.write.mode("errorifexists").parquet(location)


@dataclass(frozen=True)
class DocumentStore:
    """A base version of the store plus the documents ingest appended since.

    ``base`` is a Parquet table of documents (or None for an empty store).
    ``updates`` is the folder ingest appends to (or None).
    """

    base: str | None
    updates: str | None = None

    def _base(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        if self.base is None:
            return spark.createDataFrame([], DOCUMENT).select(*columns)
        return spark.read.parquet(self.base).select(*columns)

    def _updates(self, spark: SparkSession) -> DataFrame | None:
        if self.updates is None or not storage.has_data(spark, self.updates):
            return None
        return spark.read.parquet(self.updates)

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        """Current rows of the store, one per id, with the chosen columns."""
        columns = columns or DOCUMENT_COLUMNS
        updates = self._updates(spark)
        if updates is None:
            return self._base(spark, columns)
        # Only the chosen columns are shuffled; ``seq`` keeps the struct from being empty.
        chosen = F.struct("seq", *[c for c in columns if c != "id"])
        newest = updates.groupBy("id").agg(F.max_by(chosen, F.col("seq")).alias("_d")).select("id", "_d.*").select(*columns)
        # The updated ids are counted first: when few, they are broadcast and
        # the base version is filtered in place instead of being shuffled.
        ids = newest.select("id")
        if ids.count() <= BROADCAST_ROWS:
            ids = F.broadcast(ids)
        kept = self._base(spark, columns).join(ids, "id", "left_anti")
        return kept.unionByName(newest)

    def append_batch(self, spark: SparkSession, documents: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of documents (with ``seq``); rewriting the batch is harmless."""
        if self.updates is None:
            raise ValueError("this store has no updates folder")
        rows = _conform(documents, extra=("seq",))
        rows.write.mode("overwrite").parquet(f"{self.updates}/batch={batch_id}")

    def compact(self, spark: SparkSession, location: str) -> "DocumentStore":
        """Write the current store as a new base version, with an updates folder of its own for later ingests.

        All rows are compared with what readers saw before; on a difference
        this fails, and the present version stays in use.
        """
        write_version(self.read(spark), location)
        compacted = DocumentStore(base=location, updates=f"{location}-updates")
        different = compare_stores(self.read(spark), compacted.read(spark)).where("differs").count()
        if different:
            raise CompactionError(f"{different} documents differ in {location}")
        return compacted


@dataclass(frozen=True)
class LinkTable:
    """A bag of ``(father, child)`` links: an optional base table plus appended batches."""

    base: str | None
    appended: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(spark.read.parquet(self.base).select("father", "child"))
        if self.appended is not None and storage.has_data(spark, self.appended):
            parts.append(spark.read.parquet(self.appended).select("father", "child"))
        if not parts:
            return spark.createDataFrame([], LINK)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, spark: SparkSession, links: DataFrame, batch_key: str) -> bool:
        """Append one batch of links; returns False when that batch was already appended.

        The folder is created on first use.  A batch that failed half-way has
        no commit marker and is written again from scratch.
        """
        if self.appended is None:
            raise ValueError("this link table has no folder for appended batches")
        target = f"{self.appended}/batch={batch_key}"
        if storage.committed(spark, target):
            return False
        links.select("father", "child").write.mode("overwrite").parquet(target)
        return True

    def rebuild(self, spark: SparkSession, links: DataFrame, location: str) -> "LinkTable":
        """Replace the whole table: the new version at ``location`` holds only ``links``."""
        write_version(links.select("father", "child"), location)
        return LinkTable(base=location, appended=f"{location}-appended")
