"""The full-text index as a table that is updated by changes.

``base`` is an index written as a whole.  Each update appends only the entries that differ, to a folder of its own;
readers see the base with the newest change of each entry applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.sources import storage

CHANGES = "word string, id string, change string, title_hits bigint, document_hits bigint"
HITS = ["title_hits", "document_hits"]


@dataclass(frozen=True)
class SearchIndex:
    """Entries ``word, id, title_hits, document_hits``: a base table and the updates since."""

    base: str
    updates: str

    def read(self, spark: SparkSession) -> DataFrame:
        """All current entries."""
        base = spark.read.parquet(self.base).select("word", "id", *HITS)
        if not storage.has_data(spark, self.updates):
            return base
        changes = spark.read.schema(f"{CHANGES}, batch bigint").parquet(self.updates)
        newest = changes.groupBy("word", "id").agg(F.max_by(F.struct("change", *HITS), "batch").alias("c"))
        kept = base.join(newest, ["word", "id"], "left_anti")
        return kept.unionByName(newest.where("c.change <> 'removed'").select("word", "id", "c.title_hits", "c.document_hits"))

    def applied(self, spark: SparkSession, batch: int) -> DataFrame | None:
        """The changes of an update that has been applied, or None."""
        folder = f"{self.updates}/batch={batch}"
        return spark.read.schema(CHANGES).parquet(folder) if storage.committed(spark, folder) else None

    def apply(self, spark: SparkSession, changes: DataFrame, batch: int) -> DataFrame:
        """Apply an update once; a batch that stopped half-way is written again."""
        if self.applied(spark, batch) is None:
            changes.write.mode("overwrite").parquet(f"{self.updates}/batch={batch}")
        return self.applied(spark, batch)
