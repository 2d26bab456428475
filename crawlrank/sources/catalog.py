"""The link table as a named table of the session's catalog.

The table points at a folder that holds one sub-folder per write: the links it
was last rebuilt from and every batch appended since.  Rebuilding writes a new folder and points the
table at it, so readers never see half a table and no older data is deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlrank.schemas import LINK
from crawlrank.sources import storage


@dataclass(frozen=True)
class CatalogLinkTable:
    """Links ``(father, child)`` under a table name, such as ``relationship`` or ``search.relationship``."""

    name: str

    def _described(self, spark: SparkSession) -> dict[str, str]:
        return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}

    def _location(self, spark: SparkSession) -> str | None:
        """The table's folder; None if there is no such table or another kind of table has the name."""
        if not spark.catalog.tableExists(self.name):
            return None
        described = self._described(spark)
        nested = "recursivefilelookup=true" in described.get("Storage Properties", "").lower()
        return described["Location"] if nested else None

    def read(self, spark: SparkSession) -> DataFrame:
        """All links of the table, repeats kept."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).select("father", "child")

    def replace(self, spark: SparkSession, links: DataFrame) -> None:
        """Make the table hold just these links; it is created if missing.

        A table that has the name but wasn't made here is kept under a new name.
        """
        location = storage.new_location(spark, "catalog-links")
        links.select("father", "child").write.mode("errorifexists").parquet(f"{location}/rebuilt")
        if self._location(spark) is not None:
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(self.name)
            return
        if spark.catalog.tableExists(self.name):
            spark.sql(f"ALTER TABLE {self.name} RENAME TO {self.name}_before_{uuid.uuid4().hex[:8]}")
        # The folder holds one sub-folder per write, none of which is a partition.
        spark.catalog.createTable(self.name, path=location, source="parquet", schema=LINK, recursiveFileLookup="true")

    def append(self, spark: SparkSession, links: DataFrame, batch_key: str) -> bool:
        """Append one batch of links; returns False when that batch was already appended.

        A batch that failed half-way has no commit marker and is written again from scratch.
        """
        location = self._location(spark)
        if location is None:
            raise ValueError(f"{self.name} is no link table yet: replace it first")
        target = f"{location.rstrip('/')}/batch-{batch_key}"
        if storage.committed(spark, target):
            return False
        links.select("father", "child").write.mode("overwrite").parquet(target)
        spark.catalog.refreshTable(self.name)
        return True
