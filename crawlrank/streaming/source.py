"""The crawl stream: raw records read with a fixed schema from a file source.

Crawled records land as Parquet files in a folder; each file is read once,
in arrival order, and the stream's checkpoint remembers which files were
read.  The same readers accept a single Parquet file (read as a folder with a
file-name filter), which is handy for replaying a saved table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.schemas import RAW_RECORD
from crawlrank.sources import storage


def crawl_stream(spark: SparkSession, location: str, *, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of raw crawl records from a folder (or one file) of Parquet.

    A micro-batch takes all files that have arrived, or at most the given number or bytes of them.
    A file is never cut: a larger one makes a batch of its own.
    """
    reader = spark.readStream.schema(RAW_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if storage.is_file(spark, location):
        folder, _, name = location.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def read_crawl_streams(
    spark: SparkSession,
    location: str,
    streams: list[str] | None = None,
    start_seq: int | dict[str, int] | None = None,
) -> DataFrame:
    """Records of the named crawl streams (default: all, also those that appear later), each from its own start position.

    ``start_seq`` is one offset for all streams or a mapping from some of them
    to theirs; records below a stream's start are skipped.  All streams come from one scan, which the
    filter reaches.  Records are passed on unchanged: not decoded, deduplicated or reordered.
    """
    if streams is not None and not streams:
        raise ValueError("name at least one stream")
    records = crawl_stream(spark, location)
    name, seq = F.col("stream_name"), F.col("seq")
    if streams is not None:
        records = records.where(name.isin(streams))
    if isinstance(start_seq, dict):
        started = [name.eqNullSafe(stream) & (seq >= start) for stream, start in start_seq.items()]
        records = records.where(reduce(or_, started, name.isNull() | ~name.isin(list(start_seq))))
    elif start_seq is not None:
        records = records.where(seq >= start_seq)
    return records
