"""Text edge lists: one link per line, source and target separated by white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as the edge-list format defines it: space, tab, LF, vertical tab, form feed, CR.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"


def tokens(line: F.Column) -> F.Column:
    """Non-empty white-space separated tokens of a line (leading white space ignored)."""
    parts = F.split(line, WHITE_SPACE + "+")
    return F.filter(parts, lambda t: t != F.lit(""))


def tokenize(lines: DataFrame) -> DataFrame:
    """``value`` → ``value, tokens`` (array of tokens)."""
    return lines.select("value", tokens(F.col("value")).alias("tokens"))


def scan_edge_list(lines: DataFrame) -> DataFrame:
    """Valid lines as ``(father, child)``: the first two tokens; later tokens are ignored."""
    t = tokenize(lines)
    return t.where(F.size("tokens") >= 2).select(
        F.get("tokens", 0).alias("father"), F.get("tokens", 1).alias("child")
    )


def edge_list_rejects(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two tokens: ``value`` as read and its number of ``tokens``."""
    t = tokenize(lines)
    return t.where(F.size("tokens") < 2).select("value", F.size("tokens").cast("int").alias("tokens"))


def edge_list_lines(links: DataFrame) -> DataFrame:
    """``(father, child)`` → ``value = father + ' ' + child`` for every row that reads back unchanged.

    Rows whose father or child is empty or contains white space cannot be
    written as a line that splits back into the same two tokens, so they are
    left out.
    """
    one_token = r"^[^ \t\n\x0B\f\r]+\z"
    safe = F.col("father").rlike(one_token) & F.col("child").rlike(one_token)
    return links.where(safe).select(F.concat_ws(" ", "father", "child").alias("value"))


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an edge list: a text file or folder, or a Parquet table with a ``value`` column."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return spark.read.text(path)


def write_edge_list(links: DataFrame, path: str) -> None:
    """Write the links as a text folder, one ``father child`` line per row."""
    edge_list_lines(links).write.mode("errorifexists").text(path)
