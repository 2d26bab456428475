"""Fixed schemas of the tables the package reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One raw record of the crawl stream: a source offset, where it came from,
# when the crawler fetched it and the JSON payload as bytes.
RAW_RECORD = StructType(
    [
        StructField("seq", LongType()),
        StructField("stream_name", StringType()),
        StructField("shard", StringType()),
        StructField("crawl_ts", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)

# The five fields every crawl message must carry.
MESSAGE = StructType(
    [
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("document", StringType()),
        StructField("documentType", StringType()),
        StructField("urls", ArrayType(StringType())),
    ]
)

# A stored document.  Every column but id is nullable: a page that was ranked
# but never crawled is a stub holding only id and pagerank.
DOCUMENT = StructType(
    [
        StructField("id", StringType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("summary", StringType()),
        StructField("documentType", StringType()),
        StructField("document", StringType()),
        StructField("children", ArrayType(StringType())),
        StructField("pagerank", DoubleType()),
    ]
)

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]

# A directed link: father links to child.
LINK = StructType([StructField("father", StringType()), StructField("child", StringType())])

# A rank vector row.
RANK = StructType([StructField("id", StringType()), StructField("pagerank", DoubleType())])

# A rank vector written by an earlier ranking run.
RANK_RUN = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job", StringType()),
        StructField("id", StringType()),
        StructField("pagerank", DoubleType()),
    ]
)

# One line of a text edge list.
EDGE_LINE = StructType([StructField("value", StringType())])
