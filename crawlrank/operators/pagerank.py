"""PageRank over link DataFrames: converged delta PageRank and fixed rounds.

Both rankings iterate on the driver, one Spark job per round, because each
round's input is the previous round's output.  The layout is chosen so that
a round moves as little data as possible:

* The weighted links ``(father, bucket, child, weight)`` are built once from a table of distinct links,
  hash-partitioned on ``(father, bucket)`` and persisted.  A round joins them
  with the vertex-sized table of pages that send rank, so only that table is
  shuffled; the links stay where they are.  The join builds its hash table on
  the senders and streams the links, so nothing is sorted per round.
* A page with more distinct out-links than ``split`` (a hub) has its links
  spread over several buckets by a hash of the target, and its rank is
  replicated to each bucket.  No task ever holds more than about ``split``
  links of one page, however skewed the graph.  The hub table has at most
  ``links / split`` rows, which bounds what is broadcast.
* Contributions are summed per target with a partial (map-side) aggregate, so
  a heavily linked target costs one partial sum per task, not one row per link.
* Each round's result is written as a table into the session's shared
  checkpoint folder and read back, which cuts the lineage and survives the
  loss of an executor.  The number of pages that send in the next round is
  observed on that same write, so a round is a single Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlrank.sources import storage

# Damping factor and reset probability of PageRank.
DAMPING = 0.85
RESET = 0.15
# Converged PageRank stops passing on a page's change once it is at or under this.
TOLERANCE = 0.0001
# Rounds of fixed-iteration PageRank.
ITERATIONS = 10
# Distinct out-links of one page per bucket before the page's links are split.
HUB_SPLIT = 1 << 15
# Most rows of the hub table, which is broadcast: hubs are split later in graphs that would have more.
MAX_BROADCAST_HUBS = 2_000_000
# Weighted links per partition of the persisted link table (about 100 MB),
# when that asks for more partitions than the session's shuffle setting.
LINKS_PER_PARTITION = 1_000_000


class NotConvergedError(RuntimeError):
    """Converged PageRank still had pages above the tolerance after the round limit."""


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct (father, child) pairs with their number of copies."""
    return links.groupBy("father", "child").agg(F.count(F.lit(1)).alias("copies"))


class LinkMatrix:
    """Links weighted by ``1 / out-degree``, laid out for repeated propagation.

    ``links`` is a DataFrame of ``(father, child)`` rows.  With
    ``count_copies=True`` parallel rows add weight and out-degree (every row is
    a link); with ``False`` each distinct pair counts once.

    The distinct links (``pairs``) and the out-degrees are written as tables once; the degree
    table tells the hubs apart before any link is shuffled by its page.
    With ``reuse`` the laid-out links stay cached until ``release``.
    """

    def __init__(
        self,
        links: DataFrame,
        *,
        count_copies: bool,
        split: int = HUB_SPLIT,
        partitions: int | None = None,
        reuse: bool = True,
    ):
        self.spark = links.sparkSession
        pairs = _pairs(links.select("father", "child"))
        if not count_copies:
            pairs = pairs.withColumn("copies", F.lit(1).cast("long"))
        self.pairs = storage.materialize(pairs, "link-pairs")
        self.degrees = storage.materialize(self.pairs.groupBy("father").agg(
            F.sum("copies").alias("out_links"), F.count(F.lit(1)).alias("fanout")), "out-degrees")
        sizes = self.degrees.agg(
            F.coalesce(F.sum("out_links"), F.lit(0)).alias("links"), F.coalesce(F.sum("fanout"), F.lit(0)).alias("pairs"),
            F.coalesce(F.max("fanout"), F.lit(0)).alias("most")).first()
        #: Links that count: all rows, or the distinct ones.
        self.size = sizes["links"]
        # No more than pairs / split pages can be hubs, so the table of hubs stays small enough to broadcast.
        split = max(split, -(-sizes["pairs"] // MAX_BROADCAST_HUBS))
        self.hubs = None
        if sizes["most"] > split:
            self.hubs = self.degrees.where(F.col("fanout") > split).select(
                "father", F.ceil(F.col("fanout") / F.lit(split)).cast("int").alias("buckets"))
        # Without hubs every page has one bucket and the links are keyed by page
        # alone; a constant bucket would let the optimizer drop it from the
        # join keys, and the links' partitioning would no longer match.
        self.keys = ["father", "bucket"] if self.hubs is not None else ["father"]
        # At least the session's shuffle partitions: Spark keeps an existing
        # partitioning for a join only when it has that many, and would
        # otherwise shuffle the links every round.  More when the links need it.
        shuffle = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n = partitions or max(shuffle, -(-sizes["pairs"] // LINKS_PER_PARTITION))
        dealt = self.pairs
        if self.hubs is not None:
            bucket = F.coalesce(F.pmod(F.xxhash64("child"), F.col("buckets")), F.lit(0)).cast("int")
            dealt = dealt.join(F.broadcast(self.hubs), "father", "left").select("father", bucket.alias("bucket"), "child", "copies")
        degrees = self._spread(self.degrees.select("father", F.col("out_links").alias("x"))).hint("shuffle_hash")
        weighted = dealt.repartition(n, *self.keys).join(degrees, self.keys)
        self.links = weighted.select(*self.keys, "child", (F.col("copies") / F.col("x")).alias("weight"))
        if reuse:
            self.links = self.links.persist(StorageLevel.MEMORY_AND_DISK)

    def sources(self) -> DataFrame:
        """Every page with at least one out-link, as ``id``."""
        return self.degrees.select(F.col("father").alias("id"))

    def vertices(self) -> DataFrame:
        """Every page that links or is linked, as ``id``."""
        return self.sources().union(self.pairs.select(F.col("child").alias("id"))).distinct()

    def _spread(self, values: DataFrame) -> DataFrame:
        """``(father, x)`` → ``(father, bucket, x)``, one row per bucket of the page."""
        if self.hubs is None:
            return values
        joined = values.join(F.broadcast(self.hubs), "father", "left")
        last = F.coalesce(F.col("buckets"), F.lit(1)) - F.lit(1)
        return joined.select("father", F.explode(F.sequence(F.lit(0), last)).alias("bucket"), "x")

    def carry(self, values: DataFrame) -> DataFrame:
        """``(father, x)`` → ``(father, child, weight, x)``: each page's value at each of its links.

        The values (one row per sending page) are shuffled to the links'
        partitioning and hashed there; the links are streamed in place.
        """
        spread = self._spread(values).hint("shuffle_hash")
        return self.links.join(spread, self.keys).select("father", "child", "weight", "x")

    def contributions(self, values: DataFrame) -> DataFrame:
        """``(father, x)`` → one ``(father, child, share)`` row per link, ``share = x * weight``."""
        return self.carry(values).select("father", "child", (F.col("x") * F.col("weight")).alias("share"))

    def propagate(self, values: DataFrame) -> DataFrame:
        """``(father, x)`` → ``(child, total)``: the weighted sum each target receives."""
        shares = self.contributions(values)
        return shares.groupBy("child").agg(F.sum("share").alias("total"))

    def release(self) -> None:
        self.links.unpersist()


@dataclass
class ConvergedRun:
    """Every delta of a converged run: ``(id, round, delta)``, one row per vertex and round."""

    deltas: DataFrame
    rounds: int
    tolerance: float
    #: Links read (distinct ones if copies don't count), and the pages they start from.
    links: int
    sources: DataFrame

    def ranks(self) -> DataFrame:
        """``(id, pagerank, rounds)``: the sum of a vertex's deltas and its last round."""
        return self.deltas.groupBy("id").agg(
            F.sum("delta").alias("pagerank"), F.max("round").cast("int").alias("rounds")
        )

    def trace(self) -> DataFrame:
        """Per round: vertices receiving a delta, vertices sending, sum of deltas."""
        sending = F.col("delta") > F.lit(self.tolerance)
        return self.deltas.groupBy("round").agg(
            F.count(F.lit(1)).alias("receivers"),
            F.count(F.when(sending, F.lit(1))).alias("senders"),
            F.sum("delta").alias("delta_sum"),
        )


class Rounds:
    """Each round's result as a table written in the shared checkpoint folder.

    Writing a round and reading it back cuts the lineage (the next round's
    plan starts from a file scan, so planning time does not grow with the
    number of rounds) and survives the loss of an executor.  The numbers that
    steer the loop (how many pages send next) are observed on the write
    itself, so a round costs a single Spark job.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.location = storage.new_location(spark, job)

    def add(self, df: DataFrame, step: int, **metrics: Column) -> tuple[DataFrame, dict]:
        path = f"{self.location}/round_{step:06d}"
        observation = Observation(f"{self.location}-{step}")
        observed = df.observe(observation, *[c.alias(k) for k, c in metrics.items()]) if metrics else df
        observed.write.mode("errorifexists").parquet(path)
        # The schema is known, so reading a round back needs no footer scan.
        self.schema = df.schema
        return self.spark.read.schema(df.schema).parquet(path), (observation.get if metrics else {})

    def all(self) -> DataFrame:
        """Every round written so far, as one table."""
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/round_*")


def pagerank_converged(
    links: DataFrame,
    *,
    count_copies: bool = True,
    tolerance: float = TOLERANCE,
    max_rounds: int | None = None,
    split: int = HUB_SPLIT,
) -> ConvergedRun:
    """Converged delta PageRank of every vertex of ``links`` (no rescaling).

    Every endpoint starts with a delta of 0.15.  A delta above the tolerance is
    passed on, split over the page's out-links and damped by 0.85; a delta at
    or under it still counts for its own page.  A page's rank is the sum of its
    deltas; rank reaching a page without out-links is not passed on.  The run
    ends when no delta is above the tolerance; the total delta shrinks every
    round, so it does end.  With ``max_rounds`` it fails instead of going on
    longer.
    """
    matrix = LinkMatrix(links, count_copies=count_copies, split=split)
    rounds = Rounds(links.sparkSession, "pagerank-converged")
    sending = F.col("delta") > F.lit(tolerance)
    senders_seen = F.count(F.when(sending, F.lit(1)))
    try:
        start = matrix.vertices().select("id", F.lit(0).alias("round"), F.lit(RESET).alias("delta"))
        delta, seen = rounds.add(start, 0, senders=senders_seen)
        n_senders = seen["senders"]
        step = 0
        while n_senders > 0:
            step += 1
            if max_rounds is not None and step > max_rounds:
                raise NotConvergedError(f"deltas above {tolerance} remain after {max_rounds} rounds")
            senders = delta.where(sending).select(F.col("id").alias("father"), F.col("delta").alias("x"))
            received = matrix.propagate(senders)
            delta, seen = rounds.add(
                received.select(
                    F.col("child").alias("id"),
                    F.lit(step).alias("round"),
                    (F.lit(DAMPING) * F.col("total")).alias("delta"),
                ),
                step,
                senders=senders_seen,
            )
            n_senders = seen["senders"]
    finally:
        matrix.release()
    return ConvergedRun(deltas=rounds.all(), rounds=step, tolerance=tolerance, links=matrix.size, sources=matrix.sources())


@dataclass
class FixedRun:
    """The rank vector of every round of a fixed-iteration run: ``(id, round, pagerank)``."""

    ranks_by_round: DataFrame
    iterations: int

    def ranks(self) -> DataFrame:
        """``(id, pagerank)`` after the last round."""
        last = self.ranks_by_round.where(F.col("round") == F.lit(self.iterations))
        return last.select("id", "pagerank")

    def trace(self) -> DataFrame:
        """Per round, 0 to the last: pages holding a rank and their total (0 when none)."""
        spark = self.ranks_by_round.sparkSession
        per = self.ranks_by_round.groupBy("round").agg(
            F.count(F.lit(1)).alias("ranked"), F.sum("pagerank").alias("rank_sum"))
        every = spark.range(0, self.iterations + 1).select(F.col("id").cast("int").alias("round"))
        joined = every.join(per, "round", "left")
        return joined.select(
            "round",
            F.coalesce("ranked", F.lit(0).cast("long")).alias("ranked"),
            F.coalesce("rank_sum", F.lit(0.0)).alias("rank_sum"),
        )


def pagerank_fixed(links: DataFrame, *, iterations: int = ITERATIONS, split: int = HUB_SPLIT) -> FixedRun:
    """Fixed-iteration PageRank over the distinct links of ``links``.

    Every source starts at 1.0.  Each round rebuilds the ranks from the
    contributions alone: ``r(v) = 0.15 + 0.85 * sum(r(u) / out(u))`` over links
    ``u → v`` whose source holds a rank.  A page without incoming links drops
    out after the first round, so a page keeps a rank only if a walk of exactly
    ``iterations`` links ends at it; the result may be empty.
    """
    matrix = LinkMatrix(links, count_copies=False, split=split)
    rounds = Rounds(links.sparkSession, "pagerank-fixed")
    ranked = F.count(F.lit(1))
    try:
        start = matrix.sources().select("id", F.lit(0).alias("round"), F.lit(1.0).alias("pagerank"))
        ranks, seen = rounds.add(start, 0, ranked=ranked)
        n = seen["ranked"]
        for step in range(1, iterations + 1):
            values = ranks.select(F.col("id").alias("father"), F.col("pagerank").alias("x"))
            received = matrix.propagate(values)
            ranks, seen = rounds.add(
                received.select(
                    F.col("child").alias("id"),
                    F.lit(step).alias("round"),
                    (F.lit(RESET) + F.lit(DAMPING) * F.col("total")).alias("pagerank"),
                ),
                step,
                ranked=ranked,
            )
            n = seen["ranked"]
    finally:
        matrix.release()
    return FixedRun(ranks_by_round=rounds.all(), iterations=iterations)


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """One message step over distinct links: ``(father, child, contribution)``.

    ``contribution = rank(father) / out(father)`` where ``out`` counts distinct
    children.  Fathers without a rank in ``ranks(id, pagerank)`` send nothing.
    """
    matrix = LinkMatrix(links, count_copies=False, reuse=False)
    values = ranks.select(F.col("id").alias("father"), F.col("pagerank").alias("x"))
    return matrix.contributions(values).select("father", "child", F.col("share").alias("contribution"))


def rank_step(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """One round of fixed-iteration PageRank: ``(id, 0.15 + 0.85 * received)``."""
    matrix = LinkMatrix(links, count_copies=False, reuse=False)
    values = ranks.select(F.col("id").alias("father"), F.col("pagerank").alias("x"))
    received = matrix.propagate(values)
    return received.select(
        F.col("child").alias("id"), (F.lit(RESET) + F.lit(DAMPING) * F.col("total")).alias("pagerank")
    )


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Rescale ``(id, pagerank)`` so the ranks sum to the number of vertices.

    The two totals are one aggregate row, read on the driver and applied as
    literals, so the rescaling is a narrow projection.
    """
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("pagerank").alias("s")).first()
    if not totals["n"]:
        return ranks.select("id", "pagerank")
    factor = float(totals["n"]) / float(totals["s"])
    return ranks.select("id", (F.col("pagerank") * F.lit(factor)).alias("pagerank"))
