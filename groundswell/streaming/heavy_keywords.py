"""Daily heavy-hitter keywords, tracked in a sketch whose size is independent of the vocabulary.

Uses a Misra-Gries summary, merged per batch as in Agarwal et al., "Mergeable Summaries" (PODS 2012).
With fewer than k counters it undercounts by at most 1/k of all occurrences, regardless of how the
stream is split into batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size, when

from groundswell.functions.text import Lexicon
from groundswell.functions.times import utc_date
from groundswell.operators.counts import KEYWORD
from groundswell.operators.terms import explode_terms, with_keyword_terms
from groundswell.plans.ranking import top_k
from groundswell.schemas import DATE, LONG, STRING, record
from groundswell.settings import Lateness
from groundswell.sources.table import LoadId, Table, partition_by_column
from groundswell.streaming.service import Flow, Service
from groundswell.streaming.state import new_posts, late_post_side_output

# The row with a null keyword holds the exact total of occurrences for its date.
_COUNTER_SCHEMA = record(post_date=DATE, normalized_keyword=STRING, count=LONG)


class HeavyHitterSummary:
    """A persisted Misra-Gries summary with at most ``counters`` rows per date."""

    def __init__(self, spark: SparkSession, path: str, counters: int = 1000) -> None:
        self.table = Table(
            spark, path, _COUNTER_SCHEMA, partition_by_column("post_date")
        )
        self.counters = counters

    def add(self, posts: DataFrame, load: LoadId | None = None) -> None:
        """Merge the ``terms`` of ``posts`` into the summary for each post date."""
        dated_posts = posts.withColumn("post_date", utc_date("created_at"))
        keyword_counts = explode_terms(dated_posts, KEYWORD).select(
            "post_date", KEYWORD, lit(1).alias("count")
        )
        totals = dated_posts.select("post_date", size("terms").alias("count"))
        self.table.merge(
            keyword_counts.unionByName(totals, allowMissingColumns=True),
            self._summarize,
            load,
        )

    def read(self) -> DataFrame:
        """Return each date's heavy hitters with their approximate frequencies.

        Includes every keyword with at least 2/``counters`` of the date's occurrences, and none below 1/``counters``.
        """
        total = F.max(when(col(KEYWORD).isNull(), col("count"))).over(
            Window.partitionBy("post_date")
        )
        return (
            self.table.read()
            .select(
                "post_date",
                KEYWORD,
                col("count").alias("approx_frequency"),
                total.alias("total_occurrences"),
            )
            .filter(col(KEYWORD).isNotNull())
            .filter(col("approx_frequency") * self.counters >= col("total_occurrences"))
        )

    def _summarize(self, counters: DataFrame) -> DataFrame:
        """Sum counters by date and keyword, subtract each date's k-th largest count, and keep the positive ones."""
        group_keys = ["post_date", "is_total"]
        order_by = [desc("count"), KEYWORD]
        summed = (
            counters.groupBy("post_date", KEYWORD)
            .agg(F.sum("count").alias("count"))
            .withColumn("is_total", col(KEYWORD).isNull())
        )
        is_kth = ~col("is_total") & (col("rank") == self.counters)
        kth_count = F.max(when(is_kth, col("count")).otherwise(0)).over(
            Window.partitionBy(*group_keys)
        )
        return (
            top_k(summed, group_keys, order_by, self.counters)
            .withColumn("count", col("count") - kth_count)
            .filter(col("count") > 0)
        )


def build_heavy_keyword_service(
    deliveries: DataFrame,
    summary: HeavyHitterSummary,
    checkpoint: str,
    lexicon: Lexicon,
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that adds the keywords of each on-time post to ``summary``."""
    posts = with_keyword_terms(new_posts(deliveries, lateness, "text"), lexicon).select(
        "created_at", "terms"
    )
    late_output = late_post_side_output(deliveries, lateness, checkpoint)
    return Service(checkpoint, Flow("summary", posts, summary.add, aside=late_output))
