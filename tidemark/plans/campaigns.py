"""Purchases credited to the campaign page that their user saw last before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import minute_index
from tidemark.plans.access import access_cleaned
from tidemark.plans.access_sql import CLEANED

#: Categories of campaign pages.
CAMPAIGNS = ["campaign", "キャンペーン"]


def attribution_of(cleaned: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per campaign its visits, visitors and the purchases credited to it; null for those without one.

    A user's rows are cut into spans of ``lookback_days``, and a visit is also shown to the span after
    its own, so that users with very many rows are dealt over several tasks.
    """
    span = F.floor(minute_index(F.col("timestamp")) / (lookback_days * 1440))
    rows = cleaned.select("user_id", "timestamp", "page", "action", span.alias("_span"),
                          F.coalesce(F.col("page_category").isin(CAMPAIGNS), F.lit(False)).alias("_visit"))
    visits = rows.where("_visit")
    shown = visits.select("user_id", F.explode(F.array("_span", F.col("_span") + 1)).alias("_span"), "timestamp",
                          F.struct("timestamp", "page").alias("_seen"), F.lit(False).alias("_buys"))
    buys = rows.where(F.col("action") == "purchase").select(
        "user_id", "_span", "timestamp", F.lit(None).cast(shown.schema["_seen"].dataType).alias("_seen"), F.lit(True).alias("_buys"))
    so_far = Window.partitionBy("user_id", "_span").orderBy("timestamp")                # rows of the same time included
    last = shown.unionByName(buys).withColumn("_last", F.max("_seen").over(so_far)).where("_buys")
    recent = F.col("_last.timestamp") >= F.col("timestamp") - F.make_dt_interval(days=F.lit(lookback_days))
    credited = last.select(F.when(recent, F.col("_last.page")).alias("campaign"), F.lit(None).cast("string").alias("visitor"))
    seen = visits.select(F.col("page").alias("campaign"), F.col("user_id").alias("visitor"))
    return seen.unionByName(credited).groupBy("campaign").agg(
        F.count("visitor").alias("visit_count"), F.count_distinct("visitor").alias("visitor_count"),
        F.count_if(F.col("visitor").isNull()).alias("purchase_count"))


def campaign_attribution(spark: SparkSession, root: str, lookback_days: int = 7) -> DataFrame:
    """Visits and credited purchases of each campaign in the cleaned access log."""
    return attribution_of(access_cleaned(spark, root), lookback_days)


CAMPAIGN_ATTRIBUTION = f"""WITH {CLEANED},
visits AS (SELECT user_id, timestamp AS seen, page FROM cleaned WHERE page_category IN ('campaign', 'キャンペーン')),
purchases AS (SELECT user_id, timestamp, row_number() OVER () AS n FROM cleaned WHERE action = 'purchase'),
credited AS (
  SELECT n, arg_max(page, (seen, page)) AS page
  FROM purchases p LEFT JOIN visits v ON p.user_id = v.user_id AND seen BETWEEN timestamp - INTERVAL 7 DAY AND timestamp GROUP BY n)
SELECT page AS campaign, count(user_id) AS visit_count, count(DISTINCT user_id) AS visitor_count, count(n) AS purchase_count
FROM (SELECT page, user_id, NULL AS n FROM visits UNION ALL SELECT page, NULL, n FROM credited) GROUP BY page"""

REFERENCE_SQL = {"campaign_attribution": CAMPAIGN_ATTRIBUTION}
