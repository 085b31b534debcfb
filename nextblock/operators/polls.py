"""Tip-height polls: snapshot triggers and poller health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.functions.time import floor_to_minutes
from nextblock.operators.ordered import previous_in_group


def tip_changes(polls: DataFrame) -> DataFrame:
    """The first successful poll per feed and every poll whose height differs from the last known one.

    Failed polls (NULL height) are skipped and leave the known height as it
    was.  A lower height counts as a change; the same height polled twice does
    not.  Ordered by ``polled_at`` then ``poll_id``, in day chunks per feed.
    """
    ok = polls.filter(F.col("tip_height").isNotNull()).select("poll_id", "feed", "polled_at", "tip_height")
    prev = previous_in_group(
        ok, key=["feed"], order=["polled_at", "poll_id"], carry=["tip_height"],
        chunk=floor_to_minutes("polled_at", 1440),
    )
    return prev.filter(~F.col("has_prev") | (F.col("prev_tip_height") != F.col("tip_height"))).select(
        "poll_id", "feed", "polled_at", "tip_height", F.col("prev_tip_height").alias("previous_height")
    )


def poll_health(polls: DataFrame) -> DataFrame:
    """Per feed and hour: polls, failures, repeated polls, tip changes and the top height."""
    p = polls.withColumn("hour", floor_to_minutes("polled_at", 60))
    # NULL heights group together here, so a retried failed poll counts as a repeat.
    pairs = p.groupBy("feed", "hour", "polled_at", "tip_height").agg(F.count(F.lit(1)).alias("n"))
    per_hour = pairs.groupBy("feed", "hour").agg(
        F.sum("n").alias("polls"),
        F.sum(F.when(F.col("tip_height").isNull(), F.col("n")).otherwise(0)).alias("failed"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.max("tip_height").alias("max_height"),
    )
    changes = tip_changes(polls).groupBy("feed", floor_to_minutes("polled_at", 60).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"))
    out = per_hour.join(changes, ["feed", "hour"], "left")
    return out.select(
        "feed", "hour", F.col("polls").cast("bigint"), F.col("failed").cast("bigint"),
        F.col("repeated").cast("bigint"), F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        "max_height",
    )


# What tip_changes returns, stated in SQL over the poll log: successful polls whose
# height differs from the feed's previous successful poll.
TIP_CHANGES_SQL = """
SELECT poll_id, feed, polled_at, tip_height, previous_height
FROM (
  SELECT poll_id, feed, polled_at, tip_height,
         lag(tip_height) OVER (PARTITION BY feed ORDER BY polled_at, poll_id) AS previous_height,
         row_number() OVER (PARTITION BY feed ORDER BY polled_at, poll_id) AS rn
  FROM tip_polls WHERE tip_height IS NOT NULL
) t
WHERE rn = 1 OR previous_height <> tip_height
"""

# What poll_health returns, stated in SQL over the poll log.
POLL_HEALTH_SQL = """
WITH p AS (SELECT *, date_trunc('hour', polled_at) AS hour FROM tip_polls),
pairs AS (SELECT feed, hour, count(*) AS n FROM p GROUP BY feed, hour, polled_at, tip_height),
ch AS (
  SELECT feed, date_trunc('hour', polled_at) AS hour, count(*) AS changes FROM (
    SELECT feed, polled_at, tip_height,
           lag(tip_height) OVER (PARTITION BY feed ORDER BY polled_at, poll_id) AS prev,
           row_number() OVER (PARTITION BY feed ORDER BY polled_at, poll_id) AS rn
    FROM tip_polls WHERE tip_height IS NOT NULL) t
  WHERE rn = 1 OR prev <> tip_height GROUP BY 1, 2
),
agg AS (
  SELECT feed, hour, count(*) AS polls, count(*) FILTER (WHERE tip_height IS NULL) AS failed,
         max(tip_height) AS max_height FROM p GROUP BY feed, hour
)
SELECT a.feed, a.hour, a.polls, a.failed,
       a.polls - (SELECT count(*) FROM pairs q WHERE q.feed = a.feed AND q.hour = a.hour) AS repeated,
       coalesce(c.changes, 0) AS changes, a.max_height
FROM agg a LEFT JOIN ch c ON a.feed = c.feed AND a.hour = c.hour
"""
