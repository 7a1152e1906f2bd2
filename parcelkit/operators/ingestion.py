"""How late the landed feeds arrive, to size streaming lateness allowances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.shipments import parse_announcements, parse_events

_DAY_US = 24 * 3_600_000_000


def late_ingestion(announcements: DataFrame, events: DataFrame) -> DataFrame:
    """Rows, rows landed over 24 h after their event time, and the largest lateness
    (hours), per feed and landing day. Rows without a parseable event time are
    left out; copies count."""
    ann = (parse_announcements(announcements, keep=("ingested_at",))
           .filter(F.col("parsed") & F.col("dateannonce").isNotNull())
           .select(F.lit("announcements").alias("feed"), "ingested_at",
                   F.col("dateannonce").alias("event_time")))
    ev = (parse_events(events, keep=("ingested_at",))
          .filter(F.col("parsed") & F.col("event_time").isNotNull())
          .select(F.lit("shipment_events").alias("feed"), "ingested_at", "event_time"))
    lateness = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingested_at"))
    return (ann.unionByName(ev)
            .select("feed", F.to_date("ingested_at").alias("day"), lateness.alias("_us"))
            .groupBy("feed", "day")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("_us") > F.lit(_DAY_US)).alias("late_rows"),
                 F.max(F.col("_us") / F.lit(3_600_000_000.0)).alias("max_lateness_hours")))
