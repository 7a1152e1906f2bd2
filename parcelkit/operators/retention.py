"""How many recipients of each monthly cohort receive parcels again later.

Each recipient is reduced to the set of months with a parcel, which no number of
parcels can make large. Months without activity are added to the finished counts,
so silence costs a row per cohort and month, not per recipient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions.dates import ts
from parcelkit.functions.keys import email_key
from parcelkit.functions.shares import percent


def recipient_retention(parcel_events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cohort size, active recipients and their share, per cohort month and months since."""
    month = lambda c: F.year(c) * 12 + F.month(c) - 1
    active = (parcel_events.filter((F.col("status") == "Shipped") & (F.col("creation_date") <= ts(as_of)))
              .select(email_key("recipient_email").alias("recipient"), month(F.col("creation_date")).alias("month")).filter("recipient <> ''")
              .groupBy("recipient").agg(F.collect_set("month").alias("months")).select(F.array_min("months").alias("first"), "months"))
    counts = (active.select("first", F.explode("months").alias("month")).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count("*").alias("active_recipients")))
    by_cohort = counts.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("months_since", "active_recipients"))).alias("active"))
    every = by_cohort.select("first", "active", F.explode(F.sequence(F.lit(0), month(ts(as_of)) - F.col("first"))).alias("months_since"))
    size, still = F.col("active")[F.lit(0)], F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("bigint"))
    return every.select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"), "months_since",
                        size.alias("cohort_size"), still.alias("active_recipients"), percent(still, size).alias("retention_pct"))
