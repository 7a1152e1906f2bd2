"""Who a campaign may write to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions.keys import email_key
from parcelkit.operators.web_users import kept_events, recency_band

# One '@' with text on both sides, and no white space.
ADDRESS = r"\A[^@\s\u00A0]+@[^@\s\u00A0]+\z"


def campaign_audience(optin: DataFrame, optout: DataFrame, users: DataFrame, events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per valid address that consented in the opt-in list or as a web user, and never opted out.

    Addresses are compared trimmed and upper-cased. ``last_parcel_date`` is the
    latest parcel that the address received in the last 36 months, if any.
    Both sources are stacked and grouped, so merging them takes one shuffle, and
    events are reduced to a row per address before they meet the audience.
    """
    def source(df: DataFrame, listed: bool) -> DataFrame:
        return df.select(email_key("email").alias("email"), F.lit(listed).alias("listed")).filter(F.col("email").rlike(ADDRESS))

    people = (source(optin, True).union(source(users.filter("is_email_optin"), False))
              .groupBy("email").agg(F.bool_or("listed").alias("in_optin_list"), F.bool_or(~F.col("listed")).alias("is_web_user")))
    gone = optout.select(email_key("email_optout").alias("email")).filter(F.col("email").isNotNull())
    received = (kept_events(events, as_of).groupBy(email_key("recipient_email").alias("email"))
                .agg(F.max(F.to_date("creation_date")).alias("last_parcel_date")))
    return (people.join(gone, "email", "left_anti").join(received, "email", "left")
            .withColumn("usage_recency_segment", recency_band("last_parcel_date", as_of)))
