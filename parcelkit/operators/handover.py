"""Announcement-to-handover reports over the shipment master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import store
from parcelkit.functions.dates import year_month
from parcelkit.functions.shares import percent
from parcelkit.operators.quantiles import exact_median
from parcelkit.operators.shipments import parse_events

# Tracking codes of the status funnel, in funnel order: handover to the carrier,
# delivery, return to sender.
FUNNEL_CODES = {"handed_over": "PEC", "delivered": "LIV", "returned": "RET"}

_MICROS_PER_HOUR = 3_600_000_000.0


def _delays(handled: DataFrame) -> DataFrame:
    micros = F.timestamp_diff("MICROSECOND", F.col("dateannonce"), F.col("date_premier_pec"))
    return handled.select("marquetech", year_month(F.col("dateannonce")).alias("month"),
                          micros.alias("delay_us"),
                          (micros / F.lit(_MICROS_PER_HOUR)).alias("delay_hours"))


def handover_delay_by_month(handled: DataFrame) -> DataFrame:
    """Shipments, mean and exact median delay (hours) per brand and announcement month."""
    keys = ["marquetech", "month"]
    # written once: the mean and the median both read the narrow delay table
    delays = store.materialize(_delays(handled).select(*keys, "delay_us"), "handover-delays")
    # the mean is taken on exact integer microseconds, then scaled once
    stats = delays.groupBy(*keys).agg(
        F.count("*").alias("shipments"),
        (F.sum(F.col("delay_us").cast("decimal(38,0)")).cast("double") / F.count("*") / F.lit(_MICROS_PER_HOUR)).alias("avg_delay_hours"))
    median = exact_median(delays, keys, "delay_us", scale=_MICROS_PER_HOUR, written=True)
    return stats.join(median, keys, "left").select(
        *keys, "shipments", "avg_delay_hours", F.col("median").alias("median_delay_hours"))


def approx_delay_quantiles(handled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact shipment count and approximate p50/p90 delay (hours) per brand.

    ``percentile_approx`` keeps a bounded quantile sketch per brand and task;
    ``accuracy`` 10000 bounds the rank error to 0.01% of the count.
    """
    q = F.percentile_approx("delay_hours", [0.5, 0.9], accuracy)
    return (_delays(handled).groupBy("marquetech")
            .agg(F.count("*").alias("shipments"), q.alias("q"))
            .select("marquetech", "shipments", F.col("q")[0].alias("p50_delay_hours"),
                    F.col("q")[1].alias("p90_delay_hours")))


def handover_rate_by_retailer(master: DataFrame, first: DataFrame) -> DataFrame:
    """Master shipments and the share handed over, per retailer (NULL is a retailer)."""
    ids = first.select(F.col("id_expedition").alias("idfast"), F.lit(1).alias("_handed"))
    stats = (master.join(ids, "idfast", "left")
             .groupBy("codeenseigne")
             .agg(F.count("*").alias("shipments"), F.count("_handed").alias("handed_over")))
    return stats.select("codeenseigne", "shipments", "handed_over",
                        percent(F.col("handed_over"), F.col("shipments")).alias("handover_pct"))


def phone_quality_by_brand(master: DataFrame) -> DataFrame:
    """Share of master shipments with a usable sender and recipient phone, per brand."""
    stats = master.groupBy("marquetech").agg(
        F.count("*").alias("shipments"),
        F.count("expediteur_telephone").alias("_s"),
        F.count("destinataire_telephone").alias("_r"))
    return stats.select("marquetech", "shipments",
                        percent(F.col("_s"), F.col("shipments")).alias("sender_phone_pct"),
                        percent(F.col("_r"), F.col("shipments")).alias("recipient_phone_pct"))


def status_funnel(master: DataFrame, events: DataFrame) -> DataFrame:
    """Master shipments per brand and announcement month, and how many of them
    reached each tracking status (any event of that exact code, any date).

    Events are reduced to one row of status flags per shipment before the
    join, so the join sees one row per shipment on each side.
    """
    flags = (parse_events(events)
             .filter(F.col("parsed") & F.col("id_expedition").isNotNull()
                     & F.col("code").isin(list(FUNNEL_CODES.values())))
             .groupBy(F.col("id_expedition").alias("idfast"))
             .agg(*[F.bool_or(F.col("code") == code).alias(name) for name, code in FUNNEL_CODES.items()]))
    joined = master.select("idfast", "marquetech", year_month(F.col("dateannonce")).alias("month")) \
        .join(flags, "idfast", "left")
    counts = joined.groupBy("marquetech", "month").agg(
        F.count("*").alias("shipments"),
        *[F.count_if(F.col(name)).alias(name) for name in FUNNEL_CODES])
    return counts.select(
        "marquetech", "month", "shipments", *FUNNEL_CODES,
        percent(F.col("delivered"), F.col("shipments")).alias("delivered_pct"))
