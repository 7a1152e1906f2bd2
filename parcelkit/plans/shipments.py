"""Jobs over landed announcements and tracking events.

Reports on the shipment master take a written one as ``master``, a folder or
``catalog:<schema>.<table>``, and then don't read the announcements. Without it
they build the master first, which parses every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF, store
from parcelkit.operators import handover as ho
from parcelkit.operators import identity, ingestion, journeys
from parcelkit.operators import shipments as sh
from parcelkit.sources.tables import open_written, read_table


def _announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "announcements")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_events")


def announcement_flatten(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed fields of every valid announcement of the four-year window."""
    return sh.flatten_announcements(_announcements(spark, data_dir), as_of)


def shipment_master_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Build the shipment master and write it as a Parquet table; returns the table."""
    master = sh.shipment_master(_announcements(spark, data_dir), as_of)
    path = out_dir or store.new_folder(spark, "shipment_master")
    master.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def shipment_master_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Every version of each master row with its validity period; written as a Parquet table."""
    path = out_dir or store.new_folder(spark, "shipment_master_history")
    store.write_table(sh.master_history(_announcements(spark, data_dir), as_of), path)
    return spark.read.parquet(path)


def shipment_journey_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Handover, delivery and return times of every tracked shipment; written as a Parquet table."""
    path = out_dir or store.new_folder(spark, "shipment_journeys")
    store.write_table(journeys.shipment_journeys(_events(spark, data_dir)), path)
    return spark.read.parquet(path)


def lost_parcel_search(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 10, master: str | None = None) -> DataFrame:
    """Shipments handed over ``days`` or more before ``as_of`` and neither delivered nor returned, with where each was last seen."""
    events = _events(spark, data_dir)
    handled = sh.handled_shipments(_master(spark, data_dir, as_of, master), sh.first_handover(events, as_of))
    return journeys.lost_shipments(handled, events, as_of, days)


def _master(spark: SparkSession, data_dir: str, as_of: str, master: str | None = None) -> DataFrame:
    return open_written(spark, master) if master else sh.shipment_master(_announcements(spark, data_dir), as_of)


def phone_cleaning(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Normalised phones and the plausible number per party, per master shipment."""
    master = _master(spark, data_dir, as_of, master)
    return master.select("idfast", "expediteur_telephone1", "expediteur_telephone2",
                         "expediteur_telephone", "destinataire_telephone1",
                         "destinataire_telephone2", "destinataire_telephone")


def latest_announcement_per_shipment(spark: SparkSession, data_dir: str,
                                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest valid announcement time per shipment and how many rows it replaced."""
    return sh.announcement_versions(_announcements(spark, data_dir), as_of)


def duplicate_announcements_report(spark: SparkSession, data_dir: str,
                                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shipments announced more than once in the window."""
    return sh.duplicate_announcements(_announcements(spark, data_dir), as_of)


def first_handover_events(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First handover per shipment over all history, kept when in the last four years."""
    return sh.first_handover(_events(spark, data_dir), as_of)


def handled_shipments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      out_dir: str | None = None, master: str | None = None) -> DataFrame:
    """Master shipments handed over to the carrier; written as a Parquet table."""
    handled = sh.handled_shipments(_master(spark, data_dir, as_of, master),
                                   sh.first_handover(_events(spark, data_dir), as_of))
    path = out_dir or store.new_folder(spark, "handled_shipments")
    handled.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def announced_not_handed_over(spark: SparkSession, data_dir: str,
                              as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Master shipments that never got a handover event."""
    master = _master(spark, data_dir, as_of, master)
    return sh.not_handed_over(master, _events(spark, data_dir))


def handover_delay_by_brand_month(spark: SparkSession, data_dir: str,
                                  as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Mean and exact median announcement-to-handover delay per brand and month."""
    handled = sh.handled_shipments(_master(spark, data_dir, as_of, master),
                                   sh.first_handover(_events(spark, data_dir), as_of))
    return ho.handover_delay_by_month(handled)


def approx_handover_delay_quantiles(spark: SparkSession, data_dir: str,
                                    as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Approximate p50/p90 announcement-to-handover delay per brand."""
    handled = sh.handled_shipments(_master(spark, data_dir, as_of, master),
                                   sh.first_handover(_events(spark, data_dir), as_of))
    return ho.approx_delay_quantiles(handled)


def handover_rate_by_retailer(spark: SparkSession, data_dir: str,
                              as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Share of master shipments handed over, per retailer."""
    master = _master(spark, data_dir, as_of, master)
    return ho.handover_rate_by_retailer(master, sh.first_handover(_events(spark, data_dir), as_of))


def phone_quality_by_brand(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Share of master shipments with usable phones, per brand."""
    return ho.phone_quality_by_brand(_master(spark, data_dir, as_of, master))


def customer_identity_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """E-mails grouped into identities through shared validated phones."""
    return identity.identity_groups(_master(spark, data_dir, as_of, master))


def late_ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lateness per feed and landing day."""
    return ingestion.late_ingestion(_announcements(spark, data_dir), _events(spark, data_dir))


def announcement_validation_quarantine(spark: SparkSession, data_dir: str,
                                       out_dir: str | None = None) -> DataFrame:
    """Validate every landed announcement and route it, in one pass.

    Rows are written once under ``out_dir`` partitioned by outcome: valid rows
    go onward to ``outcome=valid`` and rejected rows, with their reason, to the
    quarantine table ``outcome=quarantine``. Returns every landed row with
    ``reject_reason`` (NULL when valid).
    """
    checked = sh.validate_announcements(_announcements(spark, data_dir))
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    path = out_dir or store.new_folder(spark, "announcement_checks")
    checked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("json", "ingested_at", "reject_reason")


def valid_announcements_table(spark: SparkSession, checks_dir: str) -> DataFrame:
    """The valid rows written by ``announcement_validation_quarantine``."""
    return spark.read.parquet(f"{checks_dir.rstrip('/')}/outcome=valid").drop("reject_reason")


def quarantine_table(spark: SparkSession, checks_dir: str) -> DataFrame:
    """The rejected rows, with their reason, written by ``announcement_validation_quarantine``."""
    return spark.read.parquet(f"{checks_dir.rstrip('/')}/outcome=quarantine")


def shipment_status_funnel(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, master: str | None = None) -> DataFrame:
    """Master shipments per brand and month that were handed over, delivered, returned."""
    return ho.status_funnel(_master(spark, data_dir, as_of, master), _events(spark, data_dir))
