"""Jobs building the customer e-mail base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF, store
from parcelkit.operators import customers as cu
from parcelkit.operators import shipments as sh
from parcelkit.plans import shipments as shipment_jobs
from parcelkit.sources.tables import read_table, save_table


def account_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct account flags per normalised e-mail of active members."""
    return cu.account_flags(read_table(spark, data_dir, "accounts"), as_of)


def customer_activity_cohorts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Customer e-mail base with account and cohort flags; written as a Parquet table."""
    base = cu.activity_cohorts(read_table(spark, data_dir, "recruits"),
                               read_table(spark, data_dir, "accounts"), as_of)
    path = out_dir or store.new_folder(spark, "customer_email_base")
    base.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def customer_recruitment_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                               table: str = "customer_recruitment") -> DataFrame:
    """Derive every customer's first activity, roles and returns from handled shipments, and write them as a catalog table.

    The result can take the place of ``recruits`` in ``activity_cohorts``.
    """
    events = read_table(spark, data_dir, "shipment_events")
    handled = sh.handled_shipments(sh.shipment_master(read_table(spark, data_dir, "announcements"), as_of), sh.first_handover(events, as_of))
    return save_table(cu.recruitment(handled, events), table)


def cohort_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per recruitment cohort."""
    base = cu.activity_cohorts(read_table(spark, data_dir, "recruits"),
                               read_table(spark, data_dir, "accounts"), as_of)
    return cu.cohort_summary(base)


SESSION_TABLES = ("datalake_client", "client", "base_client_email")


def segmentation_database_build(spark: SparkSession, data_dir: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole customer segmentation: shipment master, handled shipments
    and the customer e-mail base, each written once and registered as a
    session view (``datalake_client``, ``client``, ``base_client_email``).

    Returns one row per table with its row count.
    """
    master = shipment_jobs.shipment_master_build(spark, data_dir, as_of)
    first = sh.first_handover(read_table(spark, data_dir, "shipment_events"), as_of)
    handled = store.materialize(sh.handled_shipments(master, first), "handled_shipments")
    base = customer_activity_cohorts(spark, data_dir, as_of)
    tables = dict(zip(SESSION_TABLES, (master, handled, base)))
    counts = None
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        c = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
