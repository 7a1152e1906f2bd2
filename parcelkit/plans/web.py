"""Web-user marketing jobs and pickup-point reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit import DEFAULT_AS_OF, store
from parcelkit.operators import web_users as wu
from parcelkit.operators.retention import recipient_retention
from parcelkit.sources.exports import export_csv
from parcelkit.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "web_users"), read_table(spark, data_dir, "parcel_events"),
            read_table(spark, data_dir, "pickup_locations"))


def pickup_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickup-point codes of staffed points and lockers, with their type."""
    return wu.pickup_point_lookup(read_table(spark, data_dir, "pickup_locations"))


def recipient_retention_by_cohort(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each monthly cohort of new recipients that receives parcels again, per month since."""
    return recipient_retention(read_table(spark, data_dir, "parcel_events"), as_of)


def pickup_point_activity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct parcels dropped at and delivered to each pickup point, last 36 months."""
    return wu.pickup_point_activity(read_table(spark, data_dir, "parcel_events"),
                                    read_table(spark, data_dir, "pickup_locations"), as_of)


def _segmentation(spark, data_dir, as_of, keep_prospects, out_dir, name) -> DataFrame:
    users, events, locations = _inputs(spark, data_dir)
    segments = store.materialize(
        wu.web_user_segments(users, events, locations, as_of, keep_prospects=keep_prospects), name)
    export_csv(segments, out_dir or store.new_folder(spark, f"exports/{name}"))
    return segments


def web_user_segmentation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Profile of opted-in French users with a recent parcel; exported as one CSV."""
    return _segmentation(spark, data_dir, as_of, False, out_dir, "user_segmentation")


def web_user_segmentation_with_prospects(spark: SparkSession, data_dir: str,
                                         as_of: str = DEFAULT_AS_OF,
                                         out_dir: str | None = None) -> DataFrame:
    """Profile of all opted-in French users, prospects included; exported as one CSV."""
    return _segmentation(spark, data_dir, as_of, True, out_dir, "user_segmentation_prospects")


def recency_segment_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Opted-in French users per client status and recency band."""
    users, events, locations = _inputs(spark, data_dir)
    return wu.recency_counts(wu.web_user_segments(users, events, locations, as_of, keep_prospects=True))
