"""Delivery-profile report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit import DEFAULT_AS_OF
from parcelkit.operators import profiles as pr
from parcelkit.sources.tables import read_table


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_snapshot")


def dominant_pickup_type_share(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of delivered parcels per dominant pickup-point type over the last two years."""
    return pr.dominant_type_share(read_table(spark, data_dir, "parcel_facts"), as_of)


def dominant_delivery_mode_share(spark: SparkSession, data_dir: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of delivered shipments per dominant delivery mode over the last two years."""
    return pr.dominant_mode_share(_snapshot(spark, data_dir), as_of)


def monthly_delivery_mode_share(spark: SparkSession, data_dir: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dominant delivery-mode shares per month of the shipment's first event."""
    return pr.monthly_dominant_mode_share(_snapshot(spark, data_dir), as_of)


def delivery_mode_mix_share(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of delivered shipments that used only PUDO, only APM, or both."""
    return pr.mode_mix_share(_snapshot(spark, data_dir), as_of)


def recipient_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered rows per French recipient department."""
    return pr.recipient_department_share(_snapshot(spark, data_dir))


def sender_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered rows with a sender city per sender department and country."""
    return pr.sender_department_share(_snapshot(spark, data_dir))


def order_frequency_12m(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Delivered French shipments, distinct recipient e-mails and their ratio, last twelve months."""
    return pr.order_frequency(_snapshot(spark, data_dir), as_of)


def approx_order_frequency(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sketch-based order frequency over the last twelve months."""
    return pr.approx_order_frequency(_snapshot(spark, data_dir), as_of)


def approx_distinct_recipients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct recipients per French department."""
    return pr.approx_recipients_by_department(_snapshot(spark, data_dir))
