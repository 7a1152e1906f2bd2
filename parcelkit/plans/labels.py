"""Label-volume jobs and the monthly segment export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit import DEFAULT_AS_OF, DEFAULT_SINCE, store
from parcelkit.operators import labels as lb
from parcelkit.sources.exports import export_parquet
from parcelkit.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "parcels"), read_table(spark, data_dir, "web_users")


def monthly_label_segments(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE,
                           out_dir: str | None = None) -> DataFrame:
    """Monthly label band per private sender (pair count), exported as one Parquet file."""
    parcels, users = _inputs(spark, data_dir)
    out_dir = out_dir or store.new_folder(spark, "exports/volume_etiquettes")
    export_parquet(lb.monthly_label_segments(parcels, users, since), out_dir)
    return spark.read.parquet(out_dir)


def monthly_label_segments_by_parcel(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE,
                                     out_dir: str | None = None) -> DataFrame:
    """Monthly label band per private sender, each label matched to itself; one Parquet file."""
    parcels, users = _inputs(spark, data_dir)
    out_dir = out_dir or store.new_folder(spark, "exports/volume_etiquettes_par_colis")
    export_parquet(lb.monthly_label_segments_by_parcel(parcels, users, since), out_dir)
    return spark.read.parquet(out_dir)


def monthly_label_segment_counts(spark: SparkSession, data_dir: str,
                                 since: str = DEFAULT_SINCE) -> DataFrame:
    """Senders per year, month and label-volume band."""
    parcels, users = _inputs(spark, data_dir)
    return lb.segment_counts(lb.monthly_label_segments_by_parcel(parcels, users, since))


def label_volume_by_brand_channel_month(spark: SparkSession, data_dir: str,
                                        since: str = DEFAULT_SINCE) -> DataFrame:
    """Labels and distinct senders per brand, billing channel and month."""
    return lb.label_volume(read_table(spark, data_dir, "parcels"), since)


def sender_volume_top(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Top 100 sender accounts by labels created in the last twelve months."""
    return lb.top_senders(read_table(spark, data_dir, "parcels"), as_of)
