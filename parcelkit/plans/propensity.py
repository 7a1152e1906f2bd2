"""Propensity-scoring jobs (see ``parcelkit.operators.propensity``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit import DEFAULT_AS_OF
from parcelkit.operators.mode_evaluation import evaluate_mode_model
from parcelkit.operators import propensity as pm
from parcelkit.sources.tables import read_table


def delivery_mode_preference(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per recipient: chance that the next delivery goes to a locker rather than a pickup point."""
    return pm.delivery_mode_preference(read_table(spark, data_dir, "parcel_snapshot"), as_of)


def optout_propensity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per subscribed contact: chance of opting out in the next six months."""
    return pm.optout_propensity(read_table(spark, data_dir, "optin"),
                                read_table(spark, data_dir, "optout"),
                                read_table(spark, data_dir, "web_users"), as_of)


def reorder_propensity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per web account: chance of receiving a parcel in the next three months."""
    return pm.reorder_propensity(read_table(spark, data_dir, "web_users"),
                                 read_table(spark, data_dir, "parcel_events"), as_of)


def delivery_mode_preference_evaluation(spark: SparkSession, data_dir: str, trained_until: str = "2023-11-01 00:00:00",
                                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Held-out accuracy and AUC of the next-mode model per month, to decide when to train it anew."""
    return evaluate_mode_model(read_table(spark, data_dir, "recipient_deliveries"), trained_until, as_of)
