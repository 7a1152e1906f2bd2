"""Opt-outs applied to the published opt-in list as they arrive.

Each micro-batch appends its distinct opt-out keys. Once the stream is drained,
the list is written anew without the contacts of any batch, so it equals the
null-safe cleaning against the whole opt-out list, whatever the order of arrival
and after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from parcelkit import store
from parcelkit.functions.keys import email_key
from parcelkit.operators.consent import suppress_optouts
from parcelkit.streaming.batches import drain, new_run, read_batches

KEY_SCHEMA = StructType([StructField("optout", StringType())])


def stream_optout_suppression(spark: SparkSession, optin: DataFrame, optouts: DataFrame,
                              table_root: str, checkpoint: str, key: str = "email",
                              optout_key: str = "email_optout") -> DataFrame:
    """Run a streaming DataFrame of opt-outs, write the list without them and return it.

    ``table_root`` keeps the opt-outs seen so far.
    """
    folder = new_run(spark, table_root, KEY_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select(email_key(optout_key).alias("optout")).distinct()
        keys.write.mode("append").parquet(folder)

    drain(optouts, apply, checkpoint)
    seen = read_batches(spark, table_root, KEY_SCHEMA)
    return store.materialize(suppress_optouts(optin, seen, key, "optout", null_aware=False), "published-optin")
