"""First handover per shipment, maintained from a stream of tracking events.

The earliest handover per shipment is Spark streaming-aggregation state
(``groupBy(id).agg(min)``), checkpointed with the query. Each micro-batch
appends only the shipments whose minimum changed (``update`` mode), and readers
take the minimum over all batches. The window is applied after that, so a late
earlier handover replaces the stored one and can move it out of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from parcelkit import DEFAULT_AS_OF
from parcelkit.operators import shipments as sh
from parcelkit.streaming.batches import drain, new_run, read_batches

FIRST_SCHEMA = StructType([StructField("id_expedition", StringType()),
                           StructField("date_premier_pec", TimestampNTZType())])


def stream_first_handovers(spark: SparkSession, events: DataFrame, table_root: str,
                           checkpoint: str, as_of: str = DEFAULT_AS_OF,
                           code: str = sh.HANDOVER_CODE) -> DataFrame:
    """Run a streaming DataFrame of tracking events (json, ingested_at) and
    return the first handovers that fall in the window."""
    folder = new_run(spark, table_root, FIRST_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(folder)

    drain(sh.earliest_handover(events, code), apply, checkpoint, mode="update")
    return (read_batches(spark, table_root, FIRST_SCHEMA)
            .groupBy("id_expedition").agg(F.min("date_premier_pec").alias("date_premier_pec"))
            .filter(sh.handover_window(as_of)))
