"""Tables that grow by one reduced batch at a time.

Each batch appends its own rows, already reduced to one per key, and readers
reduce all batches once more (newest row, earliest time, distinct keys). That
gives the same table whatever the order of the batches, and a batch that is
repeated after a failure changes nothing. Every run appends to a folder of its
own, so runs side by side don't disturb each other and nothing is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def new_run(spark: SparkSession, root: str, schema: StructType) -> str:
    """A folder for a run's batches inside the table ``root``, which holds no rows yet."""
    folder = f"{root.rstrip('/')}/run={uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(folder)
    return folder


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of all runs' batches."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)


def drain(stream: DataFrame, apply, checkpoint: str, mode: str = "append") -> None:
    """Hand each micro-batch of what is available to ``apply(batch, number)``; progress is kept at ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
