"""The scheduled stream run: messages to bronze, rejects and silver from one read.

Every micro-batch is decoded once and stored in lasting tables under its own
key. A batch that is repeated after a failure finds the tables that already
hold it and fills only the others, so a stop between two writes neither loses
nor repeats rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.sources.lasting import LastingTable
from pricelens.sources.messages import OK, decode_messages
from pricelens.sources.tables import RAW_FIELDS

log = logging.getLogger(__name__)

BRONZE_COLUMNS = ["topic", "partition", "offset", "seller", "datetimezone", *RAW_FIELDS]
REJECT_COLUMNS = ["topic", "partition", "offset", "seller", "broker_time", "status"]


def bronze_part(decoded: DataFrame) -> DataFrame:
    """Decodable messages with their place in the stream."""
    return decoded.where(F.col("status") == OK).withColumnRenamed("broker_time", "datetimezone").select(*BRONZE_COLUMNS)


def rejected_part(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: where they are in the stream and why they were kept apart."""
    return decoded.where(F.col("status") != OK).select(*REJECT_COLUMNS)


def run_ingest(messages: DataFrame, outputs: dict[LastingTable, Callable[[DataFrame], DataFrame]], checkpoint: str,
               decode: Callable[[DataFrame], DataFrame] = decode_messages, idle_seconds: float | None = None) -> None:
    """Drain ``messages`` into several tables, then stop.

    Each output derives its rows from the decoded micro-batch. The run stops
    once everything available at its start is stored; with ``idle_seconds`` it
    goes on reading until nothing new has come for that long.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        key = f"{checkpoint}#{batch_id}"
        decoded = decode(batch).persist(StorageLevel.MEMORY_AND_DISK)
        for table, part in outputs.items():
            table.store(part(decoded), key=key)
        for row in decoded.groupBy("seller").agg(F.count("*").alias("n"), F.count_if(F.col("status") == OK).alias("ok")).collect():
            log.info("batch %d, feed %s: %d messages, %d decoded", batch_id, row.seller, row.n, row.ok)
        decoded.unpersist()

    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if idle_seconds is None:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        _stop_when_idle(writer.start(), idle_seconds)


def _stop_when_idle(query: StreamingQuery, seconds: float) -> None:
    stored, since = -1, time.monotonic()
    while not query.awaitTermination(1):
        progress = query.lastProgress
        if query.status["isTriggerActive"] or progress and progress["numInputRows"] and progress["batchId"] > stored:
            stored, since = progress["batchId"] if progress else stored, time.monotonic()
        elif time.monotonic() - since > seconds:
            query.stop()
