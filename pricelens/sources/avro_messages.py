"""Decoding listing messages whose value is one Avro binary record.

The record has the 18 listing fields in order, each a union of null and string.
It comes without file header or schema id, as a producer with a fixed schema
sends it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.messages import MALFORMED, NULL_VALUE, OK, PAYLOAD_SCHEMA
from pricelens.sources.tables import RAW_FIELDS

NULL_BRANCH, STRING_BRANCH = 0, 2


def read_record(value: bytes | None, fields: int) -> list[str | None] | None:
    """The strings of one record, or None if the bytes are anything but such a record."""
    found, at = [], 0
    try:
        for _ in range(fields):
            branch, at = value[at], at + 1
            if branch == NULL_BRANCH:
                found.append(None)
                continue
            if branch != STRING_BRANCH:
                return None
            size = shift = 0
            more = True
            while more:
                size |= (value[at] & 127) << shift
                more, shift, at = value[at] > 127, shift + 7, at + 1
            end = at + size // 2
            if size % 2 or end > len(value):
                return None
            found.append(value[at:end].decode("utf-8"))
            at = end
    except (IndexError, TypeError, UnicodeDecodeError):
        return None
    return found if at == len(value) else None


def decode_avro_messages(messages: DataFrame) -> DataFrame:
    """Feed, broker time, decode status and the 18 fields of every message.

    Text is kept as encoded; empty text stays empty. A value that is not one
    whole record is ``malformed`` and a missing value is ``null_value``; both
    keep their offsets with NULL fields.
    """
    def records(values: pd.Series) -> pd.DataFrame:
        rows = [read_record(value, len(RAW_FIELDS)) for value in values]
        return pd.DataFrame([[row is not None, *(row or [None] * len(RAW_FIELDS))] for row in rows],
                            columns=["_whole", *RAW_FIELDS], dtype=object)

    fields = ", ".join(f"{f.name} string" for f in PAYLOAD_SCHEMA)
    decoded = messages.withColumn("_r", F.pandas_udf(records, f"_whole boolean, {fields}")("value"))
    return decoded.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("seller"), F.col("timestamp").alias("broker_time"),
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).when(F.col("_r._whole"), F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"),
        *[F.col(f"_r.{f}").alias(f) for f in RAW_FIELDS])
