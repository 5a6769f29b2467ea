"""Tables that are replaced and extended while others read them.

A lasting table is a folder with data parts and a log. A part is written in
full under a name of its own and counts from the moment when one small file in
the log names it. Readers follow the log, so they see the table before or after
a write, never between. Parts that were replaced stay on disk, for readers that
started earlier, until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "number long, part string, replaces boolean, key string"


@dataclass(frozen=True)
class LastingTable:
    """The table at ``location``; it exists from its first write on. One writer at a time."""

    spark: SparkSession
    location: str

    def _entries(self) -> list:
        """The log since the last replacement, oldest first."""
        try:
            log = self.spark.read.schema(LOG).json(f"{self.location}/log").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        log.sort(key=lambda entry: entry.number)
        start = max((i for i, entry in enumerate(log) if entry.replaces), default=0)
        return log[start:]

    def parts(self) -> list[str]:
        """Folders of the parts that make up the table now."""
        return [f"{self.location}/{entry.part}" for entry in self._entries()]

    def part_of(self, key: str) -> str | None:
        """The folder of the part with this key, if the table holds it."""
        return next((f"{self.location}/{entry.part}" for entry in self._entries() if entry.key == key), None)

    def new_part(self) -> str:
        """A folder to write the next part to; it counts once published."""
        return f"{self.location}/part={uuid.uuid4().hex[:12]}"

    def publish(self, part: str, replace: bool = False, key: str | None = None) -> None:
        """Make a finished part count, beside the present ones or in their place."""
        entries = self._entries()
        number = entries[-1].number + 1 if entries else 0
        (self.spark.range(1).select(F.lit(number).alias("number"), F.lit(part.rsplit("/", 1)[1]).alias("part"),
                                    F.lit(replace).alias("replaces"), F.lit(key).cast("string").alias("key"))
         .coalesce(1).write.mode("append").json(f"{self.location}/log"))

    def store(self, rows: DataFrame, replace: bool = False, key: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``rows`` as one part, split by the columns ``by``; returns them as stored.

        ``key`` names the piece of work they come from. Appending a key that the
        table already holds does nothing and returns what was stored before, so
        work that is repeated after a failure stores nothing twice.
        """
        part = None if key is None or replace else self.part_of(key)
        if part is None:
            part = self.new_part()
            rows.write.partitionBy(*by).parquet(part)
            self.publish(part, replace, key)
        return self.spark.read.schema(rows.schema).parquet(part).select(*rows.columns)

    def read(self, schema: StructType | str) -> DataFrame:
        """The table's rows now; none if nothing was stored yet."""
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], schema)
        columns = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names
        return self.spark.read.schema(schema).option("basePath", self.location).parquet(*parts).select(*columns)
