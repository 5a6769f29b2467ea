"""Session helpers: the shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must survive lost executors write checkpoints and intermediate
    tables there. The setting is read from the session and never invented.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/pricelens/{name}-{uuid.uuid4().hex[:12]}"


def lasting_location(spark: SparkSession, name: str, folder: str) -> str:
    """Where the table ``name`` made from the inputs in ``folder`` lasts from run to run."""
    return f"{shared_folder(spark)}/pricelens/tables/{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared folder: computed once, safe from lost executors."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
