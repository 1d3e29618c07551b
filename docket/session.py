"""Where jobs keep the tables and folders they write.

Collections, staging tables, delivery logs and streaming checkpoints live
under the session's ``spark.checkpoint.dir``: a folder every executor can
reach.  On a local master with no checkpoint folder configured a fresh
temporary folder is used instead; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="docket-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/docket/{safe}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a result as Parquet under the checkpoint root and read it back.

    Later steps start from the files, so they never repeat the work before
    them, and a lost executor doesn't either.  A join with a written table
    deals both sides out anew, so Spark can split a key with very many rows;
    it can't where one side comes straight out of an aggregation by that key."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """A written copy with one more column, the last, whose BIGINTs tell all rows apart.

    Its name is one that ``df`` doesn't use.  The numbers are in the files, so
    they stay the same however often and in whatever order the copy is read."""
    name, used = "docket_row_number", {c.lower() for c in df.columns}
    while name in used:
        name += "_"
    return written(df.withColumn(name, F.monotonically_increasing_id()), label)


def new_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a fresh catalog database with its own location.

    Returns ``(database, folder)``.  Each job gets its own database so that
    tables written by earlier runs never clash with this one.
    """
    folder = new_workspace(spark, label)
    db = "docket_" + re.sub(r"[^A-Za-z0-9_]+", "_", label).lower() + "_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{folder}/catalog'")
    return db, folder
