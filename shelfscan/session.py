"""Shared storage for intermediate tables and job outputs.

Jobs write their intermediate and output tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local one, so that
a lost executor or a restarted driver finds them again. Only when the session
names no such folder (a local session, as in tests) is a private one created.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a private one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscan-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job's output."""
    base = shared_dir(spark)
    return base.rstrip("/") + "/" + f"{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows. Unlike one made from an empty list, reading it starts no Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage(df: DataFrame, name: str = "stage", **options) -> DataFrame:
    """Materialise a DataFrame once as Parquet in the shared folder and read it back.

    Used where several consumers read one expensive result (the parsed pages):
    it is computed once, the lineage is cut, and it survives executor loss. As
    Parquet, each consumer reads only the columns it needs and its filters reach
    the scan. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    _staged.append((path, None))
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, keys: list[str], name: str = "stage", buckets: int | None = None) -> DataFrame:
    """Like ``stage``, but written as a table bucketed by ``keys``.

    Joins on exactly those keys then read the staged side in place and shuffle
    only the other side. The table is external, stored under the shared folder.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    table = "shelfscan_" + path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _staged.append((path, table))
    df.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(table)
    return spark.table(table)


_staged: list[tuple[str, str | None]] = []


def release_staged(spark: SparkSession) -> None:
    """Remove the intermediate tables that this process has staged so far.

    Results read them until they are written or collected, so call it after that.
    """
    while _staged:
        path, table = _staged.pop()
        if table:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
