"""The history table and other stored outputs.

The history is a Parquet table partitioned by ``run_id`` (the run's minute as
yyyyMMddHHmm), so a report over some runs reads only their folders and a run
can be replaced on its own. Appends add a run; reloading a run replaces its
partition (dynamic partition overwrite), so a replay is harmless. Write errors
are never swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan import schemas
from shelfscan.functions import scalars as S
from shelfscan.session import empty_table, exists, stage

PARTITION = "run_id"


def history_ddl(name: str, path: str) -> str:
    """Spark SQL that registers the history table at a path, keeping an existing one."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HISTORY.fields)
    return (f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({PARTITION}) LOCATION '{path}'")


def register_history(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the history folder as a catalogue table (kept if it exists) and pick up its run partitions."""
    spark.sql(history_ddl(name, path))
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def history_create(spark: SparkSession, path: str, schema: T.StructType = schemas.HISTORY,
                   partition: str = PARTITION) -> None:
    """Create an empty partitioned table at ``path`` unless one is already there."""
    if exists(spark, path):
        return
    empty_table(spark, schema).write.partitionBy(partition).parquet(path)


def with_run_id(df: DataFrame) -> DataFrame:
    """Add the partition key of each row's run."""
    return df.withColumn(PARTITION, S.run_id("scrapy_time"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def history_append(rows: DataFrame, path: str, schema: T.StructType = schemas.HISTORY,
                   partition: str = PARTITION) -> None:
    """Append rows to the table (created if absent). Loading the same rows twice stores them twice."""
    history_create(rows.sparkSession, path, schema, partition)
    by_run(conform(rows, schema), partition).write.mode("append").partitionBy(partition).parquet(path)


def history_replace_runs(rows: DataFrame, path: str, schema: T.StructType = schemas.HISTORY,
                         partition: str = PARTITION, loaded: DataFrame | None = None) -> None:
    """Write rows, replacing the partitions of the runs they hold and keeping all others.

    ``loaded`` (a column of run ids) names the runs that were loaded, so that one
    which now has no rows does not keep its old ones.
    """
    history_create(rows.sparkSession, path, schema, partition)
    replace_runs(conform(rows, schema), path, partition, loaded)


def replace_runs(rows: DataFrame, path: str, partition: str, loaded: DataFrame | None = None) -> None:
    """Overwrite the partitions of ``rows``, and with no rows those of ``loaded`` that ``rows`` lacks."""
    spark = rows.sparkSession
    if loaded is not None and exists(spark, path):
        rows = stage(rows, "replacement")
        stored = spark.read.schema(rows.schema).parquet(path).select(partition).distinct()
        gone = stored.join(loaded, [partition], "left_semi").join(rows.select(partition), [partition], "left_anti")
        for (run,) in gone.collect():  # values of the run calendar
            rows.drop(partition).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={run}")
    (by_run(rows, partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def by_run(rows: DataFrame, partition: str) -> DataFrame:
    """Gather each run's rows in few tasks before a partitioned write; Spark still splits large runs."""
    return rows.hint("rebalance", F.col(partition))


def history_scan(spark: SparkSession, path: str, schema: T.StructType = schemas.HISTORY) -> DataFrame:
    """Read a stored table back with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace a whole unpartitioned table with ``rows`` and return it as read back.

    The rows are written to a new folder first, so a table can be rewritten from
    itself (as deduplication does) without reading files it is deleting.
    """
    spark = rows.sparkSession
    staging = path.rstrip("/") + ".next"
    rows.write.mode("overwrite").parquet(staging)
    spark.read.schema(rows.schema).parquet(staging).write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# CSV has no null: a missing value is written as this token, and empty text as "".
CSV_NULL = "\\N"


def csv_write(rows: DataFrame, path: str) -> None:
    """Save rows as CSV files with a header; quotes and commas inside values are escaped."""
    (rows.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("nullValue", CSV_NULL).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header under an explicit schema; nothing is inferred or trimmed."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
