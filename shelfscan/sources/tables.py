"""Readers for the catalogue's input tables, each with an explicit schema.

Schemas are never inferred: article codes such as ``0100001002`` are text and
must keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan import schemas

TABLE_SCHEMAS = {
    "page_captures": schemas.PAGE_CAPTURES,
    "crawl_runs": schemas.CRAWL_RUNS,
    "raw_extracts": schemas.RAW,
    "catalog_history": schemas.STORED_HISTORY,
    "known_labels": schemas.KNOWN_LABELS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_captures")


def crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs")


def raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_extracts")


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_history")


def known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "known_labels")
