"""Description blocks to fixed-column lines.

A product page's description is a ragged list of labelled blocks. The job turns
it into lines: line *i* takes each label's *i*-th value, else its last (values
carry down), and the longest block sets the line count even when its label is
dropped later. Only the profile's labels become columns; the first block of a
repeated label wins. Everything is array arithmetic inside one row, so no
shuffle or window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators.extract import labelled_blocks, product_pages
from shelfscan.profile import DEFAULT, SiteProfile

LINE_COLUMNS = ["fit", "composition", "product_id", "product_safety", "size"]


def line_count(blocks: Column) -> Column:
    """The largest number of values over all blocks (0 for none)."""
    return F.coalesce(F.array_max(F.transform(blocks, lambda b: F.size(b.getField("vals")))), F.lit(0))


def label_values(blocks: Column, label: str) -> Column:
    """The values of the first block with this label, or null."""
    return F.get(F.filter(blocks, lambda b: b.getField("label") == F.lit(label)), 0).getField("vals")


def has_label(blocks: Column, label: str) -> Column:
    return F.exists(blocks, lambda b: b.getField("label").eqNullSafe(F.lit(label)))


def carried(vals: Column, i: Column) -> Column:
    """Value i of a block, else its last value, else null."""
    return F.get(vals, F.least(i, F.size(vals) - 1))


def line_array(blocks: Column, profile: SiteProfile = DEFAULT) -> Column:
    """array<struct<line, fit, composition, product_id, product_safety, size>> of one page."""
    n = line_count(blocks)
    by_column = {column: label_values(blocks, label) for label, column in profile.labels}

    def one_line(i: Column) -> Column:
        fields = [i.alias("line")]
        for column in LINE_COLUMNS:
            vals = by_column.get(column)
            value = carried(vals, i) if vals is not None else F.lit(None).cast("string")
            if column == "composition":
                value = S.strip_part_labels(value, profile)
            fields.append(value.alias(column))
        return F.struct(*fields)

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), one_line)).otherwise(
        F.array().cast("array<struct<line:int,fit:string,composition:string,product_id:string,"
                       "product_safety:string,size:string>>"))


def page_lines(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """One row per line of each product page's description."""
    return (
        product_pages(parsed, profile)
        .select("scrapy_time", "url", labelled_blocks().alias("lb"))
        .select("scrapy_time", "url", F.explode(line_array(F.col("lb"), profile)).alias("l"))
        .select("scrapy_time", "url", "l.*")
    )


def forward_fill(rows: DataFrame, partition: list[str], order: str, columns: list[str]) -> DataFrame:
    """Carry each column's last non-null value down the rows of a partition, in ``order``.

    The window form of carrying values down, for line tables that are already
    exploded; ``line_array`` does the same inside one page without a shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
                         for c in rows.columns])
