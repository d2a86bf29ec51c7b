"""Inputs that tables grow into: folders of part files, malformed pages, many runs, runs that lose their rows."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscan import schemas, session
from shelfscan.functions import markup
from shelfscan.functions import scalars as S
from shelfscan.operators.reshape import has_label
from shelfscan.profile import DEFAULT
from shelfscan.sources import history as store


def test_unknown_marked_sections_are_skipped():
    page = "<p>one</p><![foo[bar]]><p>two</p><![ x><p>three</p>"
    found = markup.select(page, (markup.Selector("p", "p"),))["p"]
    assert [text for text, _ in found] == ["one", "two", "three"]


def test_a_material_in_a_late_part_is_found(spark):
    text = ", ".join(["Wool 1%"] * 17 + ["Cotton 40%"])
    row = spark.range(1).select(*(c.alias(k) for k, c in S.material_columns(F.lit(text), DEFAULT.any_slot()).items())).first()
    assert row.cotton == 40 and row.polyester == 0


def test_a_block_without_label_does_not_hide_a_missing_one(spark):
    blocks = F.expr("array(named_struct('label', cast(null as string), 'vals', array('x')))")
    assert spark.range(1).select(has_label(blocks, "Composition")).first()[0] is False


def test_a_reloaded_run_without_rows_leaves_none_behind(spark, scratch):
    path, schema = f"{scratch}/table", schemas.T.StructType.fromDDL("v string, run_id bigint")
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    store.history_replace_runs(rows(("a", 1), ("b", 2)), path, schema)
    loaded = spark.createDataFrame([(1,), (3,)], "run_id bigint")
    store.history_replace_runs(rows(("c", 3)), path, schema, loaded=loaded)
    assert sorted(map(tuple, store.history_scan(spark, path, schema).collect())) == [("b", 2), ("c", 3)]


def test_no_local_folder_on_a_cluster():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
