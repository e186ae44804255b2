"""Cutoffs keep fractions of a second; upsert tables are found in any store."""

import datetime as dt

from pyspark.sql import types as T

from salesframe.plans import labels
from salesframe.streaming.upsert import UpsertTable


def test_anchors_keep_microseconds(spark):
    moment = dt.datetime(2018, 3, 31, 23, 59, 59, 500_000)
    for cutoff in (moment, str(moment)):
        row = labels.cutoff_month_anchors(spark, [cutoff]).first()
        assert row["month0"] == moment and row["month1"] == moment.replace(month=2, day=28)
    assert labels._shift_text(str(moment), 11) == "2019-02-28 23:59:59.500000"


def test_upsert_table_by_plain_path_and_by_address(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    for path in (str(tmp_path / "plain"), f"file://{tmp_path}/address"):
        table = UpsertTable(path, ["k"], schema)
        assert table.read(spark).count() == 0
        table.write_batch(spark.createDataFrame([(1, 1), (2, 1)], schema), 0)
        table.write_batch(spark.createDataFrame([(1, 5)], schema), 1)
        assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 5), (2, 1)]
