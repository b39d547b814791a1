"""Readers: the vitals CSV is matched by column name; replayed ids are unique."""

import os
import tempfile

import pytest

from wardwatch.plans import replay as R
from wardwatch.sources import vitals as VS


def test_csv_read_by_name(spark, sf0001):
    table = VS.read_vitals(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="wardwatch-csv-")
    reordered = list(reversed(table.columns))
    table.select(*reordered).coalesce(1).write.option("header", True).csv(os.path.join(folder, "ok"))
    back = VS.read_vitals_csv(spark, os.path.join(folder, "ok"))
    assert back.columns == VS.VITALS_COLUMNS
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    table.drop("age").coalesce(1).write.option("header", True).csv(os.path.join(folder, "short"))
    with pytest.raises(ValueError, match="age"):
        VS.read_vitals_csv(spark, os.path.join(folder, "short"))


def test_replayed_ids_unique(spark, sf0001):
    ev = R.csv_to_event(spark, sf0001)
    assert ev.select("message_id").distinct().count() == ev.count() == VS.read_vitals(spark, sf0001).count()


def test_spread_only_when_scan_is_narrow(spark):
    from wardwatch.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    spreaded = spread(narrow, "id")
    assert spreaded.rdd.getNumPartitions() == cores and spreaded.count() == 1000
