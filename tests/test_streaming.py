"""Streams equal batch runs, across micro-batches and a restart from the checkpoint."""

import datetime
import glob
import json
import os
import random
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def split_topic(sf0001):
    """The raw sensor table cut into three files in arrival order (the order a broker delivers)."""
    table = pq.read_table(os.path.join(sf0001, "sensor_raw_messages.parquet")).sort_by("timestamp")
    folder = tempfile.mkdtemp(prefix="wardwatch-stream-src-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    files = []
    for i in range(3):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        files.append(path)
    return files


def crash_copy(checkpoint, out):
    """The checkpoint as it is after a crash between the last write and its commit, for outputs without their last commit."""
    crashed = os.path.join(tempfile.mkdtemp(prefix="wardwatch-ck-"), "copy")
    last = max((f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()), key=int)
    shutil.copytree(checkpoint, crashed, ignore=lambda d, names: [
        n for n in names if os.path.basename(d) == "commits" and n.strip(".").split(".")[0] == last])
    left = os.path.join(tempfile.mkdtemp(prefix="wardwatch-out-"), "copy")
    shutil.copytree(out, left, ignore=lambda d, names: [
        n for n in names if os.path.basename(d) == "commits" and n.endswith(f"-{last}")])
    return crashed, left


def write_events(spark, folder, number, events):
    """Made-up valid events ``(patient, second, offset)`` as the next file of a topic."""
    rows = [(p, int(second * 1_000_000), offset, f'{{"n":{offset}}}') for p, second, offset in events]
    part = os.path.join(folder, str(number))
    (spark.createDataFrame(rows, "patient_id string, micros long, offset long, event string").coalesce(1)
     .select("patient_id", F.timestamp_micros("micros").alias("arrival"), F.lit(0).alias("partition"), "offset", "event")
     .write.parquet(part))
    for name in os.listdir(part):
        os.utime(os.path.join(part, name), (1_700_000_000 + number * 10, 1_700_000_000 + number * 10))


EVENTS = "patient_id string, arrival timestamp, partition int, offset long, event string"


def offsets_by_start(windows):
    epoch = F.unix_micros("window_start") / 1_000_000
    return {(r.patient_id, r.s): (r.revision, [e.offset for e in r.events]) for r in windows.withColumn("s", epoch).collect()}


def split_table(folder, table, parts=2):
    data = pq.read_table(os.path.join(folder, f"{table}.parquet")).sort_by("timestamp")
    out = tempfile.mkdtemp(prefix="wardwatch-stream-src-")
    n = data.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(data.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return out


def test_close_on_arrival_stream(spark, sf0001):
    from wardwatch.streaming.state import stream_windows

    rows = [("A", x * 1_000_000, i) for i, x in enumerate([1, 3, 5, 7, 9, 20])] + [("B", 60_000_000, 9)]
    folder = tempfile.mkdtemp(prefix="wardwatch-w1-")
    (spark.createDataFrame(rows, "patient_id string, micros long, offset long")
     .select("patient_id", F.timestamp_micros("micros").alias("arrival"), F.lit(0).alias("partition"), "offset")
     .write.parquet(os.path.join(folder, "in")))
    src = spark.readStream.schema("patient_id string, arrival timestamp, partition int, offset long").parquet(
        os.path.join(folder, "in"))
    q = (stream_windows(src, close_on_arrival=True).writeStream.format("memory").queryName("w1_test")
         .outputMode("append").trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(folder, "ck")).start())
    q.awaitTermination()
    got = [[e["offset"] for e in r["events"]] for r in spark.table("w1_test").orderBy("window_start").collect()]
    assert got == [[0, 1, 2], [3, 4, 5]]


def test_windows_follow_the_clock_across_micro_batches(spark):
    """Made-up events that are read in another order than they happened fall into the windows of their times."""
    from wardwatch.streaming.state import stream_windows

    folder = tempfile.mkdtemp(prefix="wardwatch-order-")
    schema = "patient_id string, arrival timestamp, partition int, offset long"
    for i, seconds in enumerate([[10, 12], [8, 11], [100]]):
        rows = [("A", s * 1_000_000, s) for s in seconds]
        (spark.createDataFrame(rows, "patient_id string, micros long, offset long").coalesce(1)
         .select("patient_id", F.timestamp_micros("micros").alias("arrival"), F.lit(0).alias("partition"), "offset")
         .write.parquet(os.path.join(folder, f"in/{i}")))
        for name in os.listdir(os.path.join(folder, f"in/{i}")):
            os.utime(os.path.join(folder, f"in/{i}", name), (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "in/*"))
    (stream_windows(src).writeStream.format("memory").queryName("order_test").outputMode("append")
     .trigger(availableNow=True).option("checkpointLocation", os.path.join(folder, "ck")).start().awaitTermination())
    got = [[e["offset"] for e in r["events"]] for r in spark.table("order_test").orderBy("window_start").collect()]
    assert got == [[8, 10], [11, 12]]
