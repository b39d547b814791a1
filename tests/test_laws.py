"""Laws that tie the queries together, on the odd table and sf0.001."""

import pytest
from pyspark.sql import functions as F

from wardwatch.plans import inference as I
from wardwatch.plans import replay as R
from wardwatch.plans import validation as V
from wardwatch.plans import vitals as VP


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_statuses_cover_every_message(spark, folder):
    split = V.split_valid_rejected(spark, folder)
    raw = V.raw_messages(spark, folder).select("partition", "offset").distinct().count()
    assert split.count() == raw
    valid = split.filter("status = 'valid'").count()
    assert valid == V.process_events(spark, folder).count()
    rejected = split.filter("status = 'rejected'").count()
    reasons = V.rejection_reason_counts(spark, folder).collect()
    assert sum(r["messages"] for r in reasons) >= rejected
    assert abs(sum(r["share"] for r in reasons) - sum(r["messages"] for r in reasons) / rejected) < 1e-9


def test_dedupe_laws(spark, folder):
    d = V.dedupe_redelivered_messages(spark, folder)
    with_id = d.filter(F.col("message_id").isNotNull())
    assert with_id.count() == with_id.select("message_id").distinct().count()
    objects = V.sensor_stream_decode(spark, folder).filter("status = 'object'").count()
    assert d.count() + (d.agg(F.sum("duplicates")).first()[0] or 0) == objects


def test_field_profile_and_ids(spark, folder):
    objects = V.sensor_stream_decode(spark, folder).filter("status = 'object'").count()
    prof = V.payload_field_profile(spark, folder)
    assert prof.filter(F.col("messages") > objects).count() == 0
    ids = V.ensure_message_id(spark, folder)
    gen = ids.filter("generated")
    assert gen.filter("message_id IS NULL OR message_id = ''").count() == 0
    assert ids.filter("generated").join(ids.filter("NOT generated"), "message_id").count() == 0


def test_replay_validated_plus_rejected(spark, folder):
    pairs = R.roster_join(spark, folder).count()
    assert R.vitals_csv_to_validated(spark, folder).count() + R.replay_rejects(spark, folder).count() == pairs


def test_drop_empty_batches_subset(spark, folder):
    kept = I.drop_empty_batches(spark, folder)
    assert kept.filter("events_count < 1").count() == 0
    assert kept.count() <= I.resolve_patient_key(spark, folder).count()


def test_profiles_add_up(spark, folder):
    prof = VP.vitals_profiling_job(spark, folder)
    assert prof.filter("non_null + nulls != rows").count() == 0
    nulls = VP.null_profile(spark, folder)
    assert nulls.filter("nulls > rows_with_any").count() == 0
    dedup = VP.drop_duplicate_rows(spark, folder)
    assert dedup.count() == dedup.distinct().count()


def test_field_profile_matches_naive_counts(spark, folder):
    from wardwatch.operators import normalization as N

    fields = N.field_rows(V.decoded(V.raw_messages(spark, folder))).dropDuplicates(["partition", "offset", "field"])
    naive = {r["field"]: (r["messages"], r["aliased"]) for r in fields.groupBy("field").agg(
        F.count("*").alias("messages"), F.count_if(F.col("source_key") != F.col("field")).alias("aliased")).collect()}
    objects = V.sensor_stream_decode(spark, folder).filter("status = 'object'").count()
    got = {r["field"]: r for r in V.payload_field_profile(spark, folder).collect()}
    assert {k: (v["messages"], v["aliased"]) for k, v in got.items()} == naive
    assert all(abs(v["share"] - v["messages"] / objects) < 1e-12 for v in got.values())
    reasons = {r["kind"]: r for r in V.rejection_reason_counts(spark, folder).collect()}
    rejected = V.split_valid_rejected(spark, folder).filter("status = 'rejected'").count()
    assert all(abs(r["share"] - r["messages"] / rejected) < 1e-12 for r in reasons.values())
