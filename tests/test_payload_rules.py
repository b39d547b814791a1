"""Edge cases of decoding, key normalization, ids, reading times, validation and enrichment.

Payloads here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_by, topic_folder
from wardwatch.functions import payload as P
from wardwatch.plans import validation as V


def msg(payload, offset, key="P001", partition=0, secs=1_700_000_000.0):
    value = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    return (key, value, partition, offset, secs + offset)


BASE = {"message_id": "m-1", "patient_id": "P001", "timestamp": "2026-03-03T10:00:00.123456",
        "heart_rate": 80.0, "temperature": 37.0, "oxygen_saturation": 97.0}


def with_(**kw):
    d = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return d


@pytest.fixture(scope="module")
def folder(spark):
    rows = [
        msg(None, 0), msg("{bad", 1), msg("[1]", 2), msg("42", 3), msg("null", 4), msg("", 5),
        msg('{"a": 1', 6), msg('{"message_id": "x", "heart_rate": NaN}', 7),
        msg(with_(), 10),
        msg('{"Heart Rate": 70, "heart_rate": 80, "Body Temperature": 36.6, "body temperature": 1,'
            ' "Skin Temp (C)": 2, "patient_id": "P001", "message_id": "a", "timestamp": "2026-01-01T00:00:00"}', 11),
        msg(with_(patient_id=...) | {"Patient ID": 0}, 12),
        msg(with_(patient_id="") | {"Patient ID": 1006}, 13),
        msg(with_(message_id=...), 14),
        msg(with_(message_id=None), 15),
        msg(with_(message_id=""), 16),
        msg(with_(timestamp="2024-07-19 21:53:45.7"), 20),
        msg(with_(timestamp="2024-07-19 21:53:45"), 21),
        msg(with_(timestamp=1721426025729), 22),
        msg(with_(timestamp="1721426025729"), 23),
        msg(with_(timestamp="Tuesday"), 24),
        msg(with_(timestamp="2024-07-19"), 25),
        msg(with_(timestamp=0), 26),
        msg(with_(timestamp="0"), 27),
        msg(with_(timestamp=""), 28),
        msg(with_(patient_id=..., timestamp=...), 30),
        msg(with_(heart_rate="72"), 31),
        msg(with_(heart_rate=0), 32),
        msg(with_(heart_rate=30, oxygen_saturation=70, temperature=35), 33),
        msg(with_(heart_rate=250, oxygen_saturation=100, temperature=42), 34),
        msg(with_(heart_rate=251, oxygen_saturation=69, temperature=43), 35),
        msg('{"message_id": "n", "patient_id": "P1", "timestamp": "2026-01-01T00:00:00", "heart_rate": NaN}', 36),
        msg(with_(heart_rate=75), 40), msg(with_(heart_rate=30), 41), msg(with_(heart_rate=250), 42),
        msg(with_(hrv=0), 43),
        msg(with_(weight_kg=91.5, height_m=1.68), 44), msg(with_(weight_kg=91.5, height_m=0), 45),
        msg(with_(activity_level=""), 46), msg(with_(activity_level="Light "), 47),
        msg(with_(Derived_BMI=22.5, **{"Weight (kg)": 80.0, "Height (m)": 1.8}), 48),
        msg(with_(), 10),  # a repeated delivery of offset 10
    ]
    return topic_folder(spark, "sensor_raw_messages", rows, "sensor_raw")


def test_decode_status(spark, folder):
    got = rows_by(V.sensor_stream_decode(spark, folder), "offset")
    assert [got[i]["status"] for i in range(8)] == [
        "null", "malformed", "not_object", "not_object", "not_object", "malformed", "malformed", "object"]
    assert sum(1 for k in got if k == 10) == 1


def test_field_names_last_key_wins(spark, folder):
    df = V.normalize_field_names(spark, folder).filter("offset = 11")
    fields = {r["field"]: r["source_key"] for r in df.collect()}
    assert fields["heart_rate"] == "heart_rate"
    assert fields["temperature"] == "Body Temperature"
    assert fields["body_temperature"] == "body temperature"
    assert fields["skin_temp_c"] == "Skin Temp (C)"
    hr = rows_by(V.process_events(spark, folder), "offset")[11]["heart_rate"]
    assert hr == 80.0


def test_keys_of_a_payload_are_named_as_one_by_one(spark):
    # made-up keys: with the separator in them, equal neighbours, a final sigma, an alias, none at all
    lists = [["Heart Rate", "SpO2 (%)", "ΟΔΟΣ", "Ä b"], ["a\x01B", "C D"], ["Body Temperature", "Body Temperature", "X"], ["", "(", " "], [""], []]
    df = spark.createDataFrame([(x,) for x in lists], "keys array<string>")
    for row in df.select("keys", P.normalize_keys(F.col("keys")).alias("got"), F.transform("keys", P.normalize_key).alias("want")).collect():
        assert row["got"] == row["want"], row["keys"]


def test_copies_go_before_fields_become_rows(spark, folder):
    df = V.normalize_field_names(spark, folder)
    assert df.filter("offset = 10").count() == len(BASE)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")      # the plan is printed from its end


def test_patient_id_fallbacks(spark, folder):
    got = rows_by(V.normalize_patient_id(spark, folder), "offset")
    assert got[12]["patient_id"] == "0"
    assert got[13]["patient_id"] == "1006"
    assert got[10]["patient_id"] == "P001"


def test_message_ids(spark, folder):
    got = rows_by(V.ensure_message_id(spark, folder), "offset")
    assert got[14]["generated"] and got[15]["generated"]
    assert got[14]["message_id"] and got[14]["message_id"] != got[15]["message_id"]
    assert got[16] == {"partition": 0, "offset": 16, "message_id": "", "generated": False}
    again = rows_by(V.ensure_message_id(spark, folder), "offset")
    assert again[14]["message_id"] == got[14]["message_id"]


def test_reading_time_rules(spark, folder):
    clock = F.lit("2030-01-01 00:00:00").cast("timestamp")
    got = rows_by(V.normalize_timestamp(spark, folder, clock), "offset")
    assert got[20]["timestamp"] == "2024-07-19T21:53:45.700000"
    assert got[21]["timestamp"] == "2024-07-19T21:53:45"
    assert got[22]["timestamp"] == "2024-07-19T21:53:45.729000"
    assert got[23]["timestamp"] == "2024-07-19T21:53:45.729000"
    assert got[24]["timestamp"] == "Tuesday" and got[24]["event_time"] is None and not got[24]["imputed"]
    assert got[25]["timestamp"] == "2030-01-01T00:00:00" and got[25]["imputed"]
    assert 26 not in got and 28 not in got
    assert got[27]["timestamp"] == "1970-01-01T00:00:00"
    assert str(got[10]["event_time"]) == "2026-03-03 10:00:00.123456"


def test_epoch_millis_to_iso(spark, folder):
    got = rows_by(V.epoch_millis_to_iso(spark, folder), "offset")
    assert got[22] == {"partition": 0, "offset": 22, "original": "1721426025729",
                       "converted": "2024-07-19T21:53:45.729000"}
    assert got[24]["converted"] == "Tuesday"
    assert got[21]["converted"] == "2024-07-19 21:53:45"


def test_validators(spark, folder):
    req = rows_by(V.validate_required(spark, folder), "offset")
    comp = rows_by(V.validate_composite(spark, folder), "offset")
    assert req[30]["error"] == "Patient ID is required"
    assert req[16]["error"] == "Message ID is required"
    assert req[26]["error"] == "Timestamp is required" and req[28]["error"] == "Timestamp is required"
    assert req[31]["error"] == "Valid heart rate is required"
    assert req[36]["error"] is None
    assert comp[32]["errors"] == ["Valid heart rate is required", "Heart rate out of range: 0.0"]
    assert comp[33]["valid"] and comp[34]["valid"]
    assert comp[35]["errors"] == ["Heart rate out of range: 251.0", "Oxygen saturation out of range: 69.0",
                                  "Temperature out of range: 43.0"]
    assert comp[36]["errors"] == ["Heart rate out of range: nan"]
    split = rows_by(V.split_valid_rejected(spark, folder), "offset")
    assert split[35]["reason"].startswith("Heart rate out of range: 251.0, Oxygen")
    assert split[1]["status"] == "undecodable" and split[10]["status"] == "valid"


def test_enrichment(spark, folder):
    clock = F.lit("2030-01-01 00:00:00").cast("timestamp")
    got = rows_by(V.enrich_composite(spark, folder, clock), "offset")
    assert got[40]["hrv"] == pytest.approx(80.0) and got[41]["hrv"] == 200.0 and got[42]["hrv"] == 24.0
    assert got[43]["hrv"] == 0.0
    assert got[44]["bmi"] == 32.42 and got[45]["bmi"] is None
    assert got[48]["bmi"] == 22.5
    assert got[46]["activity_level"] == "unknown" and got[47]["activity_level"] == "Light "
    assert {r["processed_at"] for r in got.values()} == {1893456000000}


def test_redelivery_keeps_first_arrival(spark):
    # made-up deliveries: one payload sent three times, one without an id, one repeated at the same offset
    p = {"message_id": "dup-1", "patient_id": "P9", "timestamp": "2026-01-01T00:00:00", "heart_rate": 70}
    rows = [
        ("P9", json.dumps(p), 1, 5, 100.5), ("P9", json.dumps(p), 0, 9, 100.2), ("P9", json.dumps(p), 0, 7, 100.2),
        ("P9", json.dumps({**p, "message_id": None}), 2, 1, 99.0),
        ("P9", json.dumps({**p, "message_id": "solo"}), 3, 4, 98.0), ("P9", json.dumps({**p, "message_id": "solo"}), 3, 4, 98.0),
    ]
    folder = topic_folder(spark, "sensor_raw_messages", rows, "sensor_raw")
    got = {(r["partition"], r["offset"]): r.asDict() for r in V.dedupe_redelivered_messages(spark, folder).collect()}
    assert got == {(0, 7): {"partition": 0, "offset": 7, "message_id": "dup-1", "duplicates": 2},
                   (2, 1): {"partition": 2, "offset": 1, "message_id": None, "duplicates": 0},
                   (3, 4): {"partition": 3, "offset": 4, "message_id": "solo", "duplicates": 0}}
