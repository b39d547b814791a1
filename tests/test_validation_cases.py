"""The validation stage on single payloads, each with the rows it must give."""

import pytest

from tests.helpers import rows_by, topic_folder
from wardwatch.plans import validation as V

GOOD = ('"message_id": "m", "patient_id": "P001", "timestamp": "2026-03-02T10:00:00", "heart_rate": 80, '
        '"oxygen_saturation": 97.5, "temperature": 36.6')

# payload -> status; all made up for the test
CASES = [
    ("{" + GOOD + "}", "valid"),
    ('{"message_id": "m", "Patient ID": 7, "Timestamp": "2026-03-02 10:00:00", "Heart Rate": 80}', "valid"),
    ('{"patient_id": "P001", "timestamp": "2026-03-02T10:00:00", "heart_rate": 20}', "rejected"),
    ("{'heart_rate': 80}", "undecodable"),
    ("{" + GOOD + "} and more", "undecodable"),
    ("{" + GOOD + "}{" + GOOD + "}", "undecodable"),
    ("[1]", "undecodable"),
    ("{bad", "undecodable"),
    ("", "undecodable"),
    (None, "undecodable"),
]


@pytest.fixture(scope="module")
def folder(spark):
    rows = [("P001", value, 0, i, 1_772_000_000 + i) for i, (value, _) in enumerate(CASES)]
    return topic_folder(spark, "sensor_raw_messages", rows, "sensor_raw")


def test_split(spark, folder):
    got = rows_by(V.split_valid_rejected(spark, folder), "offset")
    assert {i: got[i]["status"] for i in got} == {i: status for i, (_, status) in enumerate(CASES)}
    assert "heart_rate" in got[2]["reason"].lower() or "heart rate" in got[2]["reason"].lower()


def test_header_names_become_fields(spark, folder):
    event = rows_by(V.process_events(spark, folder), "offset")[1]
    assert (event["patient_id"], event["heart_rate"], event["hrv"]) == ("7", 80.0, 75.0)


def test_text_after_an_object_is_malformed(spark, folder):
    status = {i: row["status"] for i, row in rows_by(V.sensor_stream_decode(spark, folder), "offset").items()}
    assert [status[i] for i in range(10)] == ["object", "object", "object", "malformed", "malformed", "malformed",
                                              "not_object", "malformed", "malformed", "null"]


def test_a_rate_that_is_no_number_falls_back_to_heart_rate(spark):
    from pyspark.sql import functions as F

    from wardwatch.plans import replay

    row = spark.range(1).select(replay.respiratory_rate(F.lit(float("nan")), F.lit(90.0)).alias("rate")).first()
    assert row.rate == 20
