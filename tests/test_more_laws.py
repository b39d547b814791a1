"""Further laws: reading-time batching, roster enrichment and the vitals-to-event mapping."""

import math

from pyspark.sql import functions as F
from wardwatch.plans import replay as R
from wardwatch.sources import vitals as VS


def test_vitals_to_events(spark, sf001):
    src = VS.read_vitals(spark, sf001).collect()
    ev = R.csv_to_event(spark, sf001).collect()
    assert len(ev) == len(src)
    ids = [e["patient_id"] for e in ev if e["patient_id"] is not None]
    assert all(i.startswith("P") and len(i) >= 4 and i[1:].isdigit() for i in ids)
    for e in ev:
        if e["timestamp"] is not None:
            assert "T" in e["timestamp"]
        if e["heart_rate"] is None:
            assert e["activity_level"] is None
        if e["blood_pressure_systolic"] is not None:
            assert isinstance(e["blood_pressure_systolic"], int)
    fallback = R.respiratory_rate_fallback(spark, sf001).collect()
    for r in fallback:
        if r["source_rate"] is not None:
            assert r["respiratory_rate"] == math.trunc(r["source_rate"])
        elif r["heart_rate"] is not None:
            assert r["respiratory_rate"] == math.trunc(r["heart_rate"] / 4.5)
        else:
            assert r["respiratory_rate"] is None


def test_event_json_parses_back_to_the_event(spark, sf0001):
    import json

    from wardwatch.plans import validation as V

    clock = F.lit("2030-01-01 00:00:00").cast("timestamp")
    events = {(r["partition"], r["offset"]): r.asDict() for r in
              V.enriched_valid(V.raw_messages(spark, sf0001), clock).select(
                  "partition", "offset", *V.EVENT_JSON_FIELDS).collect()}
    encoded = V.event_json_encode(spark, sf0001, clock).collect()
    assert len(encoded) == len(events)
    for r in encoded:
        ev = events[(r["partition"], r["offset"])]
        back = json.loads(r["value"])
        assert {k: v for k, v in back.items() if k in V.EVENT_JSON_FIELDS} == {k: v for k, v in ev.items() if k not in ("partition", "offset") and v is not None}
