"""Stateful per-patient windows for streams (``applyInPandasWithState``).

The state of a patient is its events that no closed window holds yet, in the
order of the clock.  A window is cut only when the watermark has passed its end,
so events that come late or in another order, in whatever micro-batch, still fall
into the window where they belong.  The state spans the allowed lateness and one
window; an event beyond the lateness is dropped by the watermark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

OUTPUT_SCHEMA = "patient_id string, window_start timestamp, batch_size int, events array<struct<partition:int,offset:bigint>>, records array<string>"
STATE_SCHEMA = "times array<long>, partitions array<int>, offsets array<long>, scores array<double>, records array<string>"
OUTCOME_SCHEMA = ("patient_id string, window_start timestamp, batch_size int, flagged int, anomaly_count int, "
                  "max_score double, has_anomaly boolean, alerted boolean, "
                  "events array<struct<partition:int,offset:bigint>>")


def _window_row(patient: str, start_us: int, parts, offs, scores, records, anomaly: float, critical: float) -> dict:
    row = {"patient_id": patient, "window_start": pd.Timestamp(start_us, unit="us"),
           "batch_size": len(parts),
           "events": [{"partition": int(p), "offset": int(o)} for p, o in zip(parts, offs)]}
    if scores is None:
        row["records"] = list(records)
    else:
        sc = np.asarray(scores, dtype=np.float64)
        flagged = sc > anomaly
        row.update(flagged=int(flagged.sum()), anomaly_count=int((flagged & (sc >= critical)).sum()),
                   max_score=float(sc.max()), has_anomaly=bool(flagged.any()),
                   alerted=bool((flagged & (sc >= critical)).any()))
    return row


def timeout_windows(window_seconds: float = 3.0, with_scores: bool = False,
                    anomaly: float = 0.5, critical: float = 0.7, close_on_arrival: bool = False):
    """State function cutting windows closed by the timer at start + W.

    With ``close_on_arrival`` the first event at or after start + W joins the
    window and closes it instead, and the window waits for that event.  With ``with_scores`` the events carry a ``score`` and each
    emitted window reports its flagged and critical counts and highest score.
    """
    w = int(round(window_seconds * 1_000_000))

    def fn(key, batches, state):
        held = [np.array(column) for column in state.get] if state.exists else [np.zeros(0)] * 5
        new = pd.concat(list(batches), ignore_index=True) if not state.hasTimedOut else None
        if new is not None:
            columns = [new["_t"], new["partition"], new["offset"],
                       new["score"] if with_scores else np.zeros(len(new)), new["event"]]
            held = [np.concatenate([old, np.asarray(more)]) if len(old) else np.asarray(more)
                    for old, more in zip(held, columns)]
            order = np.lexsort((held[1].astype(np.int64), held[2].astype(np.int64), held[0].astype(np.int64)))
            held = [column[order] for column in held]
        times, known, out, first = held[0].astype(np.int64), state.getCurrentWatermarkMs() * 1000, [], 0
        closes = None
        while first < len(times):
            # the window ends before the first event at or after its start + W, or with that event
            stop = int(np.searchsorted(times, times[first] + w))
            if close_on_arrival:
                closes = times[stop] if stop < len(times) else None
                stop += 1
            else:
                closes = times[first] + w
            if closes is None or known < closes:     # an earlier event may still come
                break
            out.append(_window_row(key[0], int(times[first]), *(column[first:stop] for column in held[1:3]),
                                   held[3][first:stop] if with_scores else None, held[4][first:stop], anomaly, critical))
            first = stop
        if first == len(times):
            state.remove()
        else:
            state.update(tuple(column[first:].tolist() for column in held))
            if closes is not None:
                state.setTimeoutTimestamp(int(closes) // 1000 + 1)
        if out:
            yield pd.DataFrame(out)

    return fn


def stream_windows(valid_events: DataFrame, window_seconds: float = 3.0, lateness: str | None = "10 seconds",
                   clock: str = "arrival", with_scores: bool = False, close_on_arrival: bool = False) -> DataFrame:
    """Per-patient windows of a stream of valid events, closed by the timer.

    ``clock`` is arrival time by default; with ``event_time`` the windows follow
    the reading time, and ``lateness`` bounds how late a reading may arrive
    (later ones are dropped by the watermark).
    """
    events = valid_events.filter(F.col(clock).isNotNull())
    if lateness is not None:                 # None: the input already carries a watermark on ``clock``
        events = events.withWatermark(clock, lateness)
    events = (events
              .select("patient_id", clock, "partition", "offset", F.unix_micros(clock).alias("_t"),
                      (F.col("event") if "event" in events.columns else F.lit(None).cast("string")).alias("event"),
                      *(["score"] if with_scores else [])))
    return events.groupBy("patient_id").applyInPandasWithState(
        timeout_windows(window_seconds, with_scores, close_on_arrival=close_on_arrival),
        OUTCOME_SCHEMA if with_scores else OUTPUT_SCHEMA,
        STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
