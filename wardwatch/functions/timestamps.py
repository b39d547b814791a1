"""Reading-time rules and ISO formatting.

Reading times arrive as ISO text, ``yyyy-MM-dd HH:mm:ss[.f]`` text, epoch
milliseconds (as a number or as digits) or junk.  The first matching rule wins:

1. text containing ``T`` is kept as it is;
2. ``yyyy-MM-dd HH:mm:ss.f`` with 1-6 fraction digits becomes ISO text;
3. ``yyyy-MM-dd HH:mm:ss`` becomes ISO text;
4. an integer (JSON number or digits) is epoch milliseconds in UTC;
5. anything else is replaced by the job clock and flagged as imputed.

ISO text is ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when the microseconds are
not zero.  Naive times are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.functions import payload as P

# Epoch-millisecond range that maps to years 1..9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_FRACTION_RE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}$"
_SECONDS_RE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
_DIGITS_RE = r"^\s*[+-]?\d+\s*$"


def iso_text(ts: Column) -> Column:
    """ISO text of a timestamp, with a fraction only when microseconds are non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1000000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside years 1..9999."""
    return F.when(ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS)), F.timestamp_millis(ms))


def with_reading_time(df, v: str, kind: str, clock: Column, prefix: str = "_rt"):
    """Add ``timestamp``, ``event_time``, ``timestamp_imputed`` and ``timestamp_present``.

    The first matching rule decides: text with a ``T`` stays as it is, then come the two
    date formats, epoch milliseconds, and last the ``clock``.  Stages over
    materialized intermediate columns make each probe run once per row.
    ``v`` is the variant column, ``kind`` its ``payload.value_kind`` tag.
    """
    vc, kc = F.col(v), F.col(kind)
    is_str = kc == P.KIND_STRING
    num = F.when(kc == P.KIND_NUMBER, F.try_variant_get(vc, "$", "double"))
    df = df.withColumns({
        f"{prefix}_s": F.when(is_str, vc.cast("string")),
        f"{prefix}_n": num,
    })
    s, n = F.col(f"{prefix}_s"), F.col(f"{prefix}_n")
    present = ~((kc == P.KIND_NULL) | F.coalesce(s == F.lit(""), F.lit(False))
                | F.coalesce(n == F.lit(0.0), F.lit(False)))
    ms = F.coalesce(
        F.when(~F.isnan(n) & (F.abs(n) < F.lit(9.0e18)) & (n == F.floor(n)), n.cast("bigint")),
        F.when(s.rlike(_DIGITS_RE), F.trim(s).try_cast("bigint")))
    df = df.withColumns({
        f"{prefix}_t1": s.contains("T"),
        f"{prefix}_p": F.coalesce(
            F.when(s.rlike(_FRACTION_RE), F.try_to_timestamp(s, F.lit("yyyy-M-d H:m:s.SSSSSS"))),
            F.when(s.rlike(_SECONDS_RE), F.try_to_timestamp(s, F.lit("yyyy-M-d H:m:s"))),
            epoch_ms_to_timestamp(ms)),
        "timestamp_present": present,
    })
    rule1 = F.coalesce(F.col(f"{prefix}_t1"), F.lit(False))
    parsed = F.col(f"{prefix}_p")
    df = df.withColumns({
        "timestamp": F.when(F.col("timestamp_present"), F.when(rule1, s).otherwise(
            iso_text(F.coalesce(parsed, clock)))),
        "event_time": F.when(F.col("timestamp_present"), F.when(rule1, s.try_cast("timestamp")).otherwise(parsed)),
        "timestamp_imputed": F.col("timestamp_present") & ~rule1 & parsed.isNull(),
    })
    return df.drop(f"{prefix}_s", f"{prefix}_n", f"{prefix}_t1", f"{prefix}_p")


def epoch_text_to_iso(original: Column) -> Column:
    """Epoch-ms text (digits) to ISO text; any other text, or text with 'T', unchanged."""
    ms = F.when(~original.contains("T") & original.rlike(_DIGITS_RE), F.trim(original).try_cast("bigint"))
    ts = epoch_ms_to_timestamp(ms)
    return F.when(ts.isNotNull(), iso_text(ts)).otherwise(original)
