"""Profiling and preparation of the vitals dataset.

Each profile is a single aggregation pass over the table that yields one wide
row, unpivoted afterwards (the unpivot touches one row, not the data).  Exact
quantiles (interpolated at position q(n-1)) come from
``operators.quantiles``, which ranks range-partitioned value counts instead of
merging every distinct value in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.operators.joins import join_dimension
from wardwatch.operators.quantiles import exact_quantiles
from wardwatch.session import cut_lineage
from wardwatch.sources import vitals as VS

# The model table: 13 features, then the target.
FEATURE_COLUMNS = [
    "heart_rate", "body_temperature", "oxygen_saturation", "systolic_blood_pressure",
    "diastolic_blood_pressure", "age", "weight_kg", "height_m", "derived_hrv",
    "derived_pulse_pressure", "derived_bmi", "derived_map", "gender_male",
]
TARGET = "respiratory_rate"
MODEL_COLUMNS = FEATURE_COLUMNS + [TARGET]
MAX_CATEGORIES = 1000


def _unpivot_one_row(row: DataFrame, columns: list[str], fields: list[str], value_types: dict) -> DataFrame:
    """Turn a one-row frame with ``<col>__<field>`` columns into one row per column."""
    structs = [F.struct(F.lit(c).alias("column"),
                        *[F.col(f"`{c}__{f}`").cast(value_types[f]).alias(f) for f in fields])
               for c in columns]
    return row.select(F.inline(F.array(*structs)))


def vitals_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return VS.with_event_names(VS.read_vitals(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n rows in ascending order of all columns (nulls first); a top-k, not a full sort."""
    df = VS.read_vitals(spark, data_dir)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in VS.VITALS_COLUMNS]).limit(n)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    df = VS.read_vitals(spark, data_dir)
    row = df.agg(F.count("*").alias("rows"), *[F.count(F.col(c)).alias(f"{c}__non_null") for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(types[c]).alias("spark_type"),
                        F.col(f"{c}__non_null").alias("non_null"), F.col("rows").alias("rows"))
               for i, c in enumerate(df.columns)]
    return row.select(F.inline(F.array(*structs)))


QUARTILES = [0.25, 0.5, 0.75]


def _numeric_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per numeric column: count, mean, sample deviation, min, quartiles, max."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    fields = ["count", "mean", "std", "min", "max"]
    types = {f: ("bigint" if f == "count" else "double") for f in fields}
    stats = _unpivot_one_row(df.agg(*aggs), columns, fields, types)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("v"))
                                        for c in columns])))
    q = exact_quantiles(long, QUARTILES).select(F.col("key").alias("column"), F.col("q0").alias("p25"),
                                                F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return stats.join(F.broadcast(q), "column", "left")  # one row per column on each side


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    df = VS.read_vitals(spark, data_dir)
    return _numeric_stats(df, VS.NUMERIC_COLUMNS).select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = VS.read_vitals(spark, data_dir)
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}

    def missing(c: str):
        return F.col(c).isNull() | F.isnan(F.col(c)) if c in doubles else F.col(c).isNull()

    any_missing = F.lit(False)
    for c in df.columns:
        any_missing = any_missing | missing(c)
    row = df.agg(F.count_if(any_missing).alias("rows_with_any"),
                 *[F.count_if(missing(c)).alias(f"{c}__nulls") for c in df.columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"),
                        F.col("rows_with_any").alias("rows_with_any")) for c in df.columns]
    return row.select(F.inline(F.array(*structs)))


def value_counts(spark: SparkSession, data_dir: str, column: str = "risk_category") -> DataFrame:
    """Counts per non-null value, their share and rank (ties by value ascending)."""
    df = VS.read_vitals(spark, data_dir)
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("category")).count()
    total = counts.agg(F.sum("count").alias("total"))
    ranked = counts.crossJoin(F.broadcast(total))  # one-row total
    # The ranking window runs over the aggregated categories, one row per distinct value.
    w = F.row_number().over(_rank_window())
    return ranked.select("category", "count", (F.col("count") / F.col("total")).alias("share"),
                         w.cast("int").alias("rank"))


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.col("count").desc(), F.col("category").asc())


def distinct_values(spark: SparkSession, data_dir: str, column: str = "risk_category") -> DataFrame:
    return VS.read_vitals(spark, data_dir).select(F.col(column).cast("string").alias("category")).distinct()


def count_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    df = VS.read_vitals(spark, data_dir)
    return df.agg(F.count_distinct("patient_id").alias("patients"), F.count("*").alias("rows"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows over all columns (null equals null)."""
    return VS.read_vitals(spark, data_dir).distinct()


def derived_vitals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    df = drop_duplicate_rows(spark, data_dir)
    sys_, dia = F.col("systolic_blood_pressure"), F.col("diastolic_blood_pressure")
    w, h = F.col("weight_kg"), F.col("height_m")
    pp_check = sys_ - dia
    bmi_check = F.try_divide(w, h * h)
    map_check = (sys_ + F.lit(2.0) * dia) / F.lit(3.0)
    return df.select(
        sys_.alias("systolic"), dia.alias("diastolic"), w.alias("weight_kg"), h.alias("height_m"),
        F.col("derived_pulse_pressure").alias("pp"), pp_check.alias("pp_check"),
        F.abs(F.col("derived_pulse_pressure") - pp_check).alias("pp_diff"),
        F.col("derived_bmi").alias("bmi"), bmi_check.alias("bmi_check"),
        F.abs(F.col("derived_bmi") - bmi_check).alias("bmi_diff"),
        F.col("derived_map").alias("map"), map_check.alias("map_check"),
        F.abs(F.col("derived_map") - map_check).alias("map_diff"))


def one_hot_columns(df: DataFrame, column: str) -> list:
    """Indicator columns for every category but the first (sorted by code point).

    The category list is aggregated first and its size checked before it
    reaches the driver.
    """
    cats = df.filter(F.col(column).isNotNull()).select(F.col(column)).distinct()
    found = cats.limit(MAX_CATEGORIES + 1).collect()
    if len(found) > MAX_CATEGORIES:
        raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
    values = sorted((r[0] for r in found), key=lambda s: s.encode("utf-8"))
    return [F.when(F.col(column) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"{column}_{v.lower()}")
            for v in values[1:]]


def one_hot_encode(spark: SparkSession, data_dir: str, column: str = "gender") -> DataFrame:
    df = drop_duplicate_rows(spark, data_dir)
    return df.select(F.col(column), *one_hot_columns(df, column))


def feature_values() -> list:
    """The model's features from the columns of the dataset, with gender as gender_male."""
    gender_male = F.when(F.col("gender") == F.lit("Male"), F.lit(1)).otherwise(F.lit(0))
    return [gender_male.alias(c) if c == "gender_male" else F.col(c) for c in FEATURE_COLUMNS]


def model_table(vitals: DataFrame) -> DataFrame:
    """Deduplicated rows, without id, time and risk label, with gender as gender_male."""
    return vitals.distinct().select(*feature_values(), F.col(TARGET))


def features_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(VS.read_vitals(spark, data_dir))


PAIR_STATS_SCHEMA = "k int, n double, s double, q double, p double, least double, most double"


def pair_statistics(batches, columns: list[str], means: list[float]):
    """Per batch, pairwise sufficient statistics over rows where both columns are present.

    With C the mean-centred values (0 where missing) and M the presence mask,
    for every ordered pair (a, b): n = (M'M)[a,b], s = (C'M)[a,b] (sum of a where
    b is present), q = (C^2'M)[a,b] and p = (C'C)[a,b], and the extremes of a
    where b is present.  The output is one row per pair.
    """
    import numpy as np
    import pandas as pd

    def extreme(x, present, of):
        """Per pair (a, b), the smallest or largest a where b is present; NaN if there is none."""
        return np.stack([of.reduce(np.where(present[:, [b]], x, np.nan), axis=0, initial=np.nan)
                         for b in range(len(columns))], axis=1)

    mu = np.asarray(means, dtype=np.float64)
    k = len(columns)
    for pdf in batches:
        x = pdf[columns].to_numpy(dtype=np.float64, na_value=np.nan)
        present = ~np.isnan(x)
        m = present.astype(np.float64)
        c = np.where(present, x - mu, 0.0)
        yield pd.DataFrame({"k": np.arange(k * k, dtype=np.int32),
                            "n": (m.T @ m).ravel(), "s": (c.T @ m).ravel(),
                            "q": ((c * c).T @ m).ravel(), "p": (c.T @ c).ravel(),
                            "least": extreme(x, present, np.fmin).ravel(), "most": extreme(x, present, np.fmax).ravel()})


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of model columns, over rows where both are present.

    One pass for the column means, one pass where every task reduces its rows
    to 196 pairwise sums with NumPy (mean-centred, so well conditioned); Spark
    adds the sums up and r follows from them.  r is null for fewer than two
    rows or a constant column.
    """
    df = features_and_target(spark, data_dir)
    cols = MODEL_COLUMNS
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = x.agg(*[F.avg(c).alias(c) for c in cols]).first()
    mu = [float(means[c] or 0.0) for c in cols]
    sums = (x.mapInPandas(lambda it: pair_statistics(it, cols, mu), PAIR_STATS_SCHEMA)
            .groupBy("k").agg(*[F.sum(v).alias(v) for v in ("n", "s", "q", "p")],
                              F.min(F.nanvl("least", F.lit(None))).alias("least"),
                              F.max(F.nanvl("most", F.lit(None))).alias("most")))
    k = len(cols)
    ab = sums.select((F.col("k") / k).cast("int").alias("i"), (F.col("k") % k).alias("j"), "n",
                     F.col("s").alias("s_a"), F.col("q").alias("q_a"), "p", (F.col("least") < F.col("most")).alias("varies_a"))
    ba = sums.select((F.col("k") % k).alias("i"), (F.col("k") / k).cast("int").alias("j"),
                     F.col("s").alias("s_b"), F.col("q").alias("q_b"), (F.col("least") < F.col("most")).alias("varies_b"))
    j = ab.join(F.broadcast(ba), ["i", "j"])  # 196 rows on each side
    n = F.col("n")
    vaa = F.col("q_a") - F.col("s_a") * F.col("s_a") / n
    vbb = F.col("q_b") - F.col("s_b") * F.col("s_b") / n
    cab = F.col("p") - F.col("s_a") * F.col("s_b") / n
    ok = (n >= 2) & F.col("varies_a") & F.col("varies_b") & (vaa > 0) & (vbb > 0)
    r = F.when(F.col("i") == F.col("j"), F.when(ok, F.lit(1.0))).otherwise(
        F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cab / F.sqrt(vaa * vbb)))))
    names = F.array(*[F.lit(c) for c in cols])
    return j.select(F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"),
                    r.alias("r"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per ``group``: quartiles, 1.5 IQR whiskers, outliers."""
    gtype = df.schema[group].dataType
    data = df.filter(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("v"))
    quart = exact_quantiles(data.select(F.col(group).cast("string").alias("key"), "v"), QUARTILES)
    q = quart.select(F.col("key").cast(gtype).alias(group), "n", F.col("q0").alias("q1"),
                     F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    q = cut_lineage(q)      # one row per group, read by three steps
    j = join_dimension(data, q.select(group, "lo", "hi"), group, "inner")
    whiskers = cut_lineage(j.groupBy(group).agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("whisker_high")))
    out = q.join(whiskers, group)
    j2 = join_dimension(data, whiskers, group, "inner")
    outliers = j2.groupBy(group).agg(F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high")))
                                     .alias("outliers"))
    return out.join(outliers, group).select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def box_stats_by_group(spark: SparkSession, data_dir: str, group: str = "gender_male",
                       value: str = "respiratory_rate") -> DataFrame:
    return box_stats(features_and_target(spark, data_dir), group, value)


def feature_target_pairs(spark: SparkSession, data_dir: str,
                         features: tuple[str, ...] = ("heart_rate", "age", "derived_bmi", "oxygen_saturation")) -> DataFrame:
    df = features_and_target(spark, data_dir)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"), F.col(TARGET).alias("y"))
        for f in features])))
    return long.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("feature", "x", "y").agg(
        F.count("*").alias("points"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """``(column, distinct)`` for every column with values, null not counted.

    All columns are counted in one pass over ``(column, value)`` pairs, which
    are merged before they are shuffled.
    """
    def text(f: T.StructField):
        # 0.0 and -0.0 are one value
        return (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("string")

    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), text(f).alias("value")) for f in df.schema.fields])))
    return pairs.filter("value IS NOT NULL").distinct().groupBy("column").agg(F.count("*").alias("distinct"))


def vitals_profiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, row / non-null / null / distinct counts and numeric summary statistics."""
    df = VS.read_vitals(spark, data_dir)
    counts = df.agg(F.count("*").alias("rows"),
                    *[F.count(F.col(c)).alias(f"{c}__non_null") for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("spark_type"), F.col("rows").alias("rows"),
                        F.col(f"{c}__non_null").alias("non_null"),
                        (F.col("rows") - F.col(f"{c}__non_null")).alias("nulls")) for c in df.columns]
    per_column = counts.select(F.inline(F.array(*structs))).join(F.broadcast(distinct_counts(df)), "column", "left")
    stats = _numeric_stats(df, VS.NUMERIC_COLUMNS).select(
        "column", "mean", F.col("std").alias("stddev"), "min", "p25", "p50", "p75", "max")
    return per_column.join(F.broadcast(stats), "column", "left").select(  # 17 and 14 rows
        "column", "spark_type", "rows", "non_null", "nulls", F.coalesce("distinct", F.lit(0)).alias("distinct"),
        "mean", "stddev", "min", "p25", "p50", "p75", "max")
