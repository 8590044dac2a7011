"""Series preparation for forecasting, for any number of series.

A *series table* has one row per (series keys, ``period_start``) with a numeric value. The
functions below never collect series to the driver: the only unpartitioned windows run over
distinct periods or distinct keys, which are small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import period_start, season_count, season_of

# Holdout length per grain: one year.
HOLDOUT = {"quarter": 4, "month": 12}


def open_period(fact: DataFrame, grain: str) -> DataFrame:
    """One row: the period that contains the latest booking (still in progress)."""
    return fact.agg(period_start(F.max("booking_timestamp"), grain).alias("_open_period"))


def drop_open_period(series: DataFrame, fact: DataFrame, grain: str, col: str = "period_start") -> DataFrame:
    """Remove the period in progress, defined by the data (latest booking), not the clock."""
    return (
        series.crossJoin(F.broadcast(open_period(fact, grain)))
        .where(F.col(col) != F.col("_open_period"))
        .drop("_open_period")
    )


def period_index(series: DataFrame, by: Sequence[str] = ("grain",), col: str = "period_start") -> DataFrame:
    """Zero-based ``seq`` over the distinct observed periods (gaps squeezed out), shared by all
    series within ``by``."""
    periods = series.select(*by, col).distinct()
    w = Window.partitionBy(*by).orderBy(col) if by else Window.orderBy(col)
    return periods.withColumn("seq", (F.row_number().over(w) - 1).cast("int"))


def holdout_split(
    series: DataFrame,
    horizon: int | dict,
    by: Sequence[str] = ("grain",),
    col: str = "period_start",
) -> DataFrame:
    """Add ``seq`` and ``split``: the last ``horizon`` distinct periods (per ``by``) are ``test``.

    ``horizon`` is an int or a mapping from the first ``by`` column's value (the grain) to an int.
    """
    idx = period_index(series, by, col)
    last = idx.groupBy(*by).agg(F.max("seq").alias("_last_seq"))
    if isinstance(horizon, dict):
        h = F.element_at(F.create_map(*[x for k, v in horizon.items() for x in (F.lit(k), F.lit(v))]), F.col(by[0]))
    else:
        h = F.lit(horizon)
    return (
        series.join(idx, [*by, col], "inner")
        .join(last, list(by), "inner")
        .withColumn("split", F.when(F.col("seq") > F.col("_last_seq") - h, F.lit("test")).otherwise(F.lit("train")))
        .drop("_last_seq")
    )


def rolling_origins(series: DataFrame, months: int = 12) -> DataFrame:
    """The series as known at the start of every period but the first (``as_of``), as more series.

    Rows before ``as_of`` are ``train``, those of the ``months`` from it on ``test``; later rows are left out.
    So every model that fits many series fits all dates in one job. There are as many dates as periods,
    however many series there are.
    """
    numbered = series.join(period_index(series), ["grain", "period_start"])
    dates = series.agg(F.array_sort(F.collect_set("period_start")).alias("_dates"))
    known = F.filter(F.slice("_dates", 2, F.greatest(F.size("_dates"), F.lit(1))), lambda d: F.col("period_start") < F.add_months(d, months))
    return (
        numbered.crossJoin(F.broadcast(dates))
        .select(*numbered.columns, F.explode(known).alias("as_of"))
        .withColumn("split", F.when(F.col("period_start") < F.col("as_of"), F.lit("train")).otherwise(F.lit("test")))
    )


def season_columns(grain_col: str = "grain", col: str = "period_start") -> list:
    """``season`` and the full one-hot ``dummies`` array for rows of either grain."""
    is_q = F.col(grain_col) == "quarter"
    season = F.when(is_q, season_of(col, "quarter")).otherwise(season_of(col, "month")).cast("int")
    n = F.when(is_q, F.lit(season_count("quarter"))).otherwise(F.lit(season_count("month")))
    dummies = F.transform(F.sequence(F.lit(1), n), lambda i: F.when(i == season, 1).otherwise(0))
    return [season.alias("season"), dummies.alias("dummies")]


def season_dummies(split: DataFrame, keys: Sequence[str] = ("service_tier",)) -> DataFrame:
    return split.select("grain", "period_start", *keys, *season_columns())


def fill_month_gaps(series: DataFrame, keys: Sequence[str], value: str, col: str = "month_start") -> DataFrame:
    """Extend every series to the global month range, with 0 for months without a row.

    Each series row is expanded with ``sequence`` over the one-row global bounds, so the dense
    calendar is generated per key without a join between two large inputs.
    """
    bounds = F.broadcast(series.agg(F.min(col).alias("_first"), F.max(col).alias("_last")))
    calendar = (
        series.select(*keys)
        .distinct()
        .crossJoin(bounds)
        .select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias(col))
    )
    return calendar.join(series.select(*keys, col, value), [*keys, col], "left").select(
        col,
        *keys,
        F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias(value),
        F.col(value).isNull().alias("filled"),
    )


def category_index(series: DataFrame, key: str) -> DataFrame:
    """0-based position of each key in ascending code-point order; runs on distinct keys."""
    keys = series.select(key).distinct()
    return keys.withColumn("_cat", (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))


def pack_series(dense: DataFrame, key: str, value: str, col: str = "month_start") -> DataFrame:
    """One row per series: ``start``, ordered ``target`` values and a one-element ``cat``."""
    packed = dense.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(col).alias("t"), F.col(value).cast("double").alias("v")))).alias("_pts"))
    return packed.join(category_index(dense, key), key, "inner").select(
        key,
        F.col("_pts")[0]["t"].alias("start"),
        F.transform("_pts", lambda p: p["v"]).alias("target"),
        F.array(F.col("_cat")).alias("cat"),
    )


def lag_features(series: DataFrame, keys: Sequence[str], cols: Sequence[str], col: str = "period_start", n: int = 1) -> DataFrame:
    """Previous *row's* values per series (the previous observed period, even across a gap)."""
    w = Window.partitionBy(*keys).orderBy(col)
    return series.select("*", *[F.lag(c, n).over(w).alias(f"{c}_lag{n}") for c in cols])


def pearson_by_key(df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each feature per key over pairwise non-NULL rows.

    Computed from centred sums, so a constant column gives NULL instead of failing.
    """
    long = df.select(
        *keys,
        F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_x")) for f in features])).alias("_f"),
    ).select(*keys, "_y", "_f.feature", "_f._x")
    return long.groupBy(*keys, "feature").agg(
        F.regr_count("_y", "_x").alias("pairs"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.regr_syy("_y", "_x").alias("_syy"),
    ).select(
        *keys,
        "feature",
        "pairs",
        F.when(
            (F.col("pairs") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
            F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")),
        ).alias("correlation"),
    )


def coverage(split: DataFrame, by: Sequence[str] = ("grain", "split"), col: str = "period_start") -> DataFrame:
    """First and last period, rows, and the sorted distinct periods of each split."""
    return split.groupBy(*by).agg(
        F.min(col).alias("first_period"),
        F.max(col).alias("last_period"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(col).alias("distinct_periods"),
        F.array_sort(F.collect_set(col)).alias("periods"),
    )
