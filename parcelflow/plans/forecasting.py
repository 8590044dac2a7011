"""Finance forecasting jobs: gold series, backtests, leaderboard and forecasts ahead.

The fact is aggregated once into the small gold table (periods x tiers at both grains), which
is checkpointed to the shared folder; every model then works on that table, so the expensive
fact pipeline runs once per job however many models are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import forecast as M
from parcelflow.operators import reports as R
from parcelflow.operators import timeseries as TS
from parcelflow.plans.batch import fact_for
from parcelflow.sources.tables import checkpointed, fresh_folder

TIER = ["service_tier"]


def gold_table(fact: DataFrame, grain: str) -> DataFrame:
    """Finance report at one grain in series form: ``grain``, ``period_start``, tier and measures."""
    return R.finance_report(fact, grain).select(
        F.lit(grain).alias("grain"),
        F.col(f"{grain}_start").alias("period_start"),
        "service_tier",
        "total_shipments",
        "total_credit_liability",
        "breach_rate",
        "guarantee_attach_rate",
        "avg_fda_rate",
    )


def closed_gold(fact: DataFrame) -> DataFrame:
    """Both grains without their open period, with ``actual`` as the credit in double."""
    parts = [TS.drop_open_period(gold_table(fact, g), fact, g) for g in ("quarter", "month")]
    return parts[0].unionByName(parts[1]).withColumn("actual", F.col("total_credit_liability").cast("double"))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(closed_gold(fact_for(spark, data_dir)))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.holdout_split(_gold(spark, data_dir), TS.HOLDOUT)


def period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.period_index(_gold(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select(
        "grain", "period_start", "service_tier", F.col("actual").alias("total_credit_liability"), "seq", "split"
    )


def season_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.season_dummies(_split(spark, data_dir), TIER)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.coverage(_split(spark, data_dir))


def _out(df: DataFrame) -> DataFrame:
    return df.select("grain", "service_tier", "period_start", "model", "actual", "prediction")


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(M.seasonal_naive(_split(spark, data_dir), TIER))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(M.trend_forecast(_split(spark, data_dir), TIER))


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(M.seasonal_trend_forecast(_split(spark, data_dir), TIER))


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(M.forest_forecast(_split(spark, data_dir), TIER))


def _closed_form_results(split: DataFrame, keys: list[str] = TIER) -> DataFrame:
    return (
        M.seasonal_naive(split, keys)
        .unionByName(M.trend_forecast(split, keys))
        .unionByName(M.seasonal_trend_forecast(split, keys))
    )


def _all_results(split: DataFrame, keys: list[str] = TIER) -> DataFrame:
    return _closed_form_results(split, keys).unionByName(M.forest_forecast(split, keys))


def rolling_results(series: DataFrame) -> DataFrame:
    """Predictions of all models as of every past quarter, with their ``horizon`` in quarters."""
    results = _all_results(checkpointed(TS.rolling_origins(series)), ["as_of", *TIER])
    return results.withColumn("horizon", (F.months_between("period_start", "as_of") / 3 + 1).cast("int"))


def forecast_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each model by how many quarters ahead it looked, over all quarters it could have been
    used in, so that one unusual year doesn't decide which model is best."""
    quarters = _gold(spark, data_dir).where(F.col("grain") == "quarter")
    return M.mape(rolling_results(quarters), ["model", "horizon"])


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mape(_closed_form_results(_split(spark, data_dir)), ["grain", "model"])


def monthly_to_quarterly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = _closed_form_results(_split(spark, data_dir)).where(F.col("grain") == "month")
    return M.to_quarterly(monthly, TIER).select("model", "service_tier", "quarter_start", "actual", "prediction", "ape")


def _backtest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    results = checkpointed(_all_results(_split(spark, data_dir)))
    board = M.leaderboard(results, TIER)
    rolled = M.to_quarterly(results.where(F.col("grain") == "month"), TIER)
    return board, rolled


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    board, _ = _backtest(spark, data_dir)
    return board


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    board, rolled = _backtest(spark, data_dir)
    return M.best_model_rows(board, rolled).select("model", "quarter_start", "service_tier", "actual", "prediction", "ape")


def finance_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four models at both grains, write the winner's quarterly forecast, and
    return the leaderboard."""
    board, rolled = _backtest(spark, data_dir)
    best = M.best_model_rows(board, rolled).select("model", "quarter_start", "service_tier", "actual", "prediction", "ape")
    best.write.mode("errorifexists").parquet(fresh_folder(spark, "best-model-forecast"))
    return board


def rate_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    quarterly = _gold(spark, data_dir).where(F.col("grain") == "quarter").withColumnRenamed("period_start", "quarter_start")
    lagged = TS.lag_features(
        quarterly, TIER, ["avg_fda_rate", "breach_rate", "guarantee_attach_rate"], col="quarter_start"
    )
    return lagged.select(
        "quarter_start",
        "service_tier",
        "total_credit_liability",
        "total_shipments",
        F.col("avg_fda_rate_lag1").alias("fda_rate_lag1"),
        "breach_rate_lag1",
        F.col("guarantee_attach_rate_lag1").alias("guarantee_rate_lag1"),
    )


def credit_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.pearson_by_key(
        rate_lag_features(spark, data_dir),
        TIER,
        "total_credit_liability",
        ["fda_rate_lag1", "breach_rate_lag1", "guarantee_rate_lag1", "total_shipments"],
    )


def forecast_next_period(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    quarterly = _gold(spark, data_dir).where(F.col("grain") == "quarter")
    history = quarterly.join(TS.period_index(quarterly), ["grain", "period_start"])
    return M.forecast_ahead(history, TIER, "quarter", steps).select(
        "model", "service_tier", F.col("period_start").alias("quarter_start"), "seq", "prediction"
    )


def credit_forecast_by_region_tier(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Trend backtest of monthly credit for every (region, tier) series in one plan."""
    fact = fact_for(spark, data_dir)
    keys = ["region", "service_tier"]
    series = (
        fact.where(F.col("region").isNotNull() & F.col("service_tier").isNotNull())
        .groupBy(F.trunc(F.to_date("booking_timestamp"), "month").alias("period_start"), *keys)
        .agg(F.coalesce(F.sum("credit_liability"), F.lit(0)).cast("double").alias("actual"))
        .withColumn("grain", F.lit("month"))
    )
    series = checkpointed(TS.drop_open_period(series, fact, "month"))
    split = TS.holdout_split(series, horizon)
    return M.trend_forecast(split, keys).select(
        "region", "service_tier", F.col("period_start").alias("month_start"), "actual", "prediction"
    )


# ------------------------------------------------------------------------------ monthly series


def _monthly_with_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.finance_report(fact_for(spark, data_dir), "month")


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = _monthly_with_open(spark, data_dir)
    return TS.fill_month_gaps(monthly, TIER, "total_credit_liability")


def _dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(fill_month_gaps(spark, data_dir))


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.pack_series(_dense(spark, data_dir), "service_tier", "total_credit_liability")


def series_export_rows(dense: DataFrame, horizon: int = 12) -> DataFrame:
    """``test`` holds each whole series, ``train`` the same without its last ``horizon`` values."""
    packed = TS.pack_series(dense, "service_tier", "total_credit_liability")
    test = packed.select(F.lit("test").alias("split"), "*")
    train = packed.select(
        F.lit("train").alias("split"),
        "service_tier",
        "start",
        F.slice("target", 1, F.greatest(F.size("target") - horizon, F.lit(0))).alias("target"),
        "cat",
    )
    return test.unionByName(train)


def forecast_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test series as JSON lines, with and without the tier category."""
    rows = checkpointed(series_export_rows(_dense(spark, data_dir)))
    folder = fresh_folder(spark, "series-export")
    for variant, cols in (("with_cat", ["start", "target", "cat"]), ("no_cat", ["start", "target"])):
        for split in ("train", "test"):
            rows.where(F.col("split") == split).select(*cols).write.mode("errorifexists").json(f"{folder}/{variant}/{split}")
    return rows


def _pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = _dense(spark, data_dir)
    parts = [
        M.pooled_quantile_forecast(dense, "service_tier", "total_credit_liability", with_cat=c) for c in (False, True)
    ]
    return checkpointed(parts[0].unionByName(parts[1]))


def pooled_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pooled(spark, data_dir)


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.forecast_scores(_pooled(spark, data_dir))


def credit_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout trend forecasts per tier with an 80% band from training residuals, at both
    grains, so finance can book a range rather than a point."""
    return M.trend_intervals(_split(spark, data_dir), TIER).select(
        "grain", "service_tier", "period_start", "actual", "prediction", "lower", "upper", "covered"
    )
