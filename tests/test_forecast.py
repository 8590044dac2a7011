"""Forecast operators on small hand-made series, checked against closed forms and laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from parcelflow.operators import forecast as M
from parcelflow.operators import timeseries as TS
from parcelflow.plans import forecasting


def quarters(n, start=2019):
    return [dt.date(start + i // 4, 1 + 3 * (i % 4), 1) for i in range(n)]


def split_frame(spark, values, h=4, tier="T"):
    rows = [("quarter", p, tier, float(v)) for p, v in zip(quarters(len(values)), values)]
    df = spark.createDataFrame(rows, "grain string, period_start date, service_tier string, actual double")
    return TS.holdout_split(df, h)


def test_trend_and_seasonal_trend_match_least_squares(spark):
    rng = np.random.RandomState(0)
    y = 100 + 3 * np.arange(20) + np.tile([5, -2, 8, 0], 5) + rng.normal(0, 1, 20)
    sp = split_frame(spark, y)
    x = np.arange(16)
    a, b = np.polyfit(x, y[:16], 1)[::-1]
    trend = {r.period_start: r.prediction for r in M.trend_forecast(sp, ["service_tier"]).collect()}
    for i, p in enumerate(quarters(20)[16:]):
        assert abs(trend[p] - (a + b * (16 + i))) < 1e-9
    season = np.tile(np.eye(4), (5, 1))
    X = np.column_stack([np.ones(20), np.arange(20), season])
    coef, *_ = np.linalg.lstsq(X[:16], y[:16], rcond=None)
    st = {r.period_start: r.prediction for r in M.seasonal_trend_forecast(sp, ["service_tier"]).collect()}
    for i, p in enumerate(quarters(20)[16:]):
        assert abs(st[p] - X[16 + i] @ coef) < 1e-6


def test_naive_missing_year_and_zero_actual_give_null(spark):
    sp = split_frame(spark, [0, 1, 2, 3, 4, 5], h=4)
    rows = {r.period_start: r for r in M.with_ape(M.seasonal_naive(sp, ["service_tier"])).collect()}
    assert rows[dt.date(2019, 10, 1)].prediction is None
    assert rows[dt.date(2020, 1, 1)].prediction == 0.0 and rows[dt.date(2020, 1, 1)].ape is not None
    zero = M.with_ape(spark.createDataFrame([(0.0, 1.0)], "actual double, prediction double")).collect()[0]
    assert zero.ape is None


def test_forest_is_bounded_and_repeatable(spark):
    values = [10, 40, 20, 30, 12, 42, 22, 33, 14, 44, 25, 35, 0, 0, 0, 0]
    sp = split_frame(spark, values)
    a = sorted((r.period_start, r.prediction) for r in M.forest_forecast(sp, ["service_tier"], trees=50).collect())
    b = sorted((r.period_start, r.prediction) for r in M.forest_forecast(sp.repartition(3), ["service_tier"], trees=50).collect())
    assert a == b
    assert all(10 <= p <= 44 for _, p in a)


def test_holdout_values_do_not_move_predictions(spark):
    base = [float(v) for v in range(1, 21)]
    changed = base[:16] + [999.0] * 4
    for model in (M.trend_forecast, M.seasonal_trend_forecast, M.seasonal_naive):
        p1 = sorted(r.prediction for r in model(split_frame(spark, base), ["service_tier"]).collect())
        p2 = sorted(r.prediction for r in model(split_frame(spark, changed), ["service_tier"]).collect())
        assert p1 == p2


def test_constant_feature_has_null_correlation(spark):
    df = spark.createDataFrame([("T", 1.0, 5.0), ("T", 2.0, 5.0), ("T", 3.0, 5.0)], "service_tier string, y double, x double")
    r = TS.pearson_by_key(df, ["service_tier"], "y", ["x"]).collect()[0]
    assert r.pairs == 3 and r.correlation is None


def test_pooled_quantiles_are_ordered_and_ignore_the_horizon(spark):
    months = [dt.date(2018 + i // 12, 1 + i % 12, 1) for i in range(48)]
    rows = [(m, t, float(50 + 10 * np.sin(i / 2) + (5 if t == "B" else 0))) for t in ("A", "B") for i, m in enumerate(months)]
    dense = spark.createDataFrame(rows, "month_start date, service_tier string, v double")
    out = M.pooled_quantile_forecast(dense, "service_tier", "v", with_cat=True).collect()
    by_point = {}
    for r in out:
        by_point.setdefault((r.service_tier, r.month_start), []).append((r.quantile, r.value))
    assert len(by_point) == 24
    for pts in by_point.values():
        vals = [v for _, v in sorted(pts)]
        assert vals == sorted(vals)
    changed = dense.withColumn("v", F.when(F.col("month_start") >= dt.date(2021, 1, 1), F.lit(1e6)).otherwise(F.col("v")))
    out2 = M.pooled_quantile_forecast(changed, "service_tier", "v", with_cat=True).collect()
    v1 = sorted((r.service_tier, r.month_start, r.quantile, round(r.value, 6)) for r in out)
    v2 = sorted((r.service_tier, r.month_start, r.quantile, round(r.value, 6)) for r in out2)
    assert v1 == v2


def test_forest_laws_on_the_sf001_series(spark):
    import os

    from conftest import data_root
    from parcelflow.plans import forecasting

    d = os.path.join(data_root(), "sf0.01")
    split = forecasting.holdout_split(spark, d)
    bounds = {
        (r.grain, r.service_tier): (r.lo, r.hi)
        for r in split.where("split = 'train'").groupBy("grain", "service_tier").agg(F.min("total_credit_liability").alias("lo"), F.max("total_credit_liability").alias("hi")).collect()
    }
    rows = forecasting.forest_forecast(spark, d).collect()
    assert rows
    for r in rows:
        if (r.grain, r.service_tier) not in bounds:
            assert r.prediction is None
            continue
        lo, hi = bounds[(r.grain, r.service_tier)]
        assert r.prediction is not None and lo - 1e-9 <= r.prediction <= hi + 1e-9


def test_pooled_laws_on_the_sf001_series(spark):
    import os

    from conftest import data_root
    from parcelflow.plans import forecasting

    d = os.path.join(data_root(), "sf0.01")
    rows = forecasting.pooled_quantile_forecast(spark, d).collect()
    points: dict = {}
    for r in rows:
        points.setdefault((r.with_cat, r.service_tier), {}).setdefault(r.month_start, []).append((r.quantile, r.value))
    for months in points.values():
        assert len(months) == 12
        for qs in months.values():
            vals = [v for _, v in sorted(qs)]
            assert len(vals) == 9 and vals == sorted(vals)


def test_intervals_contain_the_prediction_and_ignore_the_holdout(spark):
    rng = np.random.RandomState(3)
    base = list(50 + 2 * np.arange(20) + rng.normal(0, 4, 20))
    changed = base[:16] + [1e6] * 4
    a = sorted((r.period_start, r.lower, r.prediction, r.upper) for r in M.trend_intervals(split_frame(spark, base), ["service_tier"]).collect())
    b = sorted((r.period_start, r.lower, r.prediction, r.upper) for r in M.trend_intervals(split_frame(spark, changed), ["service_tier"]).collect())
    assert a == b and len(a) == 4
    for _, lo, p, hi in a:
        assert lo <= p <= hi


def test_each_past_date_is_forecast_as_if_fitted_then(spark):
    # made-up quarterly credit of two tiers
    rng = np.random.RandomState(4)
    periods = quarters(11)
    rows = [("quarter", q, tier, float(100 + 7 * k + rng.rand() * 20)) for k, q in enumerate(periods) for tier in "AB" if not (tier == "B" and k < 3)]
    schema = "grain string, period_start date, service_tier string, actual double"
    found = {}
    for changed in (False, True):
        late = periods[8]
        given = [(g, q, t, v * 9 if changed and q >= late else v) for g, q, t, v in rows]
        results = forecasting._closed_form_results(TS.rolling_origins(spark.createDataFrame(given, schema)), ["as_of", "service_tier"])
        found[changed] = {(r.as_of, r.service_tier, r.period_start, r.model): r.prediction and round(r.prediction, 7) for r in results.collect()}
    early = {k: v for k, v in found[False].items() if k[0] <= late}
    assert early == {k: v for k, v in found[True].items() if k[0] <= late}
    assert {k[0] for k in found[False]} == set(periods[1:])
    for (as_of, tier, period, model), prediction in found[False].items():
        known = [(periods.index(q), v) for _, q, t, v in rows if t == tier and q < as_of]
        if model == M.TREND:
            if len(known) < 2:
                assert prediction is None
            else:
                slope, start = np.polyfit(*zip(*known, strict=True), 1)
                assert abs(prediction - (start + slope * periods.index(period))) < 1e-6


def test_pooled_model_takes_thousands_of_series(spark):
    dense = spark.range(4_500).selectExpr("concat('S', id) AS s", "id % 7 + 1 AS level", "explode(sequence(0, 5)) AS i").selectExpr(
        "s", "add_months(DATE'2024-01-01', i) AS month_start", "CAST(level * 10 AS DOUBLE) AS v"
    )
    out = M.pooled_quantile_forecast(dense, "s", "v", context=2, horizon=1, quantiles=(0.5,))
    worst = out.agg(F.count(F.lit(1)), F.max(F.abs(F.col("value") - F.col("actual")))).first()
    assert worst[0] == 4_500 and worst[1] < 0.5
