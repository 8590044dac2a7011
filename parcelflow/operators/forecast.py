"""Credit forecasting over any number of series.

Inputs are split series tables (``holdout_split``): series keys, ``grain``, ``period_start``,
``seq``, ``split`` and the value. Closed-form models (seasonal naive, trend, trend + season)
are aggregations and joins, one shuffle each, with every series fitted in the same plan. The
random forest trains one small model per series inside ``applyInPandas``, so series are spread
over the cluster. The pooled quantile model is one MLlib regression over all series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions import season_count, season_of
from parcelflow.operators.timeseries import category_index, season_columns

# Model names as published on the leaderboard, in tie-breaking order.
NAIVE = "Naive Baseline"
TREND = "Trend-Only Regression"
SEASONAL_TREND = "Trend + Seasonality Regression"
FOREST = "Random Forest"
MODELS = (NAIVE, TREND, SEASONAL_TREND, FOREST)

def _renamed(df: DataFrame, cols: Sequence[str], prefix: str = "_r_") -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str, prefix: str = "_r_") -> DataFrame:
    cond = [left[c].eqNullSafe(right[prefix + c]) for c in cols]
    joined = left.join(right, cond, how)
    return joined.drop(*[prefix + c for c in cols])


def _result(df: DataFrame, keys: Sequence[str], model: str, prediction: F.Column) -> DataFrame:
    return df.select(
        "grain",
        *keys,
        "period_start",
        F.lit(model).alias("model"),
        F.col("actual").cast("double").alias("actual"),
        prediction.cast("double").alias("prediction"),
    )


def seasonal_naive(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same series' training value twelve months earlier; NULL when there is none."""
    by = ["grain", *keys]
    test = split.where(F.col("split") == "test").withColumn("_prev", F.add_months("period_start", -12))
    train = _renamed(
        split.where(F.col("split") == "train").select(*by, F.col("period_start").alias("_prev"), F.col("actual").alias("_naive")),
        [*by, "_prev"],
    )
    joined = _join_on(test, train, [*by, "_prev"], "left")
    return _result(joined, keys, NAIVE, F.col("_naive"))


def trend_fit(train: DataFrame, by: Sequence[str]) -> DataFrame:
    """Least-squares line of value on ``seq`` per series; NULL with fewer than two seq values."""
    return train.groupBy(*by).agg(
        F.regr_slope("actual", "seq").alias("_slope"),
        F.regr_intercept("actual", "seq").alias("_intercept"),
        F.countDistinct("seq").alias("_n_seq"),
    )


def _trend_prediction() -> F.Column:
    return F.when(F.col("_n_seq") >= 2, F.col("_intercept") + F.col("_slope") * F.col("seq"))


def trend_forecast(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    by = ["grain", *keys]
    fit = _renamed(trend_fit(split.where(F.col("split") == "train"), by), by)
    joined = _join_on(split.where(F.col("split") == "test"), fit, by, "left")
    return _result(joined, keys, TREND, _trend_prediction())


def seasonal_trend_fit(train: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Per-season means and one shared slope per series.

    Least squares on an intercept, ``seq`` and every season dummy is rank-deficient, but its
    predictions are unique for seasons seen in training: the slope is the pooled within-season
    cross-product over the pooled within-season square sum, and each season keeps its own
    centre.
    """
    seasons = train.select("*", *season_columns()).drop("dummies")
    per_season = seasons.groupBy(*by, "season").agg(
        F.avg("actual").alias("_mean_y"),
        F.avg("seq").alias("_mean_seq"),
        F.regr_sxy("actual", "seq").alias("_sxy"),
        F.regr_sxx("actual", "seq").alias("_sxx"),
    )
    slope = per_season.groupBy(*by).agg(
        F.when(F.sum("_sxx") != 0, F.sum("_sxy") / F.sum("_sxx")).alias("_slope")
    )
    return per_season.drop("_sxy", "_sxx"), slope


def seasonal_trend_forecast(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    by = ["grain", *keys]
    per_season, slope = seasonal_trend_fit(split.where(F.col("split") == "train"), by)
    test = split.where(F.col("split") == "test").select("*", *season_columns()).drop("dummies")
    joined = _join_on(test, _renamed(per_season, [*by, "season"]), [*by, "season"], "left")
    joined = _join_on(joined, _renamed(slope, by), by, "left")
    pred = F.col("_mean_y") + F.col("_slope") * (F.col("seq") - F.col("_mean_seq"))
    return _result(joined, keys, SEASONAL_TREND, pred)


# ------------------------------------------------------------------------------ random forest


def _best_split(Xn: np.ndarray, yn: np.ndarray, parent_sse: float) -> tuple[int, float]:
    """Best (feature, threshold) by squared-error reduction, all features at once.

    Ties go to the lowest feature, then the lowest threshold; ``(-1, 0)`` when no split
    lowers the error.
    """
    m = len(yn)
    order = np.argsort(Xn, axis=0, kind="mergesort")
    xs = np.take_along_axis(Xn, order, axis=0)
    ys = yn[order]
    cs, cq = np.cumsum(ys, axis=0), np.cumsum(ys * ys, axis=0)
    k = np.arange(1, m)[:, None]
    ls, lq = cs[:-1], cq[:-1]
    rs, rq = cs[-1] - ls, cq[-1] - lq
    sse = np.where(xs[1:] > xs[:-1], (lq - ls * ls / k) + (rq - rs * rs / (m - k)), np.inf)
    rows = np.argmin(sse, axis=0)
    per_feature = sse[rows, np.arange(sse.shape[1])]
    j = int(np.argmin(per_feature))
    if not per_feature[j] < parent_sse - 1e-12:
        return -1, 0.0
    i = rows[j]
    return j, (xs[i, j] + xs[i + 1, j]) / 2.0


def _grow_tree(X: np.ndarray, y: np.ndarray, ids: np.ndarray) -> tuple:
    """A fully grown regression tree (variance reduction); returns parallel node arrays."""
    feat, thr, left, right, val = [], [], [], [], []

    def node(rows):
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        val.append(float(y[rows].mean()))
        return len(val) - 1

    stack = [(node(ids), ids)]
    while stack:
        at, rows = stack.pop()
        ys = y[rows]
        if len(rows) < 2 or np.all(ys == ys[0]):
            continue
        best_j, best_t = _best_split(X[rows], ys, float(((ys - ys.mean()) ** 2).sum()))
        if best_j < 0:
            continue
        go_left = X[rows, best_j] <= best_t
        lo, hi = node(rows[go_left]), node(rows[~go_left])
        feat[at], thr[at], left[at], right[at] = best_j, best_t, lo, hi
        stack += [(lo, rows[go_left]), (hi, rows[~go_left])]
    return np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(val)


def _predict_tree(tree: tuple, X: np.ndarray) -> np.ndarray:
    feat, thr, left, right, val = tree
    at = np.zeros(len(X), dtype=int)
    rows = np.arange(len(X))
    while True:
        f = feat[at]
        inner = f >= 0
        if not inner.any():
            return val[at]
        go_left = X[rows, np.where(inner, f, 0)] <= thr[at]
        at = np.where(inner, np.where(go_left, left[at], right[at]), at)


def forest_predict(X_train: np.ndarray, y_train: np.ndarray, X_test: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Bagged regression trees: each tree is grown on a bootstrap sample with all features.

    Leaves average training labels, so every prediction lies within the training range.
    """
    rng = np.random.RandomState(seed)
    n = len(y_train)
    out = np.zeros(len(X_test))
    for _ in range(trees):
        sample = rng.randint(0, n, n)
        out += _predict_tree(_grow_tree(X_train, y_train, sample), X_test)
    return out / trees


def forest_forecast(
    split: DataFrame, keys: Sequence[str], trees: int = 200, seed: int = 42, chunks: int = 8
) -> DataFrame:
    """Random forest per series on ``seq`` and the season dummies.

    The trees of each series are grown in ``chunks`` independent tasks (each with its own
    derived seed) and their predictions averaged, so a few expensive series still spread over
    the cluster. Chunk sizes and seeds are fixed, so the result is repeatable.
    """
    by = ["grain", *keys]
    rows = split.select(*by, "period_start", "seq", "split", F.col("actual").cast("double").alias("actual"))
    chunks = max(1, min(chunks, trees))
    sizes = [trees // chunks + (1 if i < trees % chunks else 0) for i in range(chunks)]
    parts = rows.sparkSession.createDataFrame(list(enumerate(sizes)), "_chunk int, _trees int")
    # An explicit partition count keeps adaptive execution from packing the few, CPU-heavy
    # groups into one task; the grouping below reuses this partitioning without a shuffle.
    width = rows.sparkSession.sparkContext.defaultParallelism
    replicated = rows.crossJoin(F.broadcast(parts)).repartition(width, *by, "_chunk")
    out_schema = T.StructType(
        [rows.schema[c] for c in by]
        + [
            T.StructField("period_start", T.DateType()),
            T.StructField("actual", T.DoubleType()),
            T.StructField("_trees", T.IntegerType()),
            T.StructField("_sum", T.DoubleType()),
        ]
    )

    def fit_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        # a fixed row order makes the bootstrap samples, and so the forest, repeatable
        pdf = pdf.sort_values("period_start", kind="mergesort").reset_index(drop=True)
        grain = pdf["grain"].iloc[0]
        n_trees = int(pdf["_trees"].iloc[0])
        chunk_seed = seed * 1_000 + int(pdf["_chunk"].iloc[0])
        starts = pd.to_datetime(pdf["period_start"])
        season = (starts.dt.quarter if grain == "quarter" else starts.dt.month).to_numpy()
        X = np.column_stack(
            [pdf["seq"].to_numpy(float)] + [(season == s).astype(float) for s in range(1, season_count(grain) + 1)]
        )
        train = (pdf["split"] == "train").to_numpy()
        test = ~train
        total = np.full(test.sum(), np.nan)
        if train.any() and test.any():
            total = forest_predict(X[train], pdf["actual"].to_numpy(float)[train], X[test], n_trees, chunk_seed) * n_trees
        res = pdf.loc[test, by + ["period_start", "actual", "_trees"]].copy()
        res["_sum"] = total
        return res[[f.name for f in out_schema]]

    grown = replicated.groupBy(*by, "_chunk").applyInPandas(fit_chunk, out_schema)
    return grown.groupBy(*by, "period_start").agg(
        F.first("actual").alias("actual"),
        (F.sum("_sum") / F.sum("_trees")).alias("prediction"),
    ).select("grain", *keys, "period_start", F.lit(FOREST).alias("model"), "actual", "prediction")


# ------------------------------------------------------------------------------ scoring


def with_ape(results: DataFrame) -> DataFrame:
    """``ape = |actual - prediction| / actual``; NULL for a zero actual or missing prediction."""
    a, p = F.col("actual"), F.col("prediction")
    return results.withColumn("ape", F.when((a != 0) & p.isNotNull(), F.abs(a - p) / a))


def mape(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unweighted mean of ``ape`` pooled over series and periods, with scored/skipped counts."""
    scored = with_ape(results) if "ape" not in results.columns else results
    return scored.groupBy(*by).agg(
        F.avg("ape").alias("mape"),
        F.count("ape").alias("scored"),
        (F.count(F.lit(1)) - F.count("ape")).alias("skipped"),
    )


def to_quarterly(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum monthly actuals and predictions to quarters, then recompute the error."""
    rolled = monthly.groupBy("model", *keys, F.trunc("period_start", "quarter").alias("quarter_start")).agg(
        F.sum("actual").alias("actual"), F.sum("prediction").alias("prediction")
    )
    return with_ape(rolled)


def leaderboard(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAPE per model in three views: quarterly, monthly and monthly rolled up to quarters."""
    by_grain = mape(results, ["grain", "model"]).select(
        "model", F.when(F.col("grain") == "quarter", "quarterly").otherwise("monthly").alias("view"), "mape", "scored", "skipped"
    )
    rolled = mape(to_quarterly(results.where(F.col("grain") == "month"), keys), ["model"]).select(
        "model", F.lit("monthly_to_quarterly").alias("view"), "mape", "scored", "skipped"
    )
    return by_grain.unionByName(rolled)


def model_rank() -> F.Column:
    return F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))


def best_model_rows(board: DataFrame, rolled: DataFrame, view: str = "monthly_to_quarterly") -> DataFrame:
    """Rows of the model with the lowest error in ``view``; ties go to the model listed first."""
    best = board.where(F.col("view") == view).orderBy(F.col("mape").asc_nulls_last(), model_rank()).limit(1).select("model")
    return rolled.join(F.broadcast(best), "model", "left_semi")


# ------------------------------------------------------------------------------ forecasting ahead


def future_periods(last: DataFrame, grain: str, steps: int) -> DataFrame:
    """The ``steps`` calendar periods after each ``(last_period, last_seq)`` row, numbered on."""
    months = 3 if grain == "quarter" else 1
    return last.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_step")
    ).select(
        "*",
        F.add_months("_last_period", F.col("_step") * months).alias("period_start"),
        (F.col("_last_seq") + F.col("_step")).cast("int").alias("seq"),
    ).drop("_step")


def forecast_ahead(history: DataFrame, keys: Sequence[str], grain: str, steps: int) -> DataFrame:
    """Refit trend and trend + season on every closed period and predict ``steps`` ahead."""
    by = ["grain", *keys]
    last = history.agg(F.max("period_start").alias("_last_period"), F.max("seq").alias("_last_seq"))
    ahead = history.select(*by).distinct().crossJoin(F.broadcast(future_periods(last, grain, steps)))
    trend = _join_on(ahead, _renamed(trend_fit(history, by), by), by, "left").select(
        *keys, "period_start", "seq", F.lit(TREND).alias("model"), _trend_prediction().alias("prediction")
    )
    per_season, slope = seasonal_trend_fit(history, by)
    fut = ahead.withColumn("season", season_of("period_start", grain))
    st = _join_on(fut, _renamed(per_season, [*by, "season"]), [*by, "season"], "left")
    st = _join_on(st, _renamed(slope, by), by, "left").select(
        *keys,
        "period_start",
        "seq",
        F.lit(SEASONAL_TREND).alias("model"),
        (F.col("_mean_y") + F.col("_slope") * (F.col("seq") - F.col("_mean_seq"))).alias("prediction"),
    )
    return trend.unionByName(st)


# ------------------------------------------------------------------------------ pooled quantiles

QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def pooled_quantile_forecast(
    dense: DataFrame,
    key: str,
    value: str,
    col: str = "month_start",
    context: int = 12,
    horizon: int = 12,
    with_cat: bool = True,
    quantiles: Sequence[float] = QUANTILES,
    reg_param: float = 1e-3,
) -> DataFrame:
    """One probabilistic model across every series (a stand-in for a global neural forecaster).

    Each series is divided by its training mean. A sample pairs the ``context`` scaled values
    ending at an anchor month with a target ``h`` months later (direct multi-horizon), and its
    features are the context, a one-hot step ``h``, the target's month-of-year and, optionally,
    a one-hot series category. One ridge regression is fitted on all series' training samples;
    the empirical quantiles of its training residuals per step give the forecast quantiles.
    The last ``horizon`` months of every series are never used for fitting or scaling.
    """
    w = Window.partitionBy(key).orderBy(col)
    s = dense.select(key, col, F.col(value).cast("double").alias("_y")).withColumn("_t", F.row_number().over(w) - 1)
    s = s.join(s.groupBy(key).agg((F.max("_t") + 1).alias("_n")), key)
    s = s.withColumn("_train", F.col("_t") < F.col("_n") - horizon)
    scale = s.where("_train").groupBy(key).agg(F.avg(F.abs("_y")).alias("_scale"))
    s = s.join(scale, key, "left").withColumn(
        "_scale", F.when(F.col("_scale") > 0, F.col("_scale")).otherwise(F.lit(1.0))
    ).withColumn("_z", F.col("_y") / F.col("_scale"))

    ctx_w = Window.partitionBy(key).orderBy("_t").rowsBetween(-(context - 1), 0)
    anchors = (
        s.where("_train")
        .withColumn("_ctx", F.collect_list("_z").over(ctx_w))
        .where(F.size("_ctx") == context)
        .select(key, "_t", "_n", "_ctx", "_scale")
    )
    steps = anchors.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")).withColumn(
        "_tt", F.col("_t") + F.col("_h")
    )
    targets = s.select(key, F.col("_t").alias("_tt"), F.col("_z").alias("_target"), F.col("_y").alias("actual"), F.col(col).alias(col), F.col("_train").alias("_target_train"))
    samples = steps.join(targets, [key, "_tt"], "inner")

    cats = None
    if with_cat:
        cats = category_index(dense, key)
        cats = OneHotEncoder(inputCols=["_cat"], outputCols=["_series"], dropLast=False).fit(cats).transform(cats).select(key, "_series")

    def features(df: DataFrame) -> DataFrame:
        step = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: F.when(i == F.col("_h"), 1.0).otherwise(0.0))
        month = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.when(i == F.month(col), 1.0).otherwise(0.0))
        df = df.withColumn("_shared", array_to_vector(F.concat("_ctx", step, month)))
        if cats is None:
            return df.withColumnRenamed("_shared", "_features")
        # The series category is a sparse vector, so a row stays short however many series there are.
        return VectorAssembler(inputCols=["_shared", "_series"], outputCol="_features").transform(df.join(cats, key))

    train = features(samples.where("_target_train"))
    last_anchor = anchors.where(F.col("_t") == F.col("_n") - horizon - 1)
    ahead = features(
        last_anchor.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
        .withColumn("_tt", F.col("_t") + F.col("_h"))
        .join(targets, [key, "_tt"], "inner")
    )
    model = LinearRegression(
        featuresCol="_features", labelCol="_target", predictionCol="_pred",
        regParam=reg_param, elasticNetParam=0.0, solver="auto",  # exact for few series, iterative for thousands
    ).fit(train)

    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    resid = (
        model.transform(train)
        .groupBy("_h")
        .agg(F.array_sort(F.percentile_approx(F.col("_target") - F.col("_pred"), qs, 100_000)).alias("_rq"))
    )
    scored = model.transform(ahead).join(resid, "_h", "left")
    return scored.select(
        F.lit(with_cat).alias("with_cat"),
        key,
        col,
        F.posexplode(qs).alias("_i", "quantile"),
        "_pred",
        "_rq",
        "_scale",
        "actual",
    ).select(
        "with_cat",
        key,
        col,
        "quantile",
        ((F.col("_pred") + F.col("_rq")[F.col("_i")]) * F.col("_scale")).alias("value"),
        "actual",
    )


def forecast_scores(results: DataFrame) -> DataFrame:
    """RMSE of the median and mean weighted quantile loss over all series and months."""
    pin = F.when(
        F.col("actual") >= F.col("value"),
        F.col("quantile") * (F.col("actual") - F.col("value")),
    ).otherwise((1 - F.col("quantile")) * (F.col("value") - F.col("actual")))
    per_q = results.groupBy("with_cat", "quantile").agg(
        F.sum(pin).alias("_pin"), F.sum(F.abs("actual")).alias("_abs")
    ).select("with_cat", F.when(F.col("_abs") != 0, 2 * F.col("_pin") / F.col("_abs")).alias("_wql"))
    wql = per_q.groupBy("with_cat").agg(F.avg("_wql").alias("mean_wql"))
    med = results.where(F.abs(F.col("quantile") - 0.5) < 1e-9)
    rmse = med.groupBy("with_cat").agg(
        F.sqrt(F.avg((F.col("actual") - F.col("value")) ** 2)).alias("rmse"),
        F.count(F.lit(1)).alias("points"),
    )
    return rmse.join(wql, "with_cat", "left").select("with_cat", "rmse", "mean_wql", "points")


# ------------------------------------------------------------------------------ intervals


def trend_intervals(split: DataFrame, keys: Sequence[str], lower_q: float = 0.1, upper_q: float = 0.9) -> DataFrame:
    """Trend forecasts with a band from each series' own training residuals.

    The band is the prediction plus the ``lower_q`` and ``upper_q`` empirical quantiles of the
    training residuals (actual minus fitted line), so it widens for noisy series; holdout values
    never enter the fit or the band. ``covered`` tells whether the actual fell inside.
    """
    by = ["grain", *keys]
    train = split.where(F.col("split") == "train")
    fit = trend_fit(train, by)
    resid = (
        _join_on(train, _renamed(fit, by), by, "inner")
        .where(F.col("_n_seq") >= 2)
        .withColumn("_resid", F.col("actual") - (F.col("_intercept") + F.col("_slope") * F.col("seq")))
        .groupBy(*by)
        .agg(F.percentile_approx("_resid", F.array(F.lit(lower_q), F.lit(upper_q)), 100_000).alias("_band"))
    )
    test = split.where(F.col("split") == "test")
    joined = _join_on(_join_on(test, _renamed(fit, by), by, "left"), _renamed(resid, by), by, "left")
    pred = _trend_prediction()
    lower = pred + F.col("_band")[0]
    upper = pred + F.col("_band")[1]
    return joined.select(
        "grain",
        *keys,
        "period_start",
        F.col("actual").cast("double").alias("actual"),
        pred.alias("prediction"),
        lower.alias("lower"),
        upper.alias("upper"),
        ((F.col("actual") >= lower) & (F.col("actual") <= upper)).alias("covered"),
    )
