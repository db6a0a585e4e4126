"""Forecasting the daily activity series: trends, regressions, backtests, damped-trend models.

Every operator takes `keys`, the columns naming a series (for example country),
so many series are fitted, backtested and scored in one job. Least-squares
trend fits are Spark aggregates (regr_slope / regr_intercept); model fits that
need an iterative search run per series group with `applyInPandas`, where a
group is one series, bounded by its number of days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import ratio
from feedlens.operators import damped_trend
from feedlens.operators.sizing import attach_scalars
from feedlens.sources.logs import CLEAN_LOGS_SQL

SERIES_METRICS = ("dau", "actions", "messages", "total_activity")
TRENDS = ("linear", "loglinear")
Z_90 = damped_trend.Z_90
TREND_BOUND = 1.645  # standard errors from the prediction to its 5% and 95% bounds
REGRESSION_TERMS = ("intercept", "t", "dau", "campaign")
# The six damped local-trend variants: two global trends, each with no
# regressor, active users, or active users and the campaign flag.
DAMPED_MODELS = (
    ("dlt_linear", "linear", ()),
    ("dlt_linear_dau", "linear", ("dau",)),
    ("dlt_linear_dau_campaign", "linear", ("dau", "campaign")),
    ("dlt_loglinear", "loglinear", ()),
    ("dlt_loglinear_dau", "loglinear", ("dau",)),
    ("dlt_loglinear_dau_campaign", "loglinear", ("dau", "campaign")),
)


def join_on_keys(rows: DataFrame, per_series: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Joins per-series values (one row per series, a few columns) onto rows.

    The per-series side has one row per series, far fewer than the rows, and
    is broadcast. With no keys there is one series, and its values are added
    as scalar subqueries instead of a join.
    """
    if keys:
        return rows.join((per_series), list(keys), "inner")
    return attach_scalars(rows, per_series)


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """Dates covered by finished campaigns that target every country."""
    c = campaigns.where(F.col("end_date").isNotNull() & F.col("country").isNull())
    return c.select(F.explode(F.sequence("start_date", "end_date")).alias("event_date")).distinct()


def daily_activity(clean_feed: DataFrame, clean_messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The daily series: dau, feed actions, messages, total activity and the campaign flag."""
    f = clean_feed.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau"),
                                             F.count(F.lit(1)).alias("actions"))
    m = clean_messages.groupBy("event_date").agg(F.count(F.lit(1)).alias("messages"))
    j = f.join(m, "event_date", "full_outer")
    zero = F.lit(0).cast("long")
    days = (campaign_days(campaigns).withColumn("_c", F.lit(1)))
    out = j.select("event_date", F.coalesce("dau", zero).alias("dau"), F.coalesce("actions", zero).alias("actions"),
                   F.coalesce("messages", zero).alias("messages"))
    out = out.withColumn("total_activity", F.col("actions") + F.col("messages"))
    out = out.join(days, "event_date", "left")
    return out.select("event_date", "dau", "actions", "messages", "total_activity",
                      F.coalesce("_c", F.lit(0)).cast("int").alias("campaign"))


def segment_activity(clean_feed: DataFrame, clean_messages: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """total_activity per (key value, date) for every date in [first, last], 0 where there are no rows."""
    f = clean_feed.where(F.col(key).isNotNull()).groupBy(key, "event_date").agg(F.count(F.lit(1)).alias("n"))
    m = clean_messages.where(F.col(key).isNotNull()).groupBy(key, "event_date").agg(F.count(F.lit(1)).alias("n"))
    counts = f.unionByName(m).groupBy(key, "event_date").agg(F.sum("n").alias("total_activity"))
    segs = counts.select(key).distinct()
    grid = segs.select(key, F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("event_date"))
    out = grid.join(counts, [key, "event_date"], "left")
    return out.select(key, "event_date", F.coalesce("total_activity", F.lit(0)).cast("long").alias("total_activity"))


def with_time_index(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds t, the number of days since the series' first date."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return series.withColumn("t", F.datediff("event_date", F.min("event_date").over(w)))


def standardize(series: DataFrame, metrics: tuple[str, ...] = SERIES_METRICS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Long rows (metric, event_date, value, z, mean, sd); sd is the sample standard deviation."""
    long = (series.select(*keys, "event_date", *[F.col(m).cast("double") for m in metrics])
            .unpivot([*keys, "event_date"], list(metrics), "metric", "value"))
    w = Window.partitionBy(*keys, "metric")
    out = long.withColumn("mean", F.avg("value").over(w)).withColumn("sd", F.stddev_samp("value").over(w))
    z = F.try_divide(F.col("value") - F.col("mean"), F.col("sd"))
    return out.select(*keys, "metric", "event_date", "value", z.alias("z"), "mean", "sd")


def destandardize(forecast: DataFrame, stats: DataFrame, cols: tuple[str, ...], on: list[str] = ()) -> DataFrame:
    """x * sd + mean for each of `cols`, with per-series stats (mean, sd) joined on `on`.

    With no `on`, `stats` is one row and its values are scalar subqueries.
    """
    j = forecast.join((stats), list(on), "inner") if on else attach_scalars(forecast, stats)
    return j.withColumns({c: F.col(c) * F.col("sd") + F.col("mean") for c in cols}).drop("sd", "mean")


def future_frame(series: DataFrame, periods: int = 30, keys: tuple[str, ...] = ()) -> DataFrame:
    """The `periods` dates after each series ends, with t and the campaign flag off."""
    b = series.groupBy(*keys).agg(F.min("event_date").alias("_first"), F.max("event_date").alias("_last"))
    rows = b.select(*keys, "_first", "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("horizon"))
    rows = rows.withColumn("event_date", F.date_add("_last", F.col("horizon")))
    return rows.select(*keys, F.col("horizon").cast("int"), "event_date",
                       F.datediff("event_date", "_first").cast("int").alias("t"), F.lit(0).alias("campaign"))


def _trend_x(trend: F.Column, t: F.Column) -> F.Column:
    return F.when(trend == "linear", t.cast("double")).otherwise(F.log1p(t.cast("double")))


def _both_trends(df: DataFrame) -> DataFrame:
    return df.withColumn("trend", F.explode(F.array(*[F.lit(t) for t in TRENDS]))) \
             .withColumn("_x", _trend_x(F.col("trend"), F.col("t")))


def ols_trend(df: DataFrame, group: list[str], y: str) -> DataFrame:
    """Per group: n, intercept, slope (y on _x) and the sum of squared residuals."""
    fit = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                 F.regr_intercept(F.col(y).cast("double"), "_x").alias("intercept"),
                                 F.regr_slope(F.col(y).cast("double"), "_x").alias("slope"))
    resid = F.col(y) - F.col("intercept") - F.col("slope") * F.col("_x")
    sse = df.join(fit, group, "inner").groupBy(*group).agg(F.sum(resid * resid).alias("sse"))
    return fit.join(sse, group, "inner")


def trend_fit(series: DataFrame, y: str = "total_activity", keys: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares global trend, linear in t and log-linear in ln(1 + t)."""
    rows = _both_trends(with_time_index(series, keys))
    return ols_trend(rows, [*keys, "trend"], y).select(*keys, "trend", "n", "intercept", "slope", "sse")


def trend_forecast(fit: DataFrame, future: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Point forecast with 5% and 95% bounds, sigma = sqrt(sse / (n - 2))."""
    per_trend = future.withColumn("trend", F.explode(F.array(*[F.lit(t) for t in TRENDS])))
    j = per_trend.join((fit), [*keys, "trend"], "inner")
    pred = F.col("intercept") + F.col("slope") * _trend_x(F.col("trend"), F.col("t"))
    sigma = F.sqrt(F.try_divide(F.col("sse"), F.col("n") - 2))
    return j.select(*keys, "trend", "event_date", (pred - TREND_BOUND * sigma).alias("prediction_5"),
                    pred.alias("prediction"), (pred + TREND_BOUND * sigma).alias("prediction_95"))


_COEF_SCHEMA = "term string, coefficient double"


def _regression_group(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf["y"].to_numpy(float)
    base = np.column_stack([np.ones(len(y)), pdf["t"].to_numpy(float)])
    regs = np.column_stack([pdf["dau"].to_numpy(float), pdf["campaign"].to_numpy(float)])
    (b0, b1), (b2, b3) = damped_trend.nonnegative_lstsq(base, regs, y)
    out = pd.DataFrame({"term": list(REGRESSION_TERMS), "coefficient": [b0, b1, b2, b3]})
    for k in [c for c in pdf.columns if c.startswith("_k_")]:
        out[k] = pdf[k].iloc[0]
    return out


def regression_coefficients(series: DataFrame, y: str = "total_activity", keys: tuple[str, ...] = ()) -> DataFrame:
    """y = b0 + b1*t + b2*dau + b3*campaign with b2, b3 >= 0; constant regressors get 0."""
    rows = with_time_index(series, keys)
    key_cols = [F.col(k).alias(f"_k_{k}") for k in keys] or [F.lit(0).alias("_k__")]
    rows = rows.select(*key_cols, F.col(y).cast("double").alias("y"), F.col("t").cast("double").alias("t"),
                       F.col("dau").cast("double").alias("dau"), F.col("campaign").cast("double").alias("campaign"))
    groups = [c for c in rows.columns if c.startswith("_k_")]
    schema = ", ".join([f"{g} {dict(rows.dtypes)[g]}" for g in groups] + [_COEF_SCHEMA])
    out = rows.groupBy(*groups).applyInPandas(_regression_group, schema)
    return out.select(*[F.col(f"_k_{k}").alias(k) for k in keys], "term", "coefficient")


def forecast_components(series: DataFrame, coefficients: DataFrame, y: str = "total_activity",
                        keys: tuple[str, ...] = ()) -> DataFrame:
    """Fitted trend and regression parts of y per date, with the residual."""
    wide = coefficients.groupBy(*keys).agg(*[F.max(F.when(F.col("term") == t, F.col("coefficient"))).alias(f"b_{t}")
                                             for t in REGRESSION_TERMS])
    rows = with_time_index(series, keys)
    j = join_on_keys(rows, wide, keys)
    trend = F.col("b_intercept") + F.col("b_t") * F.col("t")
    reg = F.col("b_dau") * F.col("dau") + F.col("b_campaign") * F.col("campaign")
    return j.select(*keys, "event_date", F.col(y).cast("double").alias("actual"), trend.alias("trend"),
                    reg.alias("regression"), (trend + reg).alias("fitted"),
                    (F.col(y) - trend - reg).alias("residual"))


def model_information_criterion(trends: DataFrame, components: DataFrame, series: DataFrame,
                                keys: tuple[str, ...] = ()) -> DataFrame:
    """BIC = n ln(sse/n) + k ln(n) of the trend fits and the regression; rank 1 is best.

    k counts the intercept, the slope and each regressor that varies in `series`.
    """
    t = trends.select(*keys, F.col("trend").alias("model"), "n", F.lit(2).alias("k"), "sse")
    varies = [(F.min(c) != F.max(c)).cast("int") for c in ("dau", "campaign")]
    k_reg = series.groupBy(*keys).agg((F.lit(2) + varies[0] + varies[1]).alias("k"))
    r = components.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") ** 2).alias("sse"))
    r = join_on_keys(r, k_reg, keys)
    r = r.select(*keys, F.lit("regression").alias("model"), "n", F.col("k").cast("int").alias("k"), "sse")
    allm = t.unionByName(r)
    n = F.col("n").cast("double")
    bic = F.when(F.col("sse") > 0, n * F.log(F.col("sse") / n) + F.col("k") * F.log(n))
    allm = allm.withColumn("bic", bic)
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("bic"), F.asc("model")) if keys else \
        Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("bic"), F.asc("model"))
    return allm.select(*keys, "model", F.col("n").cast("long"), F.col("k").cast("int"), "sse", "bic",
                       F.row_number().over(w).cast("int").alias("rank"))


# --- backtesting -----------------------------------------------------------------

WINDOWS = ("expanding", "rolling")


def backtest_splits(series: DataFrame, keys: tuple[str, ...] = (), min_train: int = 7, step: int = 7,
                    horizon: int = 7) -> DataFrame:
    """Folds of rolling (fixed-length) and expanding training sets, each followed by a full test block.

    Fold k tests rows s..s+horizon-1 with s = min_train + (k-1)*step; expanding
    trains on rows 0..s-1 and rolling on s-min_train..s-1.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    rows = series.select(*keys, "event_date",
                         (F.row_number().over(part.orderBy("event_date")) - 1).alias("i"),
                         F.count(F.lit(1)).over(part).alias("n"))
    folds = F.floor((F.col("n") - min_train - horizon) / step) + 1
    rows = rows.withColumn("fold", F.explode(F.when(folds >= 1, F.sequence(F.lit(1).cast("long"), folds))))
    s = F.lit(min_train) + (F.col("fold") - 1) * step
    rows = rows.withColumn("window", F.explode(F.array(*[F.lit(w) for w in WINDOWS])))
    is_test = (F.col("i") >= s) & (F.col("i") < s + horizon)
    train_lo = F.when(F.col("window") == "expanding", F.lit(0)).otherwise(s - min_train)
    is_train = (F.col("i") >= train_lo) & (F.col("i") < s)
    role = F.when(is_test, F.lit("test")).when(is_train, F.lit("train"))
    out = rows.withColumn("role", role).where(F.col("role").isNotNull())
    return out.select(*keys, "window", F.col("fold").cast("int"), "event_date", "role")


def backtest_predict(splits: DataFrame, series: DataFrame, y: str = "total_activity",
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Refits both trend models on each fold's training rows and predicts its test rows."""
    s = with_time_index(series, keys).select(*keys, "event_date", "t", F.col(y).cast("double").alias("y"))
    rows = _both_trends(splits.join(s, [*keys, "event_date"], "inner")).withColumnRenamed("trend", "model")
    group = [*keys, "window", "fold", "model"]
    fit = ols_trend(rows.where(F.col("role") == "train"), group, "y")
    test = rows.where(F.col("role") == "test").join(fit, group, "inner")
    pred = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("_x")
    return test.select(*keys, "window", "fold", "model", "event_date", F.col("y").alias("actual"),
                       pred.alias("prediction"))


SCORE_METRICS = ("smape", "wmape", "mape", "mae", "mse", "rmse", "rmsse")


def backtest_scores(predictions: DataFrame, splits: DataFrame, series: DataFrame, y: str = "total_activity",
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Error metrics per window and model, pooled over all folds, as long rows.

    `predictions` is read twice (pooled and per-fold errors); callers that
    produce it with model fits should checkpoint it first.
    """
    e = F.col("prediction") - F.col("actual")
    denom = F.abs(F.col("actual")) + F.abs(F.col("prediction"))
    group = [*keys, "window", "model"]
    pooled = predictions.groupBy(*group).agg(
        F.avg(F.when(denom != 0, 2 * F.abs(e) / denom)).alias("smape"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(F.col("actual")))).alias("wmape"),
        F.avg(F.when(F.col("actual") != 0, F.abs(e / F.col("actual")))).alias("mape"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
    pooled = pooled.withColumn("rmse", F.sqrt("mse"))
    # Scale of each fold: mean squared one-step change of y over its training rows.
    s = series.select(*keys, "event_date", F.col(y).cast("double").alias("y"))
    train = splits.where(F.col("role") == "train").join(s, [*keys, "event_date"], "inner")
    wf = Window.partitionBy(*keys, "window", "fold").orderBy("event_date")
    steps = train.withColumn("_d", F.col("y") - F.lag("y").over(wf))
    scale = steps.groupBy(*keys, "window", "fold").agg(F.avg(F.col("_d") * F.col("_d")).alias("_scale"))
    fold_mse = predictions.groupBy(*group, "fold").agg(F.avg(e * e).alias("_fmse"))
    per_fold = fold_mse.join(scale, [*keys, "window", "fold"], "inner").where(F.col("_scale") > 0)
    rmsse = per_fold.groupBy(*group).agg(F.avg(F.sqrt(F.col("_fmse") / F.col("_scale"))).alias("rmsse"))
    wide = pooled.join(rmsse, group, "left")
    return wide.unpivot(group, list(SCORE_METRICS), "metric", "value").select(*group, "metric", "value")


def best_model(scores: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Lowest non-null score per window and metric; ties go to the first model name."""
    ok = scores.where(F.col("value").isNotNull())
    best = ok.groupBy(*keys, "window", "metric").agg(
        F.min_by(F.struct("model", "value"), F.struct("value", "model")).alias("_b"))
    return best.select(*keys, "window", "metric", F.col("_b.model").alias("model"), F.col("_b.value").alias("value"))


# --- damped local-trend models -----------------------------------------------------

# Models of one metric on its own, for series without regressors.
PLAIN_MODELS = ("dlt_flat", "dlt_linear", "dlt_loglinear")
_MODEL_SPECS = {name: (trend, regs) for name, trend, regs in (*DAMPED_MODELS, ("dlt_flat", "flat", ()))}


def _fit_predict_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """One (series, model[, fold]) group: fit on role 'train', predict rows with role 'test'."""
    name = pdf["model"].iloc[0]
    trend, reg_names = _MODEL_SPECS[name]
    train = pdf[pdf["role"] == "train"].sort_values("t")
    test = pdf[pdf["role"] == "test"].sort_values("t")
    regs = train[list(reg_names)].to_numpy(float) if reg_names else np.zeros((len(train), 0))
    params = damped_trend.fit(train["t"].to_numpy(float), train["y"].to_numpy(float), regs, trend)
    out = test[[c for c in pdf.columns if c.startswith("_k_")] + ["model", "event_date", "y"]].copy()
    if len(test):
        last_t = train["t"].max() if len(train) else 0
        horizon = (test["t"].to_numpy(int) - int(last_t))
        future_regs = test[list(reg_names)].to_numpy(float) if reg_names else np.zeros((len(test), 0))
        mean, sd = damped_trend.predict(params, test["t"].to_numpy(float), future_regs, horizon, trend)
    else:
        mean, sd = np.zeros(0), np.zeros(0)
    out["prediction"] = mean
    out["prediction_5"] = mean - Z_90 * sd
    out["prediction_95"] = mean + Z_90 * sd
    return out


def _fit_params_group(pdf: pd.DataFrame) -> pd.DataFrame:
    name = pdf["model"].iloc[0]
    trend, reg_names = _MODEL_SPECS[name]
    rows = pdf.sort_values("t")
    regs = rows[list(reg_names)].to_numpy(float) if reg_names else np.zeros((len(rows), 0))
    p = damped_trend.fit(rows["t"].to_numpy(float), rows["y"].to_numpy(float), regs, trend)
    coef = dict(zip(reg_names, p["coefficients"]))
    rec = {c: pdf[c].iloc[0] for c in pdf.columns if c.startswith("_k_")}
    rec.update({"model": name, "trend": trend, "regressors": ",".join(reg_names), "n": p["n"],
                "intercept": p["intercept"], "slope": p["slope"], "coef_dau": coef.get("dau", 0.0),
                "coef_campaign": coef.get("campaign", 0.0), "alpha": p["alpha"], "beta": p["beta"],
                "damping": p["damping"], "level": p["level"], "local_slope": p["local_slope"],
                "sigma": p["sigma"], "sse": p["sse"]})
    return pd.DataFrame([rec])


def _model_rows(series: DataFrame, y: str, keys: tuple[str, ...], models: tuple[str, ...]) -> DataFrame:
    s = with_time_index(series, keys)
    return s.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "event_date", F.col("t").cast("double").alias("t"),
                    F.col(y).cast("double").alias("y"), F.col("dau").cast("double").alias("dau"),
                    F.col("campaign").cast("double").alias("campaign"),
                    F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))


def _key_schema(df: DataFrame) -> list[str]:
    types = dict(df.dtypes)
    return [f"{c} {types[c]}" for c in df.columns if c.startswith("_k_")]


def damped_trend_fit(series: DataFrame, y: str = "total_activity", keys: tuple[str, ...] = (),
                     models: tuple[str, ...] = tuple(m[0] for m in DAMPED_MODELS)) -> DataFrame:
    """Parameters of each damped local-trend model fitted to each series (one row per series and model)."""
    rows = _model_rows(series, y, keys, models)
    schema = ", ".join(_key_schema(rows) + [
        "model string", "trend string", "regressors string", "n long", "intercept double", "slope double",
        "coef_dau double", "coef_campaign double", "alpha double", "beta double", "damping double",
        "level double", "local_slope double", "sigma double", "sse double"])
    out = rows.groupBy(*[c for c in rows.columns if c.startswith("_k_")], "model").applyInPandas(
        _fit_params_group, schema)
    return out.select(*[F.col(f"_k_{k}").alias(k) for k in keys], *[c for c in out.columns if not c.startswith("_k_")])


def _predict_schema(rows: DataFrame, extra: list[str]) -> str:
    return ", ".join(_key_schema(rows) + extra + ["model string", "event_date date", "y double",
                                                  "prediction double", "prediction_5 double",
                                                  "prediction_95 double"])


def damped_backtest_predict(splits: DataFrame, series: DataFrame, y: str = "total_activity",
                            keys: tuple[str, ...] = (),
                            models: tuple[str, ...] = tuple(m[0] for m in DAMPED_MODELS)) -> DataFrame:
    """Refits every damped model on every fold and predicts the fold's test block.

    Nothing of a fold's test dates is used but the campaign flag, which is planned ahead:
    models that use active users get a forecast of them, made on the fold's training rows.
    """
    rows = _model_rows(series, y, keys, models)
    sp = splits.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "window", "fold", "event_date", "role")
    j = rows.join(sp, [f"_k_{k}" for k in keys] + ["event_date"], "inner")
    j = j.withColumn("_k_window", F.col("window")).withColumn("_k_fold", F.col("fold")).drop("window", "fold")
    if any("dau" in _MODEL_SPECS[m][1] for m in models):
        ahead = damped_backtest_predict(splits, series, "dau", keys, ("dlt_linear",))
        named = {**{k: f"_k_{k}" for k in (*keys, "window", "fold")}, "event_date": "event_date"}
        ahead = ahead.select(*[F.col(c).alias(n) for c, n in named.items()], F.greatest("prediction", F.lit(0.0)).alias("_ahead"))
        j = j.join(ahead, list(named.values()), "left")
        j = j.withColumn("dau", F.when(F.col("role") == "test", F.col("_ahead")).otherwise(F.col("dau"))).drop("_ahead")
    groups = [c for c in j.columns if c.startswith("_k_")] + ["model"]
    out = j.groupBy(*groups).applyInPandas(_fit_predict_group, _predict_schema(j, []))
    return out.select(*[F.col(f"_k_{k}").alias(k) for k in keys], F.col("_k_window").alias("window"),
                      F.col("_k_fold").cast("int").alias("fold"), "model", "event_date",
                      F.col("y").alias("actual"), "prediction")


def damped_forecast(series: DataFrame, future: DataFrame, y: str = "total_activity", keys: tuple[str, ...] = (),
                    models: tuple[str, ...] = ("dlt_linear",)) -> DataFrame:
    """Fits each model on the whole series and forecasts the `future` rows.

    `future` has keys, event_date, t and the regressor columns (dau, campaign).
    """
    hist = _model_rows(series, y, keys, models).withColumn("role", F.lit("train"))
    fut = future.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "event_date", F.col("t").cast("double").alias("t"),
                        F.lit(None).cast("double").alias("y"), F.col("dau").cast("double").alias("dau"),
                        F.col("campaign").cast("double").alias("campaign"),
                        F.explode(F.array(*[F.lit(m) for m in models])).alias("model")).withColumn("role", F.lit("test"))
    rows = hist.unionByName(fut)
    groups = [c for c in rows.columns if c.startswith("_k_")] + ["model"]
    out = rows.groupBy(*groups).applyInPandas(_fit_predict_group, _predict_schema(rows, []))
    return out.select(*[F.col(f"_k_{k}").alias(k) for k in keys], "model", "event_date",
                      "prediction_5", "prediction", "prediction_95")


def forecast_chained(series: DataFrame, periods: int = 30, keys: tuple[str, ...] = (),
                     y: str = "total_activity", model: str = "dlt_linear_dau") -> DataFrame:
    """Forecasts y with a model that uses dau, feeding it a forecast of dau.

    Daily active users are first forecast by the regressor-free linear damped
    model; that forecast is the future regressor of the second model.
    """
    fut = future_frame(series, periods, keys)
    dau_series = series.select(*keys, "event_date", F.col("dau").alias("_y"), "dau", "campaign")
    dau_fc = damped_forecast(dau_series, fut.withColumn("dau", F.lit(0.0)), "_y", keys, ("dlt_linear",))
    fut2 = fut.join(dau_fc.select(*keys, "event_date", F.col("prediction").alias("dau")), [*keys, "event_date"])
    out = damped_forecast(series, fut2, y, keys, (model,))
    return out.join(fut2.select(*keys, "event_date", "horizon", F.col("dau").alias("dau_forecast")),
                    [*keys, "event_date"]).select(*keys, "model", "horizon", "event_date", "dau_forecast",
                                                  "prediction_5", "prediction", "prediction_95")


def track_record(series: DataFrame, y: str = "total_activity", first_fold: int = 8, memory: int = 7,
                 level: float = 0.95) -> DataFrame:
    """Every expanding fold's forecast as it would have been made at its time, with bounds.

    Each fold takes the model with the least mean absolute error over the `memory` folds
    before it, all of whose days had passed. The bounds lie as far from the forecast as
    `level` of that model's errors there, so they are as wide as the forecasts were wrong.
    """
    splits = backtest_splits(series).where("window = 'expanding'").checkpoint()
    found = damped_backtest_predict(splits, series, y).checkpoint()
    error = F.col("actual") - F.col("prediction")
    # What a fold's errors tell the folds after it.
    told = found.select("model", error.alias("error"), F.explode(F.sequence(F.col("fold") + 1, F.col("fold") + memory)).alias("fold"))
    scores = told.groupBy("fold", "model").agg(
        F.avg(F.abs("error")).alias("mae"), F.percentile(F.abs("error"), level).alias("margin"))
    best = scores.groupBy("fold").agg(F.min_by(F.struct("model", "margin"), F.struct("mae", "model")).alias("best"))
    best = best.select("fold", "best.*")
    ahead = F.row_number().over(Window.partitionBy("fold").orderBy("event_date"))
    point, margin = F.col("prediction"), F.col("margin")
    return found.where(F.col("fold") >= first_fold).join(best, ["fold", "model"]).select(
        "fold", "event_date", ahead.alias("days_ahead"), F.col("actual").cast("long").alias("actual"),
        (point - margin).alias("prediction_5"), "prediction", (point + margin).alias("prediction_95"))


HOLDOUT_DAYS = 30


def forecast_with_holdout(series: DataFrame, y: str, periods: int = HOLDOUT_DAYS) -> DataFrame:
    """Forecasts a daily ratio for `periods` dates, and again for its last `periods` known dates.

    `series` has event_date and `y`. Both parts choose their model by backtest on
    the days they may know, so the holdout shows what the forecast is worth.
    Series shorter than two months have no holdout.
    """
    known = series.where(F.col(y).isNotNull()).select("event_date", F.col(y).cast("double").alias("y"))
    known = known.withColumn("left", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("event_date"))))
    known = known.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    parts = F.when(F.col("days") >= 2 * periods, F.array(F.lit("forecast"), F.lit("holdout"))).otherwise(
        F.array(F.lit("forecast")))
    rows = known.withColumn("part", F.explode(parts)).withColumns({"dau": F.lit(0), "campaign": F.lit(0)})
    held = (F.col("part") == "holdout") & (F.col("left") <= periods)
    rows = rows.withColumn("held", held).checkpoint()
    keys = ("part",)
    train = rows.where("not held").select("part", "event_date", "y", "dau", "campaign")
    splits = backtest_splits(train, keys, min_train=14, horizon=14).where("window = 'expanding'").checkpoint()
    predictions = damped_backtest_predict(splits, train, "y", keys, PLAIN_MODELS).checkpoint()
    scores = backtest_scores(predictions, splits, train, "y", keys)
    best = best_model(scores, keys).where("metric = 'mae'").select("part", F.col("model").alias("best"))

    first = train.groupBy("part").agg(F.min("event_date").alias("first"))
    ahead = future_frame(train, periods, keys).where("part = 'forecast'").select(
        "part", "event_date", F.lit(None).cast("double").alias("actual"))
    wanted = ahead.union(rows.where("held").select("part", "event_date", "y"))
    future = wanted.join(first, "part").select(
        "part", "event_date", "actual", F.datediff("event_date", "first").alias("t"), F.lit(0).alias("dau"),
        F.lit(0).alias("campaign"))
    found = damped_forecast(train, future, "y", keys, PLAIN_MODELS).join(best, "part", "left")
    found = found.where(F.col("model") == F.coalesce("best", F.lit(PLAIN_MODELS[0])))
    bounds = [F.greatest(F.col(c), F.lit(0.0)).alias(c) for c in ("prediction_5", "prediction", "prediction_95")]
    return found.join(wanted, ["part", "event_date"]).select("part", "event_date", "actual", *bounds)


# --- the same results in SQL, to check the jobs with DuckDB ---

_SERIES_CTE = CLEAN_LOGS_SQL + """,
f AS (SELECT event_date, count(DISTINCT user_id) AS dau, count(*) AS actions FROM clean_feed GROUP BY 1),
m AS (SELECT event_date, count(*) AS messages FROM clean_messages GROUP BY 1),
cd AS (SELECT DISTINCT CAST(unnest(range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d
       FROM campaigns WHERE end_date IS NOT NULL AND country IS NULL),
series AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date, CAST(coalesce(f.dau, 0) AS BIGINT) AS dau,
         CAST(coalesce(f.actions, 0) AS BIGINT) AS actions, CAST(coalesce(m.messages, 0) AS BIGINT) AS messages,
         CAST(coalesce(f.actions, 0) + coalesce(m.messages, 0) AS BIGINT) AS total_activity,
         CAST(CASE WHEN coalesce(f.event_date, m.event_date) IN (SELECT d FROM cd) THEN 1 ELSE 0 END AS INTEGER)
           AS campaign
  FROM f FULL OUTER JOIN m ON f.event_date = m.event_date
),
ts AS (SELECT *, CAST(event_date - (SELECT min(event_date) FROM series) AS INTEGER) AS t FROM series)
"""

DAILY_ACTIVITY_SQL = _SERIES_CTE + "SELECT event_date, dau, actions, messages, total_activity, campaign FROM series"

STANDARDIZE_SQL = _SERIES_CTE + """,
long AS (SELECT 'dau' AS metric, event_date, CAST(dau AS DOUBLE) AS value FROM series
         UNION ALL SELECT 'actions', event_date, actions FROM series
         UNION ALL SELECT 'messages', event_date, messages FROM series
         UNION ALL SELECT 'total_activity', event_date, total_activity FROM series)
SELECT metric, event_date, value,
       (value - avg(value) OVER (PARTITION BY metric)) / nullif(stddev_samp(value) OVER (PARTITION BY metric), 0) AS z,
       avg(value) OVER (PARTITION BY metric) AS mean, stddev_samp(value) OVER (PARTITION BY metric) AS sd
FROM long
"""

FUTURE_FRAME_SQL = _SERIES_CTE + """
SELECT CAST(h AS INTEGER) AS horizon, CAST((SELECT max(event_date) FROM series) + CAST(h AS INTEGER) AS DATE) AS event_date,
       CAST((SELECT max(event_date) FROM series) - (SELECT min(event_date) FROM series) + h AS INTEGER) AS t,
       0 AS campaign
FROM (SELECT unnest(range(1, 31)) AS h)
"""

_TREND_CTE = """,
tx AS (SELECT 'linear' AS trend, CAST(t AS DOUBLE) AS x, CAST(total_activity AS DOUBLE) AS y FROM ts
       UNION ALL SELECT 'loglinear', ln(1 + t), total_activity FROM ts),
fit AS (SELECT trend, count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM tx GROUP BY trend),
fit2 AS (SELECT fit.trend, CAST(fit.n AS BIGINT) AS n, fit.intercept, fit.slope,
                sum((tx.y - fit.intercept - fit.slope * tx.x) ^ 2) AS sse
         FROM fit JOIN tx USING (trend) GROUP BY ALL)
"""

TREND_FIT_SQL = _SERIES_CTE + _TREND_CTE + "SELECT * FROM fit2"

TREND_FORECAST_SQL = _SERIES_CTE + _TREND_CTE + """,
fut AS (SELECT CAST((SELECT max(event_date) FROM series) + CAST(h AS INTEGER) AS DATE) AS event_date,
               (SELECT max(t) FROM ts) + h AS t FROM (SELECT unnest(range(1, 31)) AS h)),
p AS (SELECT f.trend, fut.event_date,
             f.intercept + f.slope * CASE WHEN f.trend = 'linear' THEN fut.t ELSE ln(1 + fut.t) END AS prediction,
             sqrt(f.sse / (f.n - 2)) AS sigma
      FROM fit2 f, fut)
SELECT trend, event_date, prediction - 1.645 * sigma AS prediction_5, prediction,
       prediction + 1.645 * sigma AS prediction_95
FROM p
"""

_SPLITS_CTE = """,
numbered AS (SELECT event_date, CAST(row_number() OVER (ORDER BY event_date) - 1 AS INTEGER) AS i,
                    count(*) OVER () AS n FROM series),
folds AS (SELECT CAST(unnest(range(1, CAST(floor((max(n) - 14) / 7) + 2 AS BIGINT))) AS INTEGER) AS fold FROM numbered),
splits AS (
  SELECT w."window", f.fold, nb.event_date,
         CASE WHEN nb.i BETWEEN 7 * f.fold AND 7 * f.fold + 6 THEN 'test' ELSE 'train' END AS role
  FROM numbered nb, folds f, (VALUES ('expanding'), ('rolling')) w("window")
  WHERE nb.i BETWEEN 7 * f.fold AND 7 * f.fold + 6
     OR (w."window" = 'expanding' AND nb.i < 7 * f.fold)
     OR (w."window" = 'rolling' AND nb.i BETWEEN 7 * f.fold - 7 AND 7 * f.fold - 1)
)
"""

BACKTEST_SPLITS_SQL = _SERIES_CTE + _SPLITS_CTE + "SELECT * FROM splits"

_PREDICT_CTE = """,
sx AS (SELECT s."window", s.fold, s.event_date, s.role, m.model, CAST(ts.total_activity AS DOUBLE) AS y,
              CASE WHEN m.model = 'linear' THEN CAST(ts.t AS DOUBLE) ELSE ln(1 + ts.t) END AS x
       FROM splits s JOIN ts USING (event_date), (VALUES ('linear'), ('loglinear')) m(model)),
bfit AS (SELECT "window", fold, model, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
         FROM sx WHERE role = 'train' GROUP BY ALL),
pred AS (SELECT sx."window", sx.fold, sx.model, sx.event_date, sx.y AS actual, bfit.a + coalesce(bfit.b, 0) * sx.x AS prediction
         FROM sx JOIN bfit USING ("window", fold, model) WHERE sx.role = 'test')
"""

BACKTEST_PREDICT_SQL = _SERIES_CTE + _SPLITS_CTE + _PREDICT_CTE + "SELECT * FROM pred"

_SCORES_CTE = """,
pooled AS (
  SELECT "window", model,
         avg(CASE WHEN abs(actual) + abs(prediction) <> 0 THEN 2 * abs(prediction - actual) / (abs(actual) + abs(prediction)) END) AS smape,
         sum(abs(prediction - actual)) / nullif(sum(abs(actual)), 0) AS wmape,
         avg(CASE WHEN actual <> 0 THEN abs((prediction - actual) / actual) END) AS mape,
         avg(abs(prediction - actual)) AS mae, avg((prediction - actual) ^ 2) AS mse,
         sqrt(avg((prediction - actual) ^ 2)) AS rmse
  FROM pred GROUP BY ALL),
tr AS (SELECT s."window", s.fold, s.event_date, CAST(ts.total_activity AS DOUBLE) AS y
       FROM splits s JOIN ts USING (event_date) WHERE s.role = 'train'),
steps AS (SELECT "window", fold, (y - lag(y) OVER (PARTITION BY "window", fold ORDER BY event_date)) ^ 2 AS d2 FROM tr),
scale AS (SELECT "window", fold, avg(d2) AS sc FROM steps GROUP BY ALL),
fm AS (SELECT "window", model, fold, avg((prediction - actual) ^ 2) AS fmse FROM pred GROUP BY ALL),
rm AS (SELECT fm."window", fm.model, avg(sqrt(fm.fmse / scale.sc)) AS rmsse
       FROM fm JOIN scale USING ("window", fold) WHERE scale.sc > 0 GROUP BY ALL),
scores AS (
  SELECT "window", model, metric, value FROM (SELECT p.*, rm.rmsse FROM pooled p LEFT JOIN rm USING ("window", model))
  UNPIVOT INCLUDE NULLS (value FOR metric IN (smape, wmape, mape, mae, mse, rmse, rmsse)))
"""

BACKTEST_SCORES_SQL = _SERIES_CTE + _SPLITS_CTE + _PREDICT_CTE + _SCORES_CTE + "SELECT * FROM scores"

BEST_MODEL_SQL = _SERIES_CTE + _SPLITS_CTE + _PREDICT_CTE + _SCORES_CTE + """
SELECT "window", metric, arg_min(model, (value, model)) AS model, min(value) AS value
FROM scores WHERE value IS NOT NULL GROUP BY "window", metric
"""
