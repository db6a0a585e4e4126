"""The named analytics queries over a data folder of raw tables.

Each function takes a SparkSession and the folder holding the raw tables
(`feed_actions`, `message_actions`, `posts`, `campaigns`, `experiments`) and
returns a DataFrame. Queries read the raw logs through validation, so each one
stands on its own; in production the validated logs are written once by
`clean_feed_actions` / `clean_message_actions` and read from there instead.

Queries that write (ETL loads, reports, alerts) put their tables under the
session's shared checkpoint folder, in a sub-folder per data folder, so
reruns replace rather than duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import config, schemas
from feedlens.operators import (anomaly, audience, churn, etl, experiments, forecast, hypothesis, power,
                                reports, users)
from feedlens.plans import jobs
from feedlens.session import dataset_folder, storage_root
from feedlens.sources import logs
from feedlens.streaming import alerts, buckets, corrections, outages
from feedlens.streaming import etl as stream_etl

AS_OF = "2026-02-16"
CHURN_HOLDOUT = "2026-02-02"
ALERT_NOW = "2026-01-20 20:22:00"
EXPERIMENT_ID = 12
SIZING_WEEK = ("2025-12-01", "2025-12-07")
SIZING_PERIODS = [("one_week", "2025-12-01", "2025-12-07"), ("two_weeks", "2025-12-01", "2025-12-14")]
SIMULATION_REPLICATES = 20_000
UPLIFT_THRESHOLD = 30


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_clean_feed(spark, data_dir)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_clean_messages(spark, data_dir)


def _feed_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows for queries built only from distinct values (repeats cannot matter)."""
    return logs.valid_feed(logs.read_feed(spark, data_dir))


def _messages_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.valid_messages(logs.read_messages(spark, data_dir))


# --- validation ------------------------------------------------------------------

def clean_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated feed log, written partitioned by event_date with a quarantine of rejected rows."""
    clean_path = dataset_folder(spark, data_dir, "clean/feed_actions")
    jobs.write_clean_logs(logs.read_feed(spark, data_dir), "feed", clean_path,
                          dataset_folder(spark, data_dir, "quarantine/feed_actions"))
    return jobs.read_clean(spark, clean_path, schemas.CLEAN_FEED_COLUMNS)


def clean_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated message log, written partitioned by event_date with a quarantine of rejected rows."""
    clean_path = dataset_folder(spark, data_dir, "clean/message_actions")
    jobs.write_clean_logs(logs.read_messages(spark, data_dir), "messages", clean_path,
                          dataset_folder(spark, data_dir, "quarantine/message_actions"))
    return jobs.read_clean(spark, clean_path, schemas.CLEAN_MESSAGE_COLUMNS)


# --- daily ETL -------------------------------------------------------------------

def user_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_daily_feed(_feed(spark, data_dir))


def user_daily_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_daily_sent(_messages(spark, data_dir))


def user_daily_received(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_daily_received(_messages(spark, data_dir))


def user_daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _messages(spark, data_dir)
    return etl.user_daily_messages(etl.user_daily_sent(m), etl.user_daily_received(m))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.activity_from_logs(_feed(spark, data_dir), _messages(spark, data_dir))


def daily_etl_slices(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Yesterday's slices loaded into the slice table (created if absent)."""
    return jobs.daily_etl(spark, _feed(spark, data_dir), _messages(spark, data_dir), as_of,
                          dataset_folder(spark, data_dir, "slices_daily"))


def daily_etl_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice table for every day, built in restartable chunks."""
    feed_raw, msg_raw = logs.read_feed(spark, data_dir), logs.read_messages(spark, data_dir)
    return jobs.backfill(spark, logs.clean_feed(feed_raw), logs.clean_messages(msg_raw),
                         dataset_folder(spark, data_dir, "slices_backfill"),
                         dataset_folder(spark, data_dir, "slices_backfill_progress"),
                         days=logs.event_dates(feed_raw, msg_raw))


def rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly users of each service, from the stored days of the whole period."""
    period = config.DEFAULT_PERIOD
    days = jobs.store_audience_days(spark, _feed_set(spark, data_dir), _messages_set(spark, data_dir),
                                    dataset_folder(spark, data_dir, "audience_days"), period.first_date, period.last_date)
    return audience.rolling_audience(days)


# --- reports -----------------------------------------------------------------------

def daily_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_feed_kpis(_feed(spark, data_dir))


def feed_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return jobs.feed_report(spark, _feed(spark, data_dir), as_of, dataset_folder(spark, data_dir, "outbox"),
                            dataset_folder(spark, data_dir, "charts"))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_overlap(_feed_set(spark, data_dir), _messages_set(spark, data_dir))


def mau_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mau_by_service(_feed_set(spark, data_dir), _messages_set(spark, data_dir))


def conversion_by_os(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.conversion_by(_feed(spark, data_dir), _messages(spark, data_dir), "os", as_of)


def conversion_by_source(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.conversion_by(_feed(spark, data_dir), _messages(spark, data_dir), "source", as_of)


def app_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return jobs.app_report(spark, _feed(spark, data_dir), _messages(spark, data_dir), as_of,
                           dataset_folder(spark, data_dir, "outbox"), dataset_folder(spark, data_dir, "charts"))


def approx_daily_users(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate DAU with a HyperLogLog++ sketch (relative standard deviation `rsd`).

    Repeated rows cannot change a sketch, so this reads the validated rows
    without the exact de-duplication step.
    """
    valid = logs.valid_feed(logs.read_feed(spark, data_dir))
    return valid.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("dau_approx"))


# --- dashboard ---------------------------------------------------------------------

def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with settled attributes and activity totals."""
    return users.user_profiles(_feed(spark, data_dir), _messages(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits to the app over both logs."""
    return users.user_sessions(_feed(spark, data_dir), _messages(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of leaving for every user of the last two weeks, and for those of two weeks earlier as a test."""
    storage_root(spark)
    dates = churn.user_dates(audience.active_user_days(_feed_set(spark, data_dir), _messages_set(spark, data_dir)))
    return churn.churn_risk(dates.checkpoint(eager=True), {"holdout": CHURN_HOLDOUT, "current": AS_OF}, known_before=AS_OF)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.active_users(_feed_set(spark, data_dir)).select("grain", "period_start", "users")


def active_users_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.active_users(_feed_set(spark, data_dir), segments=audience.SEGMENTS).select(
        "grain", "period_start", "gender", "os", "country", "users")


def users_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.users_by_service(_feed_set(spark, data_dir), _messages_set(spark, data_dir))


def same_day_message_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.same_day_message_share(_feed_set(spark, data_dir), _messages_set(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.conversion_funnel(_feed_set(spark, data_dir), _messages_set(spark, data_dir))


def message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.message_volume(_messages(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return audience.top_senders(_messages(spark, data_dir), k)


def service_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.service_shares(reports.service_overlap(_feed_set(spark, data_dir), _messages_set(spark, data_dir)))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.retention_cohorts(audience.active_user_days(_feed_set(spark, data_dir),
                                                                _messages_set(spark, data_dir)))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention by cohort, split by the platform and traffic source of each user's first row."""
    storage_root(spark)
    cols = ["user_id", "ts", "event_date", *audience.RETENTION_SEGMENTS]
    rows = _feed_set(spark, data_dir).select(*cols).unionByName(_messages_set(spark, data_dir).select(*cols))
    active = audience.segment_cohort_days(rows).checkpoint(eager=True)
    return audience.retention_by_segment(active)


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.weekly_lifecycle(audience.active_user_days(_feed_set(spark, data_dir), None))


def active_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.active_audience(_feed_set(spark, data_dir), _messages_set(spark, data_dir))


# --- anomalies ---------------------------------------------------------------------

def feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.feed_bucket_metrics(_feed(spark, data_dir))


def message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.message_bucket_metrics(_messages(spark, data_dir))


def _all_series(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    f, m = _feed(spark, data_dir), _messages(spark, data_dir)
    if keys:
        f = f.where(F.col(keys[0]).isNotNull())
        m = m.where(F.col(keys[0]).isNotNull())
    return anomaly.bucket_series(anomaly.feed_bucket_metrics(f, keys=keys),
                                 anomaly.message_bucket_metrics(m, keys=keys), keys)


def iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.iqr_bands(_all_series(spark, data_dir))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.detect_anomalies(anomaly.iqr_bands(_all_series(spark, data_dir)))


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which user groups and posts moved the metric of every anomaly."""
    storage_root(spark)
    anomalies = anomaly.anomalies_with_previous(detect_anomalies(spark, data_dir)).checkpoint(eager=True)
    # The raw rows are chosen first, so that only those near an anomaly go through the de-duplication again.
    feed = anomaly.rows_around_anomalies(logs.read_feed(spark, data_dir), anomalies, "feed")
    messages = anomaly.rows_around_anomalies(logs.read_messages(spark, data_dir), anomalies, "messenger")
    return anomaly.anomaly_breakdown(logs.clean_feed(feed), logs.clean_messages(messages), anomalies)


def alert_check(spark: SparkSession, data_dir: str, now: str = ALERT_NOW) -> DataFrame:
    return jobs.alert_check(spark, _feed(spark, data_dir), _messages(spark, data_dir), now,
                            dataset_folder(spark, data_dir, "outbox"), dataset_folder(spark, data_dir, "alert_charts"))


def alert_charts(spark: SparkSession, data_dir: str, now: str = ALERT_NOW) -> DataFrame:
    """The chart rows sent with the alerts of one alert run: each alerting metric and its bands since yesterday."""
    return jobs.alert_charts(spark, alert_check(spark, data_dir, now), dataset_folder(spark, data_dir, "alert_charts"))


def segment_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ("os",)
    flags = anomaly.detect_anomalies(anomaly.iqr_bands(_all_series(spark, data_dir, keys), keys), keys)
    return flags.where(F.col("is_anomaly")).select("service", "metric", "os", "ts", "value", "previous", "up",
                                                   "low", "deviation")


# --- experiments -------------------------------------------------------------------

def _units(spark: SparkSession, data_dir: str, experiment_ids: list[int] | None = (EXPERIMENT_ID,)) -> DataFrame:
    exps = experiments.finished_experiments(logs.read_experiments(spark, data_dir),
                                            experiment_ids=list(experiment_ids) if experiment_ids else None)
    return experiments.user_ctr(_feed(spark, data_dir), exps)


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _units(spark, data_dir).select("exp_group", "user_id", "likes", "views", "ctr")


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.group_summary(_units(spark, data_dir))


def global_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.global_ctr(_units(spark, data_dir))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hypothesis.welch_ttest(_units(spark, data_dir), "ctr", "arm", 1, 2)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return hypothesis.mann_whitney(_units(spark, data_dir), "ctr", "arm", 1, 2)


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.smoothed_ctr(_units(spark, data_dir)).select(
        "exp_group", "user_id", "likes", "views", "smoothed_ctr")


def smoothed_ctr_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    units = _units(spark, data_dir)
    return hypothesis.welch_ttest(experiments.smoothed_ctr(units, by=("arm",)), "smoothed_ctr", "arm", 1, 2)


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.metric_histogram(_units(spark, data_dir))


def metric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.metric_density(_units(spark, data_dir))


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.bucket_metrics(_units(spark, data_dir))


def _bucket_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.bucket_metrics(_units(spark, data_dir), by=("arm",))


def bucket_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hypothesis.welch_ttest(_bucket_tables(spark, data_dir), "bucket_ctr", "arm", 1, 2)


def bucket_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return hypothesis.mann_whitney(_bucket_tables(spark, data_dir), "bucket_ctr", "arm", 1, 2)


def bucket_quantile_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return hypothesis.mann_whitney(_bucket_tables(spark, data_dir), "ctr_q90", "arm", 1, 2)


def poisson_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = 20240) -> DataFrame:
    return experiments.poisson_bootstrap(_units(spark, data_dir), replicates, seed)


def bootstrap_difference(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = 20240) -> DataFrame:
    boot = experiments.poisson_bootstrap(_units(spark, data_dir), replicates, seed, by=("arm",))
    return experiments.bootstrap_difference(boot, 1, 2, arm="arm")


def ab_experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six test methods on one experiment; the unit table is computed once and checkpointed."""
    storage_root(spark)
    units = _units(spark, data_dir).checkpoint(eager=True)
    return experiments.experiment_report(units).drop("experiment_id")


def experiments_all_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six methods for every finished CTR experiment in one job."""
    storage_root(spark)
    units = _units(spark, data_dir, experiment_ids=None).checkpoint(eager=True)
    return experiments.experiment_report(units)


def experiment_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six methods per finished CTR experiment and platform, to see whether an effect differs by OS.

    Each user is placed on the platform of their earliest row in the experiment,
    so the arms of every platform are disjoint and the tests stay valid.
    """
    storage_root(spark)
    exps = experiments.finished_experiments(logs.read_experiments(spark, data_dir))
    units = experiments.user_ctr(_feed(spark, data_dir), exps, segment="os").checkpoint(eager=True)
    return experiments.experiment_report(units, by=("experiment_id", "os"))


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment, running ones included, split its users evenly and kept them to one arm."""
    return experiments.split_check(_feed_set(spark, data_dir), logs.read_experiments(spark, data_dir),
                                   config.DEFAULT_PERIOD.last_date)


def experiments_cuped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished CTR experiment retested on CTR adjusted for the users' earlier CTR."""
    exps = experiments.finished_experiments(logs.read_experiments(spark, data_dir))
    return experiments.cuped_report(_feed(spark, data_dir), exps)


# --- sample size and power -----------------------------------------------------------

def _week_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return power.period_units(_feed(spark, data_dir), *SIZING_WEEK)


def views_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return power.views_distribution(_week_units(spark, data_dir))


def ctr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return power.ctr_distribution(_feed(spark, data_dir), *SIZING_WEEK)


def available_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return power.available_sample_size(_feed_set(spark, data_dir), SIZING_PERIODS)


def _sizing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, dict[str, int]]:
    """The one-week unit table (checkpointed), its size N and the per-arm sizes of both periods."""
    storage_root(spark)
    units = _week_units(spark, data_dir).checkpoint(eager=True)
    n_units = units.count()
    sizes = {r.period: int(r.per_arm) for r in available_sample_size(spark, data_dir).collect()}
    return units, n_units, sizes


def resample_users(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    units, n, sizes = _sizing(spark, data_dir)
    return power.resample_users(units, sizes["one_week"], n, replicates, seed)


def inject_uplift(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    units, n, sizes = _sizing(spark, data_dir)
    drawn = power.resample_users(units, sizes["one_week"], n, replicates, seed).where(F.col("arm") == "B")
    return power.inject_uplift(drawn, UPLIFT_THRESHOLD)


def _rates(spark: SparkSession, data_dir: str, scenarios: list[dict], replicates: int) -> DataFrame:
    units, n, sizes = _sizing(spark, data_dir)
    for s in scenarios:
        s["size"] = sizes[s.pop("period")]
    tests = power.simulated_tests(units, n, scenarios, replicates)
    spec = spark.createDataFrame(
        [(s["name"], s["size"], s.get("threshold"), bool(s.get("triggered"))) for s in scenarios],
        "scenario string, size long, threshold long, triggered boolean")
    return power.rejection_rate(tests).join(F.broadcast(spec), "scenario")


def aa_false_positive_rate(spark: SparkSession, data_dir: str,
                           replicates: int = SIMULATION_REPLICATES) -> DataFrame:
    r = _rates(spark, data_dir, [{"name": "aa", "period": "one_week", "threshold": None}], replicates)
    return r.select("size", F.col("replicates").cast("long"), F.col("rate").alias("fpr"))


def power_estimate(spark: SparkSession, data_dir: str, replicates: int = SIMULATION_REPLICATES) -> DataFrame:
    r = _rates(spark, data_dir, [{"name": "uplift", "period": "one_week", "threshold": UPLIFT_THRESHOLD}], replicates)
    return r.select("size", "threshold", F.col("replicates").cast("long"), F.col("rate").alias("power"))


def power_triggered(spark: SparkSession, data_dir: str, replicates: int = SIMULATION_REPLICATES) -> DataFrame:
    r = _rates(spark, data_dir, [{"name": "triggered", "period": "two_weeks", "threshold": UPLIFT_THRESHOLD,
                                  "triggered": True}], replicates)
    return r.select("size", "threshold", F.col("replicates").cast("long"), F.col("rate").alias("power"))


POWER_SCENARIOS = [
    {"name": "week_t50", "period": "one_week", "threshold": 50, "triggered": False},
    {"name": "week_t30", "period": "one_week", "threshold": 30, "triggered": False},
    {"name": "two_weeks_t30", "period": "two_weeks", "threshold": 30, "triggered": False},
    {"name": "two_weeks_t30_triggered", "period": "two_weeks", "threshold": 30, "triggered": True},
]


def power_grid(spark: SparkSession, data_dir: str, replicates: int = SIMULATION_REPLICATES,
               target: float = 0.8) -> DataFrame:
    r = _rates(spark, data_dir, [dict(s) for s in POWER_SCENARIOS], replicates)
    return r.select("scenario", "size", "threshold", "triggered", F.col("rate").alias("power"),
                    (F.col("rate") >= target).alias("meets_target"))


SIZE_SCENARIOS = [
    {"name": "t50", "threshold": 50, "triggered": False},
    {"name": "t30", "threshold": 30, "triggered": False},
    {"name": "t30_triggered", "threshold": 30, "triggered": True},
]


def required_sample_size(spark: SparkSession, data_dir: str, replicates: int = SIMULATION_REPLICATES,
                         target: float = 0.8) -> DataFrame:
    """Users per arm that the planned experiment needs, and whether two weeks bring them."""
    units, n, available = _sizing(spark, data_dir)
    sizes = power.required_sizes(units, n, SIZE_SCENARIOS, target, replicates)
    rows = [(s["threshold"], s["triggered"], sizes[s["name"]], available["two_weeks"]) for s in SIZE_SCENARIOS]
    found = spark.createDataFrame(rows, "threshold long, triggered boolean, size long, available long")
    return found.withColumn("enough", F.col("size") <= F.col("available"))


# --- forecasting ---------------------------------------------------------------------

def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series, checkpointed: it has one row per day and every forecasting
    query reads it several times (splits, fits, scores)."""
    storage_root(spark)
    return forecast.daily_activity(_feed(spark, data_dir), _messages(spark, data_dir),
                                   logs.read_campaigns(spark, data_dir)).checkpoint(eager=True)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.standardize(_series(spark, data_dir))


def future_frame(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    return forecast.future_frame(_series(spark, data_dir), periods)


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.trend_fit(_series(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    s = _series(spark, data_dir)
    return forecast.trend_forecast(forecast.trend_fit(s), forecast.future_frame(s, periods))


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.regression_coefficients(_series(spark, data_dir))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    return forecast.forecast_components(s, forecast.regression_coefficients(s))


def model_information_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    coefs = forecast.regression_coefficients(s)
    return forecast.model_information_criterion(forecast.trend_fit(s), forecast.forecast_components(s, coefs), s)


def backtest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.backtest_splits(_series(spark, data_dir))


def backtest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    return forecast.backtest_predict(forecast.backtest_splits(s), s)


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    sp = forecast.backtest_splits(s).checkpoint(eager=True)
    return forecast.backtest_scores(forecast.backtest_predict(sp, s).checkpoint(eager=True), sp, s)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.best_model(backtest_scores(spark, data_dir))


def segment_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ("country",)
    storage_root(spark)
    s = forecast.segment_activity(_feed(spark, data_dir), _messages(spark, data_dir), "country",
                                  config.DEFAULT_PERIOD.first_date,
                                  config.DEFAULT_PERIOD.last_date).checkpoint(eager=True)
    sp = forecast.backtest_splits(s, keys).checkpoint(eager=True)
    preds = forecast.backtest_predict(sp, s, keys=keys).checkpoint(eager=True)
    return forecast.backtest_scores(preds, sp, s, keys=keys)


def damped_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.damped_trend_fit(_series(spark, data_dir))


def forecast_chained(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    return forecast.forecast_chained(_series(spark, data_dir), periods)


def forecast_activity(spark: SparkSession, data_dir: str, periods: int = 30, window: str = "expanding",
                      metric: str = "rmse") -> DataFrame:
    """The forecasting job: backtest the six damped models, pick the best, forecast with bounds.

    The winner is the lowest `metric` over `window` folds. Models that use
    active users get a damped-trend forecast of them as the future regressor.
    """
    s = _series(spark, data_dir)
    sp = forecast.backtest_splits(s).checkpoint(eager=True)
    preds = forecast.damped_backtest_predict(sp, s).checkpoint(eager=True)
    scores = forecast.backtest_scores(preds, sp, s)
    best = forecast.best_model(scores).where((F.col("window") == window) & (F.col("metric") == metric))
    winner = best.collect()
    model = winner[0].model if winner else "dlt_linear"
    fut = forecast.future_frame(s, periods)
    dau_fc = forecast.damped_forecast(s.withColumn("_y", F.col("dau")), fut.withColumn("dau", F.lit(0.0)), "_y",
                                      models=("dlt_linear",))
    fut = fut.join(dau_fc.select("event_date", F.col("prediction").alias("dau")), "event_date")
    out = forecast.damped_forecast(s, fut, "total_activity", models=(model,))
    return out.join(fut.select("event_date", "horizon"), "event_date").select(
        "model", "horizon", "event_date", "prediction_5", "prediction", "prediction_95")


def forecast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's activity forecast as it would have been made then, beside what happened."""
    return forecast.track_record(_series(spark, data_dir))


# --- streaming -----------------------------------------------------------------------

def stream_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 15-minute feed windows emitted by the stream into the bucket table."""
    base = dataset_folder(spark, data_dir, "stream/feed_buckets")
    return buckets.run_feed_buckets(spark, logs.table_path(data_dir, "feed_actions"), f"{base}/table",
                                    f"{base}/checkpoint")


def corrected_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed feed windows with corrections for rows that came after their window had closed."""
    return corrections.run_feed_corrections(spark, logs.table_path(data_dir, "feed_actions"),
                                            stream_bucket_metrics(spark, data_dir),
                                            dataset_folder(spark, data_dir, "stream/corrections"))


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts sent by the streaming check of each newly closed bucket."""
    return alerts.run_stream_alerts(spark, logs.table_path(data_dir, "feed_actions"),
                                    logs.table_path(data_dir, "message_actions"),
                                    dataset_folder(spark, data_dir, "stream/alerts"))


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of the feed and the messenger, found and alerted while both logs stream in."""
    return outages.run_outage_alerts(spark, logs.table_path(data_dir, "feed_actions"),
                                     logs.table_path(data_dir, "message_actions"),
                                     dataset_folder(spark, data_dir, "stream/outages"))


def stream_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice table as kept current by the streaming ETL."""
    base = dataset_folder(spark, data_dir, "stream/slices")
    return stream_etl.run_stream_daily_etl(spark, logs.table_path(data_dir, "feed_actions"),
                                           logs.table_path(data_dir, "message_actions"), f"{base}/table",
                                           f"{base}/state")


# --- further analyses --------------------------------------------------------------

def damped_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error metrics of the six damped local-trend models, per window and model.

    This is the table the forecasting job picks its model from.
    """
    s = _series(spark, data_dir)
    sp = forecast.backtest_splits(s).checkpoint(eager=True)
    return forecast.backtest_scores(forecast.damped_backtest_predict(sp, s).checkpoint(eager=True), sp, s)


def sender_weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new, retained, returned and gone message senders."""
    m = _messages_set(spark, data_dir).select("user_id", "event_date").distinct()
    return audience.weekly_lifecycle(m)


# --- building blocks exposed as queries ----------------------------------------------

def feed_digest(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The text summary of the latest complete day before as_of (event_date, text)."""
    kpis = reports.last_days(reports.daily_feed_kpis(_feed(spark, data_dir)), as_of, 7)
    return jobs.feed_digest(kpis)


def audience_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text summary of the all-time audience overlap."""
    return jobs.audience_digest(service_overlap(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The plotted points of the feed report: (metric, event_date, value) for the last seven days."""
    kpis = reports.last_days(reports.daily_feed_kpis(_feed(spark, data_dir)), as_of, 7)
    return reports.chart_rows(kpis, "event_date", ["dau", "views", "likes", "ctr_pct"])


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert text per anomalous bucket over the whole log."""
    return anomaly.anomaly_alerts(detect_anomalies(spark, data_dir))


def feed_buckets_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed bucket metrics with a zero row for every empty bucket, so outages are visible."""
    return anomaly.feed_bucket_metrics(_feed(spark, data_dir), fill_gaps=True)


def user_daily_messages_with_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent and received per user and day, keeping users who only received."""
    m = _messages(spark, data_dir)
    return etl.user_daily_messages(etl.user_daily_sent(m), etl.user_daily_received(m), keep_receivers=True)


def destandardize(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """Trend forecasts fitted on z-scores of total activity, converted back to original units."""
    s = _series(spark, data_dir)
    z = forecast.standardize(s, ("total_activity",))
    stats = z.agg(F.first("mean").alias("mean"), F.first("sd").alias("sd"))
    zs = z.select("event_date", F.col("z").alias("total_activity"))
    fc = forecast.trend_forecast(forecast.trend_fit(zs), forecast.future_frame(zs, periods))
    return forecast.destandardize(fc, stats, ("prediction_5", "prediction", "prediction_95"))


def forecast_predict(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """30-day forecasts with bounds from all six damped local-trend models.

    Models that use active users get the damped-trend forecast of active users
    as their future regressor.
    """
    s = _series(spark, data_dir)
    fut = forecast.future_frame(s, periods)
    dau_fc = forecast.damped_forecast(s.withColumn("_y", F.col("dau")), fut.withColumn("dau", F.lit(0.0)), "_y",
                                      models=("dlt_linear",))
    fut = fut.join(dau_fc.select("event_date", F.col("prediction").alias("dau")), "event_date")
    return forecast.damped_forecast(s, fut, "total_activity", models=tuple(m[0] for m in forecast.DAMPED_MODELS))


# Per-user CTR of the experiment's arms written as Spark SQL over the validated feed.
USER_CTR_SPARK_SQL = """
SELECT exp_group, user_id,
       count_if(action = 'like') AS likes,
       count_if(action = 'view') AS views,
       try_divide(CAST(count_if(action = 'like') AS DOUBLE), CAST(count_if(action = 'view') AS DOUBLE)) AS ctr
FROM {feed}
WHERE event_date BETWEEN DATE'2025-12-08' AND DATE'2025-12-14' AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""


def sql_query(spark: SparkSession, data_dir: str, text: str = USER_CTR_SPARK_SQL) -> DataFrame:
    """Runs Spark SQL text whose {feed} and {messages} name the validated logs."""
    return spark.sql(text, feed=_feed(spark, data_dir), messages=_messages(spark, data_dir))
