"""Anomaly detection on 15-minute bucket metrics with rolling interquartile bands.

For each series (service, metric and optional segment keys) ordered by bucket
time, the quartiles of the n preceding values give a raw band
[q25 - a*iqr, q75 + a*iqr]; the band is then smoothed by a centred mean over
two rows either side. A value strictly outside its smoothed band is an anomaly.

Windows are partitioned by series, so many series run in parallel; a series has
one row per bucket, which is bounded by the calendar, not by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start, hm_label, ntz, ratio
from feedlens.sources.logs import CLEAN_LOGS_SQL

FEED_METRICS = ("users", "views", "likes", "ctr")
MESSAGE_METRICS = ("users", "messages")


def fill_empty_buckets(agg: DataFrame, minutes: int, measures: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds a zero row for every empty bucket between each series' first and last bucket.

    An outage then shows up as a run of zeros instead of being skipped. The
    grid is generated from the per-series bounds, one row per bucket.
    """
    bounds = agg.groupBy(*keys).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {minutes} MINUTES"))).alias("ts"))
    out = grid.join(agg, ["ts", *keys], "left")
    return out.select("ts", *keys, *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures])


def feed_bucket_metrics(clean_feed: DataFrame, minutes: int = 15, keys: tuple[str, ...] = (),
                        fill_gaps: bool = False) -> DataFrame:
    """Per bucket (and keys): distinct users, views, likes and CTR.

    Empty buckets get no row unless `fill_gaps`, which gives them zero counts.
    """
    agg = (clean_feed.groupBy(bucket_start("ts", minutes).alias("ts"), *keys)
           .agg(F.count_distinct("user_id").alias("users"),
                F.count_if(F.col("action") == "view").alias("views"),
                F.count_if(F.col("action") == "like").alias("likes")))
    if fill_gaps:
        agg = fill_empty_buckets(agg, minutes, ["users", "views", "likes"], keys)
    return agg.select("ts", F.to_date("ts").alias("date"), hm_label("ts").alias("hm"), *keys,
                      "users", "views", "likes", ratio("likes", "views").alias("ctr"))


def message_bucket_metrics(clean_messages: DataFrame, minutes: int = 15, keys: tuple[str, ...] = (),
                           fill_gaps: bool = False) -> DataFrame:
    """Per bucket (and keys): distinct senders and messages (zero rows for gaps with `fill_gaps`)."""
    agg = (clean_messages.groupBy(bucket_start("ts", minutes).alias("ts"), *keys)
           .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("messages")))
    if fill_gaps:
        agg = fill_empty_buckets(agg, minutes, ["users", "messages"], keys)
    return agg.select("ts", F.to_date("ts").alias("date"), hm_label("ts").alias("hm"), *keys, "users", "messages")


def closed_history(df: DataFrame, now: str, minutes: int = 15) -> DataFrame:
    """Rows from yesterday 00:00 up to, not including, the unfinished bucket at `now`."""
    start = F.date_sub(F.to_date(ntz(now)), 1).cast("timestamp_ntz")
    end = bucket_start(ntz(now), minutes)
    return df.where((F.col("ts") >= start) & (F.col("ts") < end))


def bucket_series(feed_buckets: DataFrame | None, message_buckets: DataFrame | None,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Long series rows (service, metric, keys..., ts, value) from bucket tables."""
    parts = []
    for service, df, metrics in (("feed", feed_buckets, FEED_METRICS), ("messenger", message_buckets, MESSAGE_METRICS)):
        if df is None:
            continue
        long = (df.select("ts", *keys, *[F.col(m).cast("double").alias(m) for m in metrics])
                .unpivot(["ts", *keys], list(metrics), "metric", "value")
                .select(F.lit(service).alias("service"), "metric", *keys, "ts", "value"))
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iqr_bands(series: DataFrame, keys: tuple[str, ...] = (), a: float = 3.0, n: int = 5,
              mode: str = "centered") -> DataFrame:
    """Adds q25, q75 of the n preceding values and the smoothed bands up and low.

    mode='centered' averages the raw bands of the rows two before to two after;
    mode='live' uses the two before and the row itself, the band each row had
    when it was the newest.
    """
    part = ["service", "metric", *keys]
    w = Window.partitionBy(*part).orderBy("ts")
    prev = w.rowsBetween(-n, -1)
    window_vals = F.array_sort(F.collect_list("value").over(prev))
    full = (F.count(F.lit(1)).over(prev) == n) & (F.size(window_vals) == n)
    lo_pos, hi_pos = (n - 1) * 0.25, (n - 1) * 0.75

    def linear_quantile(pos: float) -> Column:
        i = int(pos)
        frac = pos - i
        lower = F.element_at(window_vals, i + 1)
        if frac == 0:
            return lower
        return lower + (F.element_at(window_vals, i + 2) - lower) * F.lit(frac)

    with_q = series.select(*series.columns,
                           F.when(full, linear_quantile(lo_pos)).alias("q25"),
                           F.when(full, linear_quantile(hi_pos)).alias("q75"))
    iqr = F.col("q75") - F.col("q25")
    raw = with_q.select(*with_q.columns, (F.col("q75") + F.lit(a) * iqr).alias("_up"),
                        (F.col("q25") - F.lit(a) * iqr).alias("_low"))
    smooth = w.rowsBetween(-2, 2) if mode == "centered" else w.rowsBetween(-2, 0)
    return raw.select(*series.columns, "q25", "q75",
                      F.avg("_up").over(smooth).alias("up"), F.avg("_low").over(smooth).alias("low"))


def detect_anomalies(bands: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Flags values strictly outside their band, with the deviation from the previous bucket."""
    w = Window.partitionBy("service", "metric", *keys).orderBy("ts")
    prev = F.lag("value").over(w)
    outside = (F.col("value") > F.col("up")) | (F.col("value") < F.col("low"))
    return bands.select(
        "service", "metric", *keys, "ts", "value", prev.alias("previous"), "up", "low",
        F.coalesce(outside, F.lit(False)).alias("is_anomaly"),
    ).withColumn("deviation", F.abs(F.lit(1.0) - F.try_divide(F.col("value"), F.col("previous"))))


def latest_per_series(flags: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The newest row of each series."""
    part = ["service", "metric", *keys]
    newest = flags.groupBy(*part).agg(F.max("ts").alias("ts"))
    return flags.join(newest, [*part, "ts"], "inner")


def anomaly_alerts(flags: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One alert message per anomalous bucket: metric, value and deviation from the previous bucket."""
    hits = flags.where(F.col("is_anomaly"))
    return hits.select("service", "metric", *keys, "ts", "value", "previous", "deviation",
                       alert_text().alias("text"))


def alert_text(c_service: str = "service", c_metric: str = "metric") -> Column:
    return F.format_string(
        "Anomaly in %s %s at %s: value %.2f, previous %.2f, deviation %.2f%%",
        F.col(c_service), F.col(c_metric), F.date_format("ts", "yyyy-MM-dd HH:mm"),
        F.col("value"), F.coalesce(F.col("previous"), F.lit(float("nan"))),
        F.coalesce(F.col("deviation") * 100.0, F.lit(float("nan"))))


BREAKDOWN_DIMENSIONS = ("gender", "age", "country", "os", "source", "exp_group")


def anomalies_with_previous(flags: DataFrame) -> DataFrame:
    """Every anomaly with the start of its series' preceding bucket, `previous_ts`."""
    w = Window.partitionBy("service", "metric").orderBy("ts")
    return (flags.select("service", "metric", "ts", "is_anomaly", F.lag("ts").over(w).alias("previous_ts"))
            .where("is_anomaly").drop("is_anomaly"))


def rows_around_anomalies(log: DataFrame, anomalies: DataFrame, service: str, minutes: int = 15) -> DataFrame:
    """The log's rows in the service's anomalous buckets and in those that precede them."""
    buckets = (anomalies.where(F.col("service") == service)
               .select(F.explode(F.array("ts", "previous_ts")).alias("_bucket")).distinct())
    # At most one row for each bucket of the calendar, so the log itself isn't shuffled.
    return (log.withColumn("_bucket", bucket_start("ts", minutes))
            .join(F.broadcast(buckets), "_bucket", "left_semi").select(*log.columns))


def _group_counts(log: DataFrame, dimensions: tuple[str, ...], counts: dict[str, Column], minutes: int) -> DataFrame:
    """Counts of each bucket's rows for each dimension and value (as text, nulls being a value)."""
    rows = log.withColumn("bucket", bucket_start("ts", minutes))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
                       for d in dimensions])
    return (rows.select("*", F.inline(values)).groupBy("bucket", "dimension", "dimension_value")
            .agg(F.count_distinct("user_id").alias("users"), *[c.alias(name) for name, c in counts.items()]))


def anomaly_breakdown(clean_feed: DataFrame, clean_messages: DataFrame, anomalies: DataFrame,
                      minutes: int = 15) -> DataFrame:
    """How much each group of rows moved every anomaly's metric since the preceding bucket.

    `anomalies` comes from `anomalies_with_previous`. Groups are the values of each
    user attribute and, in the feed, the posts. Only the rows of anomalous and
    preceding buckets are split by dimension. A group that is missing from one of
    the two buckets counts as 0 there; a CTR without views is null.
    """
    is_action = lambda name: F.count_if(F.col("action") == name)
    none = F.lit(0).cast("long")
    sides = anomalies.select("service", "metric", "ts", F.explode(F.array(
        F.struct(F.col("ts").alias("bucket"), F.lit(True).alias("now")),
        F.struct(F.col("previous_ts").alias("bucket"), F.lit(False).alias("now")))).alias("side")).select("*", "side.*")
    feed = _group_counts(rows_around_anomalies(clean_feed, anomalies, "feed", minutes), (*BREAKDOWN_DIMENSIONS, "post_id"),
                         {"views": is_action("view"), "likes": is_action("like"), "messages": none}, minutes)
    sent = _group_counts(rows_around_anomalies(clean_messages, anomalies, "messenger", minutes), BREAKDOWN_DIMENSIONS,
                         {"views": none, "likes": none, "messages": F.count(F.lit(1))}, minutes)
    groups = feed.withColumn("service", F.lit("feed")).unionByName(sent.withColumn("service", F.lit("messenger")))

    def total(count: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(count))), F.lit(0)).cast("double")

    def metric_value(now: bool) -> Column:
        value = F.when(F.col("metric") == "ctr", F.try_divide(total("likes", now), total("views", now)))
        for count in ("users", "views", "likes", "messages"):
            value = value.when(F.col("metric") == count, total(count, now))
        return value

    moved = (groups.join(sides, ["service", "bucket"])
             .groupBy("service", "metric", "ts", "dimension", "dimension_value")
             .agg(metric_value(True).alias("value"), metric_value(False).alias("previous")))
    return moved.withColumn("change", F.col("value") - F.col("previous"))


# --- the same results in SQL, to check the jobs with DuckDB ---

_BUCKETS_CTE = """,
fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM {feed} GROUP BY 1
),
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS messages
  FROM {messages} GROUP BY 1
),
series AS (
  SELECT 'feed' AS service, 'users' AS metric, ts, CAST(users AS DOUBLE) AS value FROM fb
  UNION ALL SELECT 'feed', 'views', ts, CAST(views AS DOUBLE) FROM fb
  UNION ALL SELECT 'feed', 'likes', ts, CAST(likes AS DOUBLE) FROM fb
  UNION ALL SELECT 'feed', 'ctr', ts, CAST(likes AS DOUBLE) / nullif(views, 0) FROM fb
  UNION ALL SELECT 'messenger', 'users', ts, CAST(users AS DOUBLE) FROM mb
  UNION ALL SELECT 'messenger', 'messages', ts, CAST(messages AS DOUBLE) FROM mb
),
q AS (
  SELECT *, list_sort(list(value) OVER w5) AS vals, count(*) OVER w5 AS cnt
  FROM series WINDOW w5 AS (PARTITION BY service, metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
q2 AS (
  SELECT service, metric, ts, value,
         CASE WHEN cnt = 5 AND len(list_filter(vals, lambda x: x IS NOT NULL)) = 5 THEN vals[2] END AS q25,
         CASE WHEN cnt = 5 AND len(list_filter(vals, lambda x: x IS NOT NULL)) = 5 THEN vals[4] END AS q75
  FROM q
),
bands AS (
  SELECT service, metric, ts, value, q25, q75,
         avg(q75 + 3 * (q75 - q25)) OVER wc AS up, avg(q25 - 3 * (q75 - q25)) OVER wc AS low
  FROM q2 WINDOW wc AS (PARTITION BY service, metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
flags AS (
  SELECT service, metric, ts, value, lag(value) OVER (PARTITION BY service, metric ORDER BY ts) AS previous,
         up, low, coalesce(value > up OR value < low, false) AS is_anomaly
  FROM bands
)
"""

FEED_BUCKET_METRICS_SQL = CLEAN_LOGS_SQL + """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, CAST(time_bucket(INTERVAL 15 MINUTE, ts) AS DATE) AS date,
       strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM clean_feed GROUP BY 1
"""

MESSAGE_BUCKET_METRICS_SQL = CLEAN_LOGS_SQL + """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, CAST(time_bucket(INTERVAL 15 MINUTE, ts) AS DATE) AS date,
       strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS messages
FROM clean_messages GROUP BY 1
"""

IQR_BANDS_SQL = CLEAN_LOGS_SQL + _BUCKETS_CTE.format(feed="clean_feed", messages="clean_messages") + \
    "SELECT * FROM bands"

DETECT_ANOMALIES_SQL = CLEAN_LOGS_SQL + _BUCKETS_CTE.format(feed="clean_feed", messages="clean_messages") + """
SELECT service, metric, ts, value, previous, up, low, is_anomaly,
       CASE WHEN previous IS NOT NULL AND previous <> 0 THEN abs(1 - value / previous) END AS deviation
FROM flags
"""

_FEED_DIMENSIONS = " UNION ALL ".join(
    f"SELECT 'feed' AS service, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, user_id, action, '{d}' AS dimension, "
    f"CAST({d} AS VARCHAR) AS dimension_value FROM clean_feed" for d in (*BREAKDOWN_DIMENSIONS, "post_id"))
_MESSAGE_DIMENSIONS = " UNION ALL ".join(
    f"SELECT 'messenger', time_bucket(INTERVAL 15 MINUTE, ts), user_id, 'message', '{d}', CAST({d} AS VARCHAR) "
    f"FROM clean_messages" for d in BREAKDOWN_DIMENSIONS)

ANOMALY_BREAKDOWN_SQL = CLEAN_LOGS_SQL + _BUCKETS_CTE.format(feed="clean_feed", messages="clean_messages") + f""",
before AS (
  SELECT *, lag(ts) OVER (PARTITION BY service, metric ORDER BY ts) AS previous_ts FROM flags
),
r AS ({_FEED_DIMENSIONS} UNION ALL {_MESSAGE_DIMENSIONS}),
m AS (
  SELECT b.service, b.metric, b.ts, r.dimension, r.dimension_value,
         count(DISTINCT user_id) FILTER (WHERE bucket = ts) AS users_now,
         count(DISTINCT user_id) FILTER (WHERE bucket < ts) AS users_before,
         count(*) FILTER (WHERE bucket = ts AND action = 'view') AS views_now,
         count(*) FILTER (WHERE bucket < ts AND action = 'view') AS views_before,
         count(*) FILTER (WHERE bucket = ts AND action = 'like') AS likes_now,
         count(*) FILTER (WHERE bucket < ts AND action = 'like') AS likes_before,
         count(*) FILTER (WHERE bucket = ts AND action = 'message') AS messages_now,
         count(*) FILTER (WHERE bucket < ts AND action = 'message') AS messages_before
  FROM before b JOIN r ON r.service = b.service AND r.bucket IN (b.ts, b.previous_ts)
  WHERE b.is_anomaly GROUP BY ALL
),
v AS (
  SELECT service, metric, ts, dimension, dimension_value,
         CAST(CASE metric WHEN 'users' THEN users_now WHEN 'views' THEN views_now WHEN 'likes' THEN likes_now
              WHEN 'messages' THEN messages_now ELSE likes_now / nullif(views_now, 0) END AS DOUBLE) AS value,
         CAST(CASE metric WHEN 'users' THEN users_before WHEN 'views' THEN views_before WHEN 'likes' THEN likes_before
              WHEN 'messages' THEN messages_before ELSE likes_before / nullif(views_before, 0) END AS DOUBLE) AS previous
  FROM m
)
SELECT *, value - previous AS change FROM v
"""

ALERT_CHECK_SQL = CLEAN_LOGS_SQL + """,
hf AS (SELECT * FROM clean_feed WHERE ts >= TIMESTAMP '2026-01-19 00:00:00' AND ts < TIMESTAMP '2026-01-20 20:15:00'),
hm AS (SELECT * FROM clean_messages
       WHERE ts >= TIMESTAMP '2026-01-19 00:00:00' AND ts < TIMESTAMP '2026-01-20 20:15:00')
""" + _BUCKETS_CTE.format(feed="hf", messages="hm") + """
SELECT service, metric, ts, value, previous, up, low,
       CASE WHEN previous IS NOT NULL AND previous <> 0 THEN abs(1 - value / previous) END AS deviation
FROM flags f
WHERE is_anomaly AND ts = (SELECT max(ts) FROM flags g WHERE g.service = f.service AND g.metric = f.metric)
"""
