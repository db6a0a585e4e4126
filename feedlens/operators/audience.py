"""Dashboard audience metrics: active users, service use, retention and lifecycle.

A user is active on a date with a clean feed row or, where stated, a sent
message. Receivers who never send do not count as messenger users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ratio
from feedlens.operators.sizing import attach_scalars
from feedlens.session import storage_root
from feedlens.sources.logs import CLEAN_LOGS_SQL

GRAINS = ("day", "week", "month")
SEGMENTS = ("gender", "os", "country")


def period_start(grain: str, col: str = "event_date") -> F.Column:
    """First day of the calendar period holding `col`; weeks start on Monday."""
    if grain == "day":
        return F.col(col)
    if grain == "week":
        return F.date_trunc("week", F.col(col)).cast("date")
    if grain == "month":
        return F.trunc(F.col(col), "month")
    raise ValueError(f"unknown grain {grain!r}")


def active_users(clean_feed: DataFrame, grains: tuple[str, ...] = GRAINS,
                 segments: tuple[str, ...] = ()) -> DataFrame:
    """Distinct users per grain, period and segment values.

    Rows are reduced to distinct (user, day, segment) first, then each grain
    expands the small table; every grain keeps its own exact distinct count.
    """
    days = clean_feed.select("user_id", "event_date", *segments).distinct()
    expanded = days.select(
        "user_id", *segments,
        F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period_start(g).alias("period_start"))
                            for g in grains])).alias("p"))
    return (expanded.groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"),
                             *segments)
            .agg(F.count_distinct("user_id").alias("users")))


def users_by_service(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Distinct feed users and distinct senders per day (0 for a missing side)."""
    f = clean_feed.select("event_date", "user_id", F.lit(True).alias("feed"))
    m = clean_messages.select("event_date", "user_id", F.lit(False).alias("feed"))
    both = f.unionByName(m).distinct()
    return both.groupBy("event_date").agg(
        F.count_if(F.col("feed")).alias("feed_users"),
        F.count_if(~F.col("feed")).alias("messenger_users"))


def active_audience(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Distinct users of either service per day (senders only on the messenger side)."""
    u = clean_feed.select("event_date", "user_id").unionByName(clean_messages.select("event_date", "user_id"))
    return u.groupBy("event_date").agg(F.count_distinct("user_id").alias("users"))


def same_day_message_share(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Share of each day's viewers who also sent a message that day."""
    viewers = clean_feed.where(F.col("action") == "view").select("event_date", "user_id").distinct()
    senders = clean_messages.select("event_date", "user_id").distinct().withColumn("sent", F.lit(1))
    j = viewers.join(senders, ["event_date", "user_id"], "left")
    out = j.groupBy("event_date").agg(F.count(F.lit(1)).alias("viewers"),
                                      F.count("sent").alias("viewers_who_sent"))
    return out.withColumn("share", ratio("viewers_who_sent", "viewers"))


def conversion_funnel(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Per day, an ordered funnel: viewers, viewers who then liked, likers who then sent a message.

    A user liked "then" when a like comes at or after their first view of the
    day, and messaged "then" when a sent message comes at or after that first
    such like. The last step holds exactly when some like lies between the
    first view and the last sent message of the day, so each user-day needs
    only its first view and last message (partial aggregates) and one pass
    over its likes. The like rows join a table with one row per user-day; a
    user-day with very many likes is split by adaptive skew-join handling.
    """
    keys = ["user_id", "event_date"]
    first_view = (clean_feed.where(F.col("action") == "view").groupBy(*keys)
                  .agg(F.min("ts").alias("first_view")))
    last_sent = clean_messages.groupBy(*keys).agg(F.max("ts").alias("last_sent"))
    viewers = first_view.join(last_sent, keys, "left")
    likes = clean_feed.where(F.col("action") == "like").select(*keys, "ts")
    after_view = F.col("ts") >= F.col("first_view")
    before_sent = F.coalesce(F.col("ts") <= F.col("last_sent"), F.lit(False))
    steps = (likes.join(viewers, keys).groupBy(*keys)
             .agg(F.max(after_view).alias("liked"), F.max(after_view & before_sent).alias("messaged")))
    per_user = viewers.select(*keys).join(steps, keys, "left")
    out = per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.coalesce("liked", F.lit(False))).alias("likers"),
        F.count_if(F.coalesce("messaged", F.lit(False))).alias("messagers"))
    return out.select("event_date", "viewers", "likers", "messagers",
                      ratio("likers", "viewers").alias("like_rate"),
                      ratio("messagers", "likers").alias("message_rate"),
                      ratio("messagers", "viewers").alias("conversion"))


def message_volume(clean_messages: DataFrame) -> DataFrame:
    return clean_messages.groupBy("event_date").agg(F.count(F.lit(1)).alias("messages"),
                                                    F.count_distinct("user_id").alias("senders"))


def top_senders(clean_messages: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most messages sent, ties broken by user_id.

    Counting is a partial aggregate; the top-k is a global sort with a limit,
    which Spark runs as a per-partition top-k followed by one small merge.
    """
    counts = clean_messages.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages_sent"))
    top = counts.orderBy(F.desc("messages_sent"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("messages_sent"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "messages_sent")


def service_shares(overlap: DataFrame) -> DataFrame:
    """Total users, feed-only share and sender share from the overlap counts."""
    return overlap.select(
        "total_users",
        ratio("feed_only", "total_users").alias("feed_only_share"),
        ratio(F.col("messenger_only") + F.col("both"), F.col("total_users")).alias("messenger_share"))


def active_user_days(clean_feed: DataFrame, clean_messages: DataFrame | None) -> DataFrame:
    days = clean_feed.select("user_id", "event_date")
    if clean_messages is not None:
        days = days.unionByName(clean_messages.select("user_id", "event_date"))
    return days.distinct()


def retention_cohorts(user_days: DataFrame) -> DataFrame:
    """Day-N retention by cohort of first active date.

    The grid of (cohort, day_number) is generated from the small per-cohort
    table, so days with no returning users get an explicit 0.
    """
    w = Window.partitionBy("user_id")
    with_first = user_days.withColumn("cohort_date", F.min("event_date").over(w))
    active = (with_first.groupBy("cohort_date", F.datediff("event_date", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("users")))
    sizes = active.where(F.col("day_number") == 0).select("cohort_date", F.col("users").alias("cohort_size"))
    last = user_days.agg(F.max("event_date").alias("last_date"))
    grid = (attach_scalars(sizes, last)
            .select("cohort_date", "cohort_size",
                    F.explode(F.sequence(F.lit(0), F.datediff("last_date", "cohort_date"))).alias("day_number")))
    out = grid.join(active, ["cohort_date", "day_number"], "left")
    return out.select("cohort_date", F.col("day_number").cast("int"), "cohort_size",
                      F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                      ratio(F.coalesce("users", F.lit(0)), F.col("cohort_size")).alias("retention"))


RETENTION_SEGMENTS = ("os", "source")


def _first_row_key(segments: tuple[str, ...]) -> F.Column:
    """Sort key of a row for "earliest row": ts, then known segment values, then the smallest."""
    fields = [F.col("ts").alias("ts")]
    for s in segments:
        fields += [F.col(s).isNull().alias(f"{s}_missing"), F.col(s).alias(s)]
    return F.struct(*fields)


def segment_cohort_days(rows: DataFrame, segments: tuple[str, ...] = RETENTION_SEGMENTS) -> DataFrame:
    """Active users per cohort date, first-day segment and day number.

    `rows` holds (user_id, ts, event_date, *segments) for every active row. A
    user belongs to one segment for good: the values on their earliest row
    (ties on ts go to known values, then the smallest). Later days count the
    user whatever platform or source they came back on.

    Rows are first reduced to one per user and day with a partial aggregate,
    so a user with a large share of all rows collapses map-side; the per-user
    window then sees at most one row per day. The result is small: cohorts
    times segments times days.
    """
    per_day = rows.groupBy("user_id", "event_date").agg(F.min(_first_row_key(segments)).alias("k"))
    first = F.min("k").over(Window.partitionBy("user_id"))
    keyed = per_day.select("user_id", "event_date", first.alias("first"))
    return (keyed.groupBy(F.to_date("first.ts").alias("cohort_date"),
                          *[F.col(f"first.{s}").alias(s) for s in segments],
                          F.datediff("event_date", F.to_date("first.ts")).alias("day_number"))
            .agg(F.count(F.lit(1)).alias("users")))


def retention_by_segment(active: DataFrame, segments: tuple[str, ...] = RETENTION_SEGMENTS) -> DataFrame:
    """Day-N retention from `segment_cohort_days`, with explicit zeros.

    Every (cohort, segment) gets day numbers 0 up to the last active date.
    Missing segment values form their own group, matched null-safely.
    """
    group_keys = ["cohort_date", *segments]
    sizes = active.where(F.col("day_number") == 0).select(*group_keys, F.col("users").alias("cohort_size"))
    last = active.agg(F.max(F.date_add("cohort_date", "day_number")).alias("last_date"))
    grid = (attach_scalars(sizes, last)
            .select(*group_keys, "cohort_size",
                    F.explode(F.sequence(F.lit(0), F.datediff("last_date", "cohort_date"))).alias("day_number")))
    g, a = grid.alias("g"), active.alias("a")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"a.{k}")) for k in group_keys + ["day_number"]]
    users = F.coalesce(F.col("a.users"), F.lit(0))
    return g.join(a, cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in group_keys], F.col("g.day_number").cast("int").alias("day_number"),
        F.col("g.cohort_size").alias("cohort_size"), users.cast("long").alias("users"),
        ratio(users, F.col("g.cohort_size")).alias("retention"))


RETENTION_BY_SEGMENT_SQL = CLEAN_LOGS_SQL + """,
act AS (SELECT user_id, ts, event_date, os, source FROM clean_feed
        UNION ALL SELECT user_id, ts, event_date, os, source FROM clean_messages),
ud AS (SELECT DISTINCT user_id, event_date FROM act),
ranked AS (SELECT user_id, CAST(ts AS DATE) AS cohort_date, os, source,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, os NULLS LAST, source NULLS LAST) AS rn
           FROM act),
firsts AS (SELECT user_id, cohort_date, os, source FROM ranked WHERE rn = 1),
a AS (SELECT f.cohort_date, f.os, f.source, CAST(ud.event_date - f.cohort_date AS INTEGER) AS day_number,
             count(*) AS users
      FROM ud JOIN firsts f USING (user_id) GROUP BY 1, 2, 3, 4),
sizes AS (SELECT cohort_date, os, source, users AS cohort_size FROM a WHERE day_number = 0),
grid AS (SELECT s.cohort_date, s.os, s.source, s.cohort_size, CAST(g.d AS INTEGER) AS day_number
         FROM sizes s, (SELECT max(event_date) AS last_date FROM ud) l,
              LATERAL (SELECT unnest(range(0, CAST(l.last_date - s.cohort_date AS BIGINT) + 1)) AS d) g)
SELECT g.cohort_date, g.os, g.source, g.day_number, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.users, 0) AS BIGINT) AS users, coalesce(a.users, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN a ON g.cohort_date = a.cohort_date AND g.os IS NOT DISTINCT FROM a.os
  AND g.source IS NOT DISTINCT FROM a.source AND g.day_number = a.day_number
"""


STATUSES = ("new", "retained", "returned", "gone")


def weekly_lifecycle(user_days: DataFrame) -> DataFrame:
    """Weekly new, retained, returned and gone users.

    Each user's active weeks are ordered once (window by user); "gone" is dated
    to the week after the user's last active week of a run, up to the last week
    with activity. A full (week, status) grid gives explicit zeros.
    """
    weeks = user_days.select("user_id", F.date_trunc("week", "event_date").cast("date").alias("week")).distinct()
    w = Window.partitionBy("user_id").orderBy("week")
    marked = weeks.select("user_id", "week", F.lag("week").over(w).alias("prev"), F.lead("week").over(w).alias("next"))
    status = (F.when(F.col("prev").isNull(), F.lit("new"))
              .when(F.date_add("prev", 7) == F.col("week"), F.lit("retained"))
              .otherwise(F.lit("returned")))
    active = marked.select(F.col("week").alias("week_start"), status.alias("status"))
    gone = (marked.where(F.col("next").isNull() | (F.col("next") != F.date_add("week", 7)))
            .select(F.date_add("week", 7).alias("week_start"), F.lit("gone").alias("status")))
    counts = active.unionByName(gone).groupBy("week_start", "status").agg(F.count(F.lit(1)).alias("users"))
    bounds = weeks.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    grid = (bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
            .select("week_start", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status")))
    out = grid.join(counts, ["week_start", "status"], "left")
    return out.select("week_start", "status", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def daily_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per date and user of either log, with the services used: (event_date, user_id, feed, messenger)."""
    rows = feed.select("event_date", "user_id", F.lit(True).alias("feed"), F.lit(False).alias("messenger")).unionByName(
        messages.select("event_date", "user_id", F.lit(False).alias("feed"), F.lit(True).alias("messenger")))
    return rows.groupBy("event_date", "user_id").agg(F.max("feed").alias("feed"), F.max("messenger").alias("messenger"))


def rolling_audience(days: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Users of each service on every date and in the `week` and `month` days ending with it, from `daily_users` rows.

    A user counts on a date through the latest active day up to it. So a stored day counts
    for the days until the user's next one, at most `month`, and one count per day and
    such distance holds all that the windows need: no user is repeated for each window.
    """
    services = F.filter(F.array(F.lit("app"), F.when(F.col("feed"), "feed"), F.when(F.col("messenger"), "messenger")),
                        lambda s: s.isNotNull())
    rows = days.select("event_date", "user_id", F.explode(services).alias("service"))
    following = F.lead("event_date").over(Window.partitionBy("service", "user_id").orderBy("event_date"))
    lasts = F.least(F.coalesce(F.date_diff(following, "event_date"), F.lit(month)), F.lit(month))
    counts = rows.withColumn("lasts", lasts).groupBy("service", "event_date", "lasts").agg(F.count("*").alias("users"))
    # From here on the tables have a row per day and distance.
    storage_root(days.sparkSession)
    counts = counts.checkpoint()
    ahead = counts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
    within = lambda n: F.sum(F.when(F.col("ahead") < n, F.col("users")).otherwise(0))
    found = ahead.groupBy("service", F.date_add("event_date", F.col("ahead")).alias("event_date")).agg(
        within(1).alias("dau"), within(week).alias("wau"), within(month).alias("mau"))
    dates = counts.agg(F.sequence(F.min("event_date"), F.max("event_date")).alias("dates"))
    frame = dates.select(F.explode("dates").alias("event_date")).select(
        F.explode(F.array(*map(F.lit, ("feed", "messenger", "app")))).alias("service"), "event_date")
    filled = frame.join(found, ["service", "event_date"], "left").fillna(0, ["dau", "wau", "mau"])
    return filled.select("service", "event_date", "dau", "wau", "mau", ratio("dau", "mau").alias("stickiness"))


# --- the same results in SQL, to check the jobs with DuckDB ---

ACTIVE_USERS_SQL = CLEAN_LOGS_SQL + """
SELECT 'day' AS grain, event_date AS period_start, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM clean_feed GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', event_date) AS DATE), CAST(count(DISTINCT user_id) AS BIGINT)
FROM clean_feed GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), CAST(count(DISTINCT user_id) AS BIGINT)
FROM clean_feed GROUP BY 2
"""

ACTIVE_USERS_BY_SEGMENT_SQL = CLEAN_LOGS_SQL + """
SELECT 'day' AS grain, event_date AS period_start, gender, os, country,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM clean_feed GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'week', CAST(date_trunc('week', event_date) AS DATE), gender, os, country,
       CAST(count(DISTINCT user_id) AS BIGINT)
FROM clean_feed GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), gender, os, country,
       CAST(count(DISTINCT user_id) AS BIGINT)
FROM clean_feed GROUP BY 2, 3, 4, 5
"""

USERS_BY_SERVICE_SQL = CLEAN_LOGS_SQL + """
SELECT event_date,
       CAST(count(DISTINCT user_id) FILTER (WHERE src = 'f') AS BIGINT) AS feed_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE src = 'm') AS BIGINT) AS messenger_users
FROM (SELECT event_date, user_id, 'f' AS src FROM clean_feed
      UNION ALL SELECT event_date, user_id, 'm' FROM clean_messages)
GROUP BY event_date
"""

ACTIVE_AUDIENCE_SQL = CLEAN_LOGS_SQL + """
SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT event_date, user_id FROM clean_feed UNION ALL SELECT event_date, user_id FROM clean_messages)
GROUP BY event_date
"""

SAME_DAY_MESSAGE_SHARE_SQL = CLEAN_LOGS_SQL + """
SELECT v.event_date, CAST(count(*) AS BIGINT) AS viewers, CAST(count(s.user_id) AS BIGINT) AS viewers_who_sent,
       CAST(count(s.user_id) AS DOUBLE) / count(*) AS share
FROM (SELECT DISTINCT event_date, user_id FROM clean_feed WHERE action = 'view') v
LEFT JOIN (SELECT DISTINCT event_date, user_id FROM clean_messages) s
  ON v.event_date = s.event_date AND v.user_id = s.user_id
GROUP BY v.event_date
"""

CONVERSION_FUNNEL_SQL = CLEAN_LOGS_SQL + """,
v AS (SELECT user_id, event_date, min(ts) AS first_view FROM clean_feed WHERE action = 'view' GROUP BY 1, 2),
l AS (SELECT v.user_id, v.event_date,
             (SELECT min(f.ts) FROM clean_feed f WHERE f.action = 'like' AND f.user_id = v.user_id
                AND f.event_date = v.event_date AND f.ts >= v.first_view) AS first_like
      FROM v),
u AS (SELECT l.event_date, l.first_like IS NOT NULL AS liked,
             EXISTS (SELECT 1 FROM clean_messages m WHERE m.user_id = l.user_id AND m.event_date = l.event_date
                       AND m.ts >= l.first_like) AS messaged
      FROM l)
SELECT event_date, CAST(count(*) AS BIGINT) AS viewers, CAST(count(*) FILTER (WHERE liked) AS BIGINT) AS likers,
       CAST(count(*) FILTER (WHERE messaged) AS BIGINT) AS messagers,
       count(*) FILTER (WHERE liked) / count(*) AS like_rate,
       count(*) FILTER (WHERE messaged) / nullif(count(*) FILTER (WHERE liked), 0) AS message_rate,
       count(*) FILTER (WHERE messaged) / count(*) AS conversion
FROM u GROUP BY event_date
"""

MESSAGE_VOLUME_SQL = CLEAN_LOGS_SQL + """
SELECT event_date, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT user_id) AS BIGINT) AS senders
FROM clean_messages GROUP BY event_date
"""

TOP_SENDERS_SQL = CLEAN_LOGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY messages_sent DESC, user_id) AS INTEGER) AS rank, user_id, messages_sent
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS messages_sent FROM clean_messages GROUP BY user_id)
ORDER BY messages_sent DESC, user_id LIMIT 10
"""

SERVICE_SHARES_SQL = CLEAN_LOGS_SQL + """,
f AS (SELECT DISTINCT user_id FROM clean_feed),
m AS (SELECT DISTINCT user_id FROM clean_messages),
t AS (SELECT user_id FROM f UNION SELECT user_id FROM m)
SELECT CAST((SELECT count(*) FROM t) AS BIGINT) AS total_users,
       (SELECT count(*) FROM f WHERE user_id NOT IN (SELECT user_id FROM m)) / (SELECT count(*) FROM t) AS feed_only_share,
       (SELECT count(*) FROM m) / (SELECT count(*) FROM t) AS messenger_share
"""

RETENTION_COHORTS_SQL = CLEAN_LOGS_SQL + """,
ud AS (SELECT DISTINCT user_id, event_date FROM
        (SELECT user_id, event_date FROM clean_feed UNION ALL SELECT user_id, event_date FROM clean_messages)),
firsts AS (SELECT user_id, min(event_date) AS cohort_date FROM ud GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date),
act AS (SELECT f.cohort_date, CAST(ud.event_date - f.cohort_date AS INTEGER) AS day_number, count(*) AS users
        FROM ud JOIN firsts f USING (user_id) GROUP BY 1, 2),
grid AS (SELECT s.cohort_date, s.cohort_size, CAST(g.d AS INTEGER) AS day_number
         FROM sizes s, (SELECT max(event_date) AS last_date FROM ud) l,
              LATERAL (SELECT unnest(range(0, CAST(l.last_date - s.cohort_date AS BIGINT) + 1)) AS d) g)
SELECT g.cohort_date, g.day_number, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.users, 0) AS BIGINT) AS users, coalesce(a.users, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON g.cohort_date = a.cohort_date AND g.day_number = a.day_number
"""

WEEKLY_LIFECYCLE_SQL = CLEAN_LOGS_SQL + """,
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM clean_feed),
m AS (SELECT user_id, week, lag(week) OVER (PARTITION BY user_id ORDER BY week) AS prev,
             lead(week) OVER (PARTITION BY user_id ORDER BY week) AS next FROM uw),
ev AS (SELECT week AS week_start,
              CASE WHEN prev IS NULL THEN 'new' WHEN prev + INTERVAL 7 DAY = week THEN 'retained'
                   ELSE 'returned' END AS status FROM m
       UNION ALL
       SELECT CAST(week + INTERVAL 7 DAY AS DATE), 'gone' FROM m
       WHERE next IS NULL OR next <> CAST(week + INTERVAL 7 DAY AS DATE)),
grid AS (SELECT CAST(w AS DATE) AS week_start, s.status
         FROM (SELECT unnest(range(min(week), max(week) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS w FROM uw),
              (VALUES ('new'), ('retained'), ('returned'), ('gone')) s(status))
SELECT g.week_start, g.status, CAST(count(e.status) AS BIGINT) AS users
FROM grid g LEFT JOIN ev e ON g.week_start = e.week_start AND g.status = e.status
GROUP BY g.week_start, g.status
"""

ROLLING_AUDIENCE_SQL = CLEAN_LOGS_SQL + """,
f AS (SELECT DISTINCT event_date, user_id FROM clean_feed),
m AS (SELECT DISTINCT event_date, user_id FROM clean_messages),
u AS (SELECT 'feed' AS service, * FROM f UNION ALL SELECT 'messenger', * FROM m
      UNION ALL SELECT 'app', * FROM (SELECT * FROM f UNION SELECT * FROM m)),
d AS (SELECT CAST(unnest(range((SELECT min(event_date) FROM u), (SELECT max(event_date) FROM u) + INTERVAL 1 DAY,
                               INTERVAL 1 DAY)) AS DATE) AS event_date),
c AS (SELECT s.service, d.event_date,
             count(DISTINCT u.user_id) FILTER (WHERE u.event_date = d.event_date) AS dau,
             count(DISTINCT u.user_id) FILTER (WHERE u.event_date > d.event_date - 7) AS wau,
             count(DISTINCT u.user_id) AS mau
      FROM d CROSS JOIN (VALUES ('feed'), ('messenger'), ('app')) s(service)
      LEFT JOIN u ON u.service = s.service AND u.event_date <= d.event_date AND u.event_date > d.event_date - 30
      GROUP BY ALL)
SELECT service, event_date, dau, wau, mau, dau / nullif(mau, 0) AS stickiness FROM c
"""
