"""The risk that a recently active user leaves, learned from users who were in the same position before.

A user's position on a date is how long ago they last acted and on how many of
the last 28 days. Both are small whole numbers, so the users behind each model
collapse to at most a few hundred counted rows before the fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 14  # days: who acted in the last SPAN is scored, who stays away for the next SPAN has left
HABIT_DAYS = 28
PAST_CUTOFFS = 4

# What the risk depends on, as SQL over a position's columns.
FEATURES = {"away": "double(recency)", "log_away": "ln(recency)", "log_days": "ln(days)"}


def user_dates(active_days: DataFrame) -> DataFrame:
    """One row per user with the set of dates they acted on, which the calendar bounds."""
    return active_days.groupBy("user_id").agg(F.collect_set("event_date").alias("dates"))


def positions(dates: DataFrame, cutoffs: list[tuple[str, dt.date, int]]) -> DataFrame:
    """Each user's position at every cutoff (part, date, steps back) soon after their last action, and whether they then left.

    `recency` is the days since their last action, `days` their active days of the last 28.
    """
    listed = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(cutoff).alias("cutoff"), F.lit(back).alias("back"))
                       for part, cutoff, back in cutoffs])
    day, cutoff = F.col("dates"), F.col("cutoff")
    between = lambda start, end: F.filter(day, lambda d: (d >= F.date_add(cutoff, start)) & (d < F.date_add(cutoff, end)))
    at = dates.select("*", F.inline(listed)).select(
        "part", "cutoff", "back", "user_id", F.datediff(cutoff, F.array_max(between(-SPAN, 0))).alias("recency"),
        F.size(between(-HABIT_DAYS, 0)).alias("days"), (F.size(between(0, SPAN)) == 0).alias("gone"))
    return at.where(F.col("recency").isNotNull())


def _fitted_risk(examples: DataFrame) -> Column:
    """The logistic regression of `gone` on the positions, as an expression over their columns.

    `examples` holds counted positions. One user who left and one who stayed are
    added to them, so that a young log without either still gives a risk.
    """
    prior = examples.sparkSession.createDataFrame([(7, 4, True, 1), (7, 4, False, 1)],
                                                  "recency int, days int, gone boolean, users long")
    # One sorted partition, so that sums and with them the fit repeat exactly.
    rows = (examples.select(*prior.columns).unionByName(prior).repartition(1)
            .sortWithinPartitions("recency", "days", "gone", "users")
            .select(F.col("gone").cast("double").alias("label"), F.col("users").cast("double").alias("weight"),
                    *[F.expr(text).alias(name) for name, text in FEATURES.items()]))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(vectors)
    score = F.lit(float(model.intercept))
    for weight, text in zip(model.coefficients.toArray(), FEATURES.values()):
        score = score + F.lit(float(weight)) * F.expr(text)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def churn_risk(dates: DataFrame, parts: dict[str, str], known_before: str) -> DataFrame:
    """The risk of staying away for 14 days from each part's cutoff date, for users of the 14 days before it.

    A part learns from the same users' earlier positions, at four cutoffs two weeks
    apart, all of whose outcomes were known at its own cutoff. `gone` tells what
    happened, and is null where the log ends (`known_before`) too early to tell.
    """
    cutoffs = [(part, dt.date.fromisoformat(end) - dt.timedelta(days=SPAN * k), k)
               for part, end in parts.items() for k in range(PAST_CUTOFFS + 1)]
    at = positions(dates, cutoffs)
    examples = (at.where("back > 0").groupBy("part", "recency", "days", "gone").agg(F.count(F.lit(1)).alias("users"))
                .checkpoint(eager=True))
    risk = F.lit(None).cast("double")
    for part in parts:
        risk = F.when(F.col("part") == part, _fitted_risk(examples.where(F.col("part") == part))).otherwise(risk)
    told = F.date_add("cutoff", SPAN) <= F.lit(known_before).cast("date")
    return at.where("back = 0").select("part", "user_id", risk.alias("risk"), F.when(told, F.col("gone")).alias("gone"))
