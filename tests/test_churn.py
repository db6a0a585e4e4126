"""The risk of leaving: known outcomes, what it may learn from, and how well it tells users apart."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from feedlens.operators import churn
from feedlens.plans import queries as q
from tests.conftest import duck

PARTS = {"holdout": "2026-01-05", "current": "2026-01-19"}


def _risks(spark, rows) -> pd.DataFrame:
    days = spark.createDataFrame(rows, "user_id long, event_date date")
    found = churn.churn_risk(churn.user_dates(days), PARTS, known_before="2026-01-19").toPandas()
    return found.set_index(["part", "user_id"]).sort_index()


def _made_up_days() -> list[tuple[int, dt.date]]:
    """Thirty users act daily, thirty stop for good one after the other."""
    first = dt.date(2025, 11, 1)
    length = lambda user: 79 if user < 30 else 2 * (user - 29) + 10
    return [(user, first + dt.timedelta(days=d)) for user in range(60) for d in range(length(user))]


def test_users_who_stopped_have_the_higher_risk(spark):
    found = _risks(spark, _made_up_days())
    holdout = found.loc["holdout"]
    # The cutoff is day 65: users 50 to 56 stopped in the two weeks before it, 57 to 59 act on days after it or up to it.
    assert holdout.index.tolist() == [*range(30), *range(50, 60)]
    assert holdout["gone"].sum() == sum(2 * (user - 29) + 10 <= 65 for user in range(50, 60))
    assert holdout.loc[50, "risk"] > 0.5 > holdout.loc[0, "risk"]
    assert found.loc["current", "gone"].isna().all()


def test_later_rows_change_no_risk(spark):
    rows = _made_up_days()
    cutoff = dt.date(2026, 1, 5)
    changed = [r for r in rows if r[1] < cutoff] + [(user, cutoff + dt.timedelta(days=3)) for user in range(40, 90)]
    before, after = _risks(spark, rows).loc["holdout"], _risks(spark, changed).loc["holdout"]
    assert before["risk"].to_dict() == after["risk"].to_dict()
    assert before["gone"].to_dict() != after["gone"].to_dict()


def test_logs_without_history_or_rows(spark):
    assert _risks(spark, []).empty
    only = _risks(spark, [(1, dt.date(2026, 1, 18))])
    assert only.index.tolist() == [("current", 1)] and 0 < only["risk"].iloc[0] < 1


def test_held_out_users_are_told_apart(spark, sf01):
    found = q.churn_risk(spark, sf01).toPandas()
    assert not found.duplicated(["part", "user_id"]).any() and found["risk"].between(0, 1).all()
    holdout = found[found["part"] == "holdout"]
    acted = duck(sf01).execute("""
        WITH a AS (SELECT user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
                   UNION ALL SELECT user_id, ts FROM message_actions WHERE receiver_id IS NOT NULL)
        SELECT user_id, coalesce(bool_or(ts >= TIMESTAMP '2026-02-02' AND ts < TIMESTAMP '2026-02-16'), false) AS back
        FROM a WHERE user_id IS NOT NULL GROUP BY user_id
        HAVING bool_or(ts >= TIMESTAMP '2026-01-19' AND ts < TIMESTAMP '2026-02-02')""").df()
    assert dict(zip(holdout["user_id"], holdout["gone"])) == dict(zip(acted["user_id"], ~acted["back"]))
    gone = holdout["gone"].astype(bool)
    ranks = holdout["risk"].rank()
    pairs_right = (ranks[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / (gone.sum() * (~gone).sum())
    assert pairs_right > 0.85
    assert abs(holdout["risk"].mean() - gone.mean()) < 0.1
