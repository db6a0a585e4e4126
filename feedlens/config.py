"""Product-wide settings: the accepted log period and names of the tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LogPeriod:
    """Half-open interval [start, end) of event times the logs are accepted for.

    Rows outside it carry clock errors (for example 1970 or years ahead) and are
    quarantined by validation.
    """

    start: str = "2025-10-27 00:00:00"
    end: str = "2026-02-16 00:00:00"

    @property
    def first_date(self) -> str:
        return self.start[:10]

    @property
    def last_date(self) -> str:
        """Last whole day of the period (the day before `end`)."""
        import datetime as _dt

        end = _dt.date.fromisoformat(self.end[:10])
        return (end - _dt.timedelta(days=1)).isoformat()


DEFAULT_PERIOD = LogPeriod()

FEED = "feed_actions"
MESSAGES = "message_actions"
POSTS = "posts"
CAMPAIGNS = "campaigns"
EXPERIMENTS = "experiments"
