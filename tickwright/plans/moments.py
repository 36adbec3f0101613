"""Default timestamps and dates for time-dependent queries, overridable through query arguments."""

from __future__ import annotations

from datetime import date, datetime

DASHBOARD_NOW = datetime.fromisoformat("2026-01-01T00:15:00+00:00")
SERVING_COPIED_AT = datetime.fromisoformat("2026-01-01T00:22:30+00:00")
SECOND_APPEND_FROM = datetime.fromisoformat("2026-01-01T00:30:00+00:00")
RESTORE_POINT = datetime.fromisoformat("2026-01-01T12:01:20+00:00")
TRAINING_CUTOFF = datetime.fromisoformat("2026-01-01T11:00:00+00:00")
RESTART_AT = datetime.fromisoformat("2026-01-01T00:02:30+00:00")
DELIVERY_CUTOFFS = (
    datetime.fromisoformat("2025-12-31T23:57:30+00:00"),
    datetime.fromisoformat("2026-01-01T00:02:30+00:00"),
    datetime.fromisoformat("2026-01-01T00:07:30+00:00"),
)
BACKFILL_FIRST_DAY = date(2025, 12, 31)
BACKFILL_LAST_DAY = date(2026, 1, 1)
