"""Thresholds and labels of the weekly run.

All rules read their thresholds from one frozen ``Settings`` object, so a
team can run the same analyses with other targets without touching code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Thresholds of the weekly exception rules.

    stockout_days / low_stock_days: days of supply at or below which a product
        is a stockout risk or low on stock.
    late_days: a delivered purchase order more days late than this is listed
        as late.
    on_time_target: vendors with an on-time rate below this percentage are
        flagged.
    fill_target: products with a fill rate below this percentage are flagged.
    top_late: number of late orders the report shows.
    grace_days: a delivery counts as late on the scorecard when it is more
        than this many days late.
    report_date: the date printed on the report and used for overdue checks.
    """

    stockout_days: float = 14.0
    low_stock_days: float = 21.0
    late_days: int = 3
    on_time_target: float = 85.0
    fill_target: float = 90.0
    top_late: int = 8
    grace_days: int = 0
    report_date: _dt.date = _dt.date(2026, 4, 16)
    prepared_by: str = "the planning team"


DEFAULT_SETTINGS = Settings()
