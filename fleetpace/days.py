"""Helpers for parsing, validating and batching the service days passed to jobs."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

DAY_IN_NAME_PATTERN = r"(?<!\d)\d{8}(?!\d)"


def _format_day(day: date) -> str:
    return day.isoformat().replace("-", "")


def require_days(days: Iterable[str]) -> list[str]:
    """Sort and deduplicate days. Raises ``ValueError`` if there are none or any is not a valid ``yyyyMMdd`` date."""
    unique_days = sorted({days} if isinstance(days, str) else set(days))
    if not unique_days:
        raise ValueError("give at least one day, as yyyyMMdd")
    for day in unique_days:
        if _format_day(date.fromisoformat(day)) != day:
            raise ValueError(f"{day!r} is not written as yyyyMMdd")
    return unique_days


def day_in_name(path: str) -> str:
    """Extract the day from a file or folder name. Raises ``ValueError`` unless the name contains exactly one."""
    matches = re.findall(DAY_IN_NAME_PATTERN, path.rstrip("/").rpartition("/")[2])
    if len(matches) != 1:
        raise ValueError(f"the name of {path} must hold one day, as yyyyMMdd")
    return require_days(matches)[0]


def batch_days(days: list[str], size: int = 10) -> list[list[str]]:
    """Split a backfill into batches to avoid small files, since each task writes one file per day in its batch."""
    return [days[start : start + size] for start in range(0, len(days), size)]


def to_local_time(now: datetime, zone: str) -> datetime:
    """Convert a datetime to naive local time in ``zone``. Naive inputs are assumed to be local already."""
    return now.astimezone(ZoneInfo(zone)).replace(tzinfo=None) if now.tzinfo else now


def previous_day(now: datetime, zone: str) -> str:
    """Return the previous calendar day in ``zone``. Subtracting 24 hours can be wrong after a DST transition."""
    return _format_day(to_local_time(now, zone).date() - timedelta(days=1))
