"""Validation of job parameters: snapshot days, date ranges and instances.

Parameters are checked on the driver before any data is read, so a bad value
fails the job immediately instead of producing an empty result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

# The four catalog instances.
INSTANCES = ("GLOBAL", "PHYS01", "PHYS02", "PHYS03")

DEFAULT_DAY = "20170228"
DEFAULT_INSTANCE = "GLOBAL"


def parse_day(day: str | int | _dt.date = DEFAULT_DAY) -> _dt.date:
    """Turn a ``YYYYMMDD`` string into a date; raise ``ValueError`` otherwise.
    A date passes through unchanged."""
    if isinstance(day, _dt.date):
        return day
    text = str(day)
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"date must be YYYYMMDD, got {day!r}")
    try:
        return _dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {day!r}") from exc


def parse_range(first: str | int, last: str | int) -> tuple[_dt.date, _dt.date]:
    """Parse an inclusive ``YYYYMMDD`` range; a reversed range is an error."""
    lo, hi = parse_day(first), parse_day(last)
    if lo > hi:
        raise ValueError(f"date range is reversed: {first} > {last}")
    return lo, hi


def day_text(day: _dt.date) -> str:
    return day.strftime("%Y%m%d")


def normalize_instance(instance: str = DEFAULT_INSTANCE) -> str:
    """Upper-case an instance name and check it against the known instances."""
    if not isinstance(instance, str):
        raise ValueError(f"instance must be a string, got {instance!r}")
    name = instance.upper()
    if name not in INSTANCES:
        raise ValueError(f"unknown instance {instance!r}; expected one of {INSTANCES}")
    return name


def normalize_instances(instances: Iterable[str] | None = None) -> list[str]:
    """Normalize a set of instances; ``None`` means all four."""
    if instances is None:
        return list(INSTANCES)
    if isinstance(instances, str):
        instances = [instances]
    names = sorted({normalize_instance(i) for i in instances})
    if not names:
        raise ValueError("at least one instance is required")
    return names
