"""Pure-Python reference implementation of the report rules over in-memory store tables."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq

from storepulse.functions.clock import instant
from tests.building import at

CHICAGO = "America/Chicago"
IANA_TIMEZONES = available_timezones()
PERIODS = {
    "week": (at("2023-01-15"), at("2023-01-26", microseconds=-1)),
    "day": (at("2023-01-22"), at("2023-01-23", microseconds=-1)),
    "hour": (at("2023-01-25 06:00"), at("2023-01-25 07:00")),
}


class Match(NamedTuple):
    store: int
    status: str | None
    time: datetime
    zone: str
    local: datetime


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    rows = map(
        dict.values, pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    )
    return [
        tuple(instant(v) if isinstance(v, datetime) else v for v in row) for row in rows
    ]


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_valid_time(text: str | None) -> bool:
    return bool(text and re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", text))


def filter_time_range(rows: Iterable[tuple], start: datetime, end: datetime) -> list:
    """Return the polls or matches with a timestamp from ``start`` to ``end``, inclusive."""
    return [row for row in rows if row[2] and start <= row[2] <= end]


def count_statuses(matches: Iterable[Match]) -> tuple[int, int]:
    statuses = [match.status for match in matches]
    return statuses.count("active"), statuses.count("inactive")


class ReferenceStores:
    def __init__(self, data_dir: str) -> None:
        self.polls = read_rows(data_dir, "store_status")
        self.feed = read_rows(data_dir, "status_feed")
        self.polls_of, self.shifts_of, self.zone_rows_of = (
            group_by_key(set(read_rows(data_dir, table_name)), lambda row: row[0])
            for table_name in ("store_status", "menu_hours", "store_timezone")
        )
        self.stores = {*self.polls_of, *self.shifts_of, *self.zone_rows_of} - {None}
        self.matches = self.match(self.polls)
        self.timelines = {
            s: timeline for s in self.stores if (timeline := self._timeline(s))
        }

    def zones(self, store_id: int, legacy: bool = False) -> list[str]:
        raw_zones = [zone for _, zone in self.zone_rows_of[store_id]] or (
            [] if legacy else [None]
        )
        resolved_zones = [
            ("UTC" if legacy else CHICAGO) if zone is None else zone
            for zone in raw_zones
        ]
        return [zone for zone in resolved_zones if zone in IANA_TIMEZONES]

    def home_zone(self, store_id: int) -> str:
        return min(
            (zone for _, zone in self.zone_rows_of[store_id] if zone in IANA_TIMEZONES),
            default=CHICAGO,
        )

    def match(self, polls: Iterable[tuple], legacy: bool = False) -> list[Match]:
        matches = []
        for store_id, status, timestamp in set(polls):
            for zone in (
                self.zones(store_id, legacy)
                if store_id is not None and timestamp
                else ()
            ):
                local_time = timestamp.astimezone(ZoneInfo(zone))
                for _, day, start, end in self.shifts_of[store_id]:
                    end = start if legacy else end
                    if (
                        day == local_time.weekday()
                        and is_valid_time(start)
                        and is_valid_time(end)
                    ):
                        if start <= f"{local_time.hour:02d}:00:00" <= end:
                            matches.append(
                                Match(store_id, status, timestamp, zone, local_time)
                            )
        return matches

    def _timeline(self, store_id: int) -> list[tuple[datetime, bool]]:
        """Return the store's sorted ``(timestamp, is_active)`` pairs, one per timestamp."""
        polls = (poll for poll in self.polls_of[store_id] if poll[2])
        observations = [
            (timestamp, s == "active")
            for _, s, timestamp in polls
            if s in ("active", "inactive")
        ]
        return list(dict(sorted(observations)).items())
