"""Names and abbreviations from the IANA time zone database.

Spark can convert timestamps to any zone, but can only format the session zone's abbreviation. The few
abbreviations for each zone in use are therefore looked up here and joined to readings on zone and UTC offset.
"""

from __future__ import annotations

import zoneinfo
from bisect import bisect_left
from collections import defaultdict
from datetime import datetime, timezone
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, lit, split

from skyledger.functions.columns import lookup

# IANA zone names that Java doesn't support, mapped to equivalent zones.
_JAVA_ZONE_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}

_UNBOUNDED_SECONDS = 1 << 62
_PROBE_TIMESTAMPS = range(
    int(datetime(1840, 1, 1, tzinfo=timezone.utc).timestamp()),
    int(datetime(2050, 1, 1, tzinfo=timezone.utc).timestamp()),
    14 * 86_400,
)


class ZoneAbbreviation(NamedTuple):
    """A zone's abbreviation for one UTC offset, with its validity interval. All numeric fields are in seconds."""

    utc_offset: int
    used_from: int
    used_until: int
    abbreviation: str


@cache
def iana_zones() -> frozenset[str]:
    return frozenset(zoneinfo.available_timezones() - {"localtime"})


def is_iana_zone(zone_name: Column) -> Column:
    return array_contains(split(lit(" ".join(sorted(iana_zones()))), " "), zone_name)


def to_java_zone_id(zone_name: Column) -> Column:
    """Map an IANA zone name to the Java zone id accepted by Spark's time zone functions."""
    return coalesce(lookup(zone_name, _JAVA_ZONE_ALIASES), zone_name)


@cache
def abbreviations(zone_name: str) -> tuple[ZoneAbbreviation, ...]:
    """Return a zone's abbreviations. For each offset, the validity intervals cover all time without overlapping."""
    zone = zoneinfo.ZoneInfo(zone_name)

    def get_offset_and_name(timestamp: int) -> tuple[int, str]:
        local_time = datetime.fromtimestamp(timestamp, zone)
        return int(local_time.utcoffset().total_seconds()), local_time.tzname()

    def find_transition(probe_ts: int) -> int:
        candidates = range(probe_ts - _PROBE_TIMESTAMPS.step, probe_ts + 1)
        return candidates[
            bisect_left(
                candidates,
                True,
                key=lambda ts: get_offset_and_name(ts) == get_offset_and_name(probe_ts),
            )
        ]

    entries_by_offset: dict[int, list[ZoneAbbreviation]] = defaultdict(list)
    for probe_ts in _PROBE_TIMESTAMPS:
        offset, name = get_offset_and_name(probe_ts)
        entries = entries_by_offset[offset]
        if not entries:
            entries.append(
                ZoneAbbreviation(offset, -_UNBOUNDED_SECONDS, _UNBOUNDED_SECONDS, name)
            )
        elif entries[-1].abbreviation != name:
            transition_ts = find_transition(probe_ts)
            entries[-1] = entries[-1]._replace(used_until=transition_ts)
            entries.append(
                ZoneAbbreviation(offset, transition_ts, _UNBOUNDED_SECONDS, name)
            )
    return tuple(entry for entries in entries_by_offset.values() for entry in entries)
