"""Timestamp parsing and bucketing. Date arithmetic uses UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# The feed's timestamp format, e.g. "Tue Mar 04 18:22:05 -0500 2025".
_FEED_TIME_PATTERN = (
    r"\A[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4})\z"
)
_FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_feed_time(text: Column) -> Column:
    """Parse a feed timestamp, ignoring the weekday. Other formats and invalid dates return null."""
    return try_to_timestamp(
        regexp_extract(text, _FEED_TIME_PATTERN, 1), lit(_FEED_TIME_FORMAT)
    )


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(timestamp), "week")
