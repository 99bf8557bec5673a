"""UTC date and time expressions, independent of the session time zone. Functions take and return SQL strings."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def period_index(ts: str, seconds: int) -> str:
    """Return the index of the timestamp's tumbling window of length ``seconds``, counted from the Unix epoch."""
    period_micros = seconds * MICROS_PER_SECOND
    return f"((unix_micros({ts}) - pmod(unix_micros({ts}), {period_micros})) DIV {period_micros})"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(ts, SECONDS_PER_DAY)}))"


def utc_week_start(ts: str) -> str:
    """Return the Monday on or before the timestamp's UTC date."""
    return f"trunc({utc_date(ts)}, 'week')"


def format_utc_timestamp(ts: str) -> str:
    """Format a timestamp in UTC, truncated to whole seconds, such as ``2025-03-09 14:05:07``."""
    return f"string(timestampadd(SECOND, {period_index(ts, 1)}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def add_seconds(ts: str, seconds: int | str) -> str:
    """Add seconds to a timestamp. Unlike adding days, this is unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * {MICROS_PER_SECOND}L)"
