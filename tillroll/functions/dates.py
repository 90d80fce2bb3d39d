"""Date and time expressions for TIMESTAMP_NTZ values. String arguments are column names."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard's weekday labels, from Sunday (1) to Saturday (7).
FRENCH_WEEKDAYS = (
    "Dimanche",
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TEN_THOUSAND_YEARS_MICROS = timedelta(days=3_652_425) // timedelta(microseconds=1)


def calendar_fields(timestamp_col: str) -> dict[str, Column]:
    """Return hour, weekday (1 = Sunday, 7 = Saturday), month and year, keyed by output column name."""
    return {
        "hour_of_day": F.hour(timestamp_col),
        "day_of_week": F.dayofweek(timestamp_col),
        "sale_month": F.month(timestamp_col),
        "sale_year": F.year(timestamp_col),
    }


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(F.to_date(timestamp_col), "week")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"CAST(date({timestamp_col}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp_col}))"
    )


def month_index(date_col: str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.expr(f"year({date_col}) * 12 + month({date_col})")


def first_of_month(year_col: str, month_col: str) -> Column:
    """Return the first day of the month, or null unless the year is 1-9999 and the month is 1-12."""
    is_valid = f"{year_col} BETWEEN 1 AND 9999 AND {month_col} BETWEEN 1 AND 12"
    return F.expr(
        f"CASE WHEN {is_valid} THEN make_date({year_col}, {month_col}, 1) END"
    )


def explode_date_range(start_col: str, end_col: str) -> Column:
    """Generate one row per date from `start_col` to `end_col`, inclusive."""
    day_offsets = f"sequence(0, datediff({end_col}, {start_col}))"
    return F.expr(
        f"explode(transform({day_offsets}, step -> date_add({start_col}, step)))"
    )


def french_weekday(weekday_col: str) -> Column:
    """Return the French label for weekdays 1-7, or null for any other value."""
    cases = " ".join(
        f"WHEN {number} THEN '{label}'"
        for number, label in enumerate(FRENCH_WEEKDAYS, 1)
    )
    return F.expr(f"CASE {weekday_col} {cases} END")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to microseconds since the Unix epoch."""
    return F.expr(
        f"bigint(CAST({timestamp_col} - {_EPOCH} AS DECIMAL(20, 6)) * 1000000)"
    )


def event_time(micros: Column) -> Column:
    """Convert `epoch_micros` output to an event timestamp for watermarking.

    Watermarks start at the Unix epoch and drop events at or before it, so shift forward by 10,000 years.
    """
    return F.timestamp_micros(micros + _TEN_THOUSAND_YEARS_MICROS)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp_col})"
    )


def utc_now() -> Column:
    """Return the start time of the current query in UTC."""
    return to_utc_ntz("current_timestamp()")
