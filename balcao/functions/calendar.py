"""Date helpers and timestamp parsing. Times are UTC ``timestamp_ntz``, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.expressions import create_literal_df, quoted, quoted_list

# Portuguese weekday names, starting on Sunday to match Spark's dayofweek.
WEEKDAYS = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

# An ISO date with optional time, fractional seconds and time zone. Group 1 is the local time, group 2 the UTC offset.
_ISO_TIME_PATTERN = (
    r"^\s*(\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(?:(?<!-\d\d)(?:Z|([+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)))?\s*\z"
)


def day(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def create_dates_df(spark: SparkSession, iso_dates: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one ``sale_date`` row per ISO date string."""
    return create_literal_df(spark, zip(iso_dates), "day string").selectExpr(
        "try_cast(day AS date) AS sale_date"
    )


def to_zoned_timestamp(timestamp: str) -> str:
    """Convert a UTC ``timestamp_ntz`` to a zoned timestamp, as required by watermarks and epoch arithmetic."""
    return f"timestamp_micros(({timestamp} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND)"


def is_in_period(sale_date: str, period: tuple[date, date]) -> str:
    """Check whether a date falls within an inclusive date range."""
    return f"{sale_date} BETWEEN {day(period[0])} AND {day(period[1])}"


def weekday_name(timestamp: str) -> str:
    """Return the Portuguese weekday name for a date or timestamp."""
    return f"elt(dayofweek({timestamp}), {quoted_list(WEEKDAYS)})"


def parse_utc_time(text: str) -> str:
    """Parse an ISO date or timestamp string into a UTC timestamp, or null if it is malformed.

    A plain cast would drop the offset and accept partial values such as a bare year.
    """
    local_time = f"try_cast(regexp_extract({text}, {quoted(_ISO_TIME_PATTERN)}, 1) AS timestamp_ntz)"
    offset = f"regexp_extract({text}, {quoted(_ISO_TIME_PATTERN)}, 2)"
    signed_hhmm = f"int(rpad(replace({offset}, ':', ''), 5, '0'))"
    utc_time = f"{local_time} - make_dt_interval(0, int({signed_hhmm} DIV 100), {signed_hhmm} % 100)"
    is_simple_format = f"{text} RLIKE " + quoted(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return f"if({is_simple_format}, try_cast({text} AS timestamp_ntz), {utc_time})"
