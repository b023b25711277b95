"""Calendar fields that are independent of the system locale and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc, weekday

# English weekday names in calendar order.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def weekday_name(day: Column | str) -> Column:
    """Return the lowercase English weekday name."""
    return lit(list(WEEKDAYS))[weekday(day)]


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday number: 1 for Monday to 7 for Sunday."""
    return weekday(day) + 1


def weekday_alphabetical_index(day: Column | str) -> Column:
    """Return the weekday's index in alphabetical order: 0 for Friday to 6 for Wednesday."""
    return lit([sorted(WEEKDAYS).index(name) for name in WEEKDAYS])[weekday(day)]


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")
