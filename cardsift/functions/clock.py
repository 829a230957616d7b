"""Time features derived from a day number and a time of day encoded as an HHMMSS integer.

Invalid times such as 240000 are parsed without validation; use `is_valid_time` to detect them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod


def weekday(day_col: str = "locdt") -> Column:
    """Return the day's index in a seven-day cycle starting at day 0."""
    return pmod(col(day_col), lit(7))


def hour(time_col: str = "loctm") -> Column:
    return floor(col(time_col) / 10000).cast("int")


def minute(time_col: str = "loctm") -> Column:
    return pmod(floor(col(time_col) / 100), lit(100)).cast("int")


def second(time_col: str = "loctm") -> Column:
    return pmod(col(time_col), lit(100))


def seconds_of_day(time_col: str = "loctm") -> Column:
    return hour(time_col).cast("long") * 3600 + minute(time_col) * 60 + second(time_col)


def minutes_of_day(time_col: str = "loctm") -> Column:
    return seconds_of_day(time_col) / 60


def hours_of_day(time_col: str = "loctm") -> Column:
    return seconds_of_day(time_col) / 3600


def is_valid_time(time_col: str = "loctm") -> Column:
    return (
        hour(time_col).between(0, 23)
        & (minute(time_col) <= 59)
        & (second(time_col) <= 59)
    )


def time_parts() -> dict[str, Column]:
    """Return weekday, hour, minute and second expressions, keyed by the column names used in all derived tables."""
    return {
        "weekday": weekday(),
        "h_loctm": hour(),
        "m_loctm": minute(),
        "s_loctm": second(),
    }
