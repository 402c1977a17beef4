"""Sale date parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_DATE_FORMAT = "M/d/yyyy"

_SALE_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_DATE_PART_FUNCTIONS = {"year": F.year, "month": F.month, "day": F.day}


def parse_sale_date(text: Column, fmt: str = SALE_DATE_FORMAT) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in ``fmt``.

    The default format is rearranged into ISO order and cast. Unlike a date formatter, this does not depend
    on the session's time zone or parser policy.
    """
    if fmt != SALE_DATE_FORMAT:
        return F.try_to_date(text, fmt)
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat_ws("-", F.substring_index(text, "/", -1), month_day)
    return F.when(text.rlike(_SALE_DATE_PATTERN), iso_date.try_cast("date"))


def date_part(day: Column, part: str) -> Column:
    """Extract the ``year``, ``month`` or ``day`` from a date, aliased to that name."""
    if part not in _DATE_PART_FUNCTIONS:
        raise ValueError(
            f"part must be one of {list(_DATE_PART_FUNCTIONS)}, not {part!r}"
        )
    return _DATE_PART_FUNCTIONS[part](day).alias(part)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def months_apart(earlier: Column, later: Column) -> Column:
    """Return the number of calendar months from ``earlier`` to ``later``, ignoring the day of the month."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
