"""Release-date parsing: an ordered list of accepted text forms, everything else null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_MONTH_DAY_YEAR = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") ([0-9]{1,2}), ([0-9]{4})\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _month_number(name: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None))
    for i, m in enumerate(MONTH_ABBREVIATIONS, start=1):
        expr = expr.when(name == m, F.lit(i))
    return expr


def parse_release_date(text: Column) -> Column:
    """Parse "Mon d, yyyy" (day may be zero-padded), then "yyyy-mm-dd"; else null.

    A text that matches a form but names no real day ("Feb 30, 2020") is null.
    """
    month = _month_number(F.regexp_extract(text, _MONTH_DAY_YEAR, 1))
    day = F.regexp_extract(text, _MONTH_DAY_YEAR, 2)
    year = F.regexp_extract(text, _MONTH_DAY_YEAR, 3)
    iso_from_parts = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return (
        F.when(text.rlike(_MONTH_DAY_YEAR), F.try_to_date(iso_from_parts, "yyyy-MM-dd"))
        .when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    )
