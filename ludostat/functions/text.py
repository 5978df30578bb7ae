"""Text predicates used when cleaning catalog cells and list elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing"; matched exactly, with case and without trimming.
CELL_SENTINELS = ["", "[]", "null", "N/A", "None", "NaN"]

# List elements that are junk; matched after trimming Unicode white space and lower-casing.
LIST_JUNK_TOKENS = ["", "[]", "null", "n/a", "none", "na", "nan"]

# Leading or trailing white space in the Unicode sense, plus the ASCII separator
# controls that general-purpose string stripping also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_cell_sentinel(c: Column) -> Column:
    """True when the text is exactly one of the missing-value tokens."""
    return c.isin(CELL_SENTINELS)


def is_list_junk(c: Column) -> Column:
    """True for null elements and elements that trim and lower-case to a junk token."""
    return c.isNull() | F.lower(strip_unicode(c)).isin(LIST_JUNK_TOKENS)
