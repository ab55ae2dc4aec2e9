"""Column expressions for the text conventions of the credit dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A person id as the co-star service accepts it: lower-case "nm" and 1-12 digits.
PERSON_ID_PATTERN = r"^nm[0-9]{1,12}\z"


def int_from_text(col: Column | str) -> Column:
    """Integer value of year-like text, or null.

    Accepts an optional minus sign and digits, ignoring surrounding blanks, and
    values that fit 32 bits. '1970.5', '1e3', 'x', '' and '19 80' are null.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(r"^-?[0-9]+\z"), trimmed.try_cast("int"))


def serve_text(col: Column | str) -> Column:
    """Text as served to clients: a missing value becomes the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def servable_year(year: Column) -> Column:
    """A start year that fits the served 16-bit field, else null."""
    return F.when(year.between(0, 32767), year)


def is_person_id(col: Column) -> Column:
    """True when the text is a well-formed person id; false for null."""
    return F.coalesce(col.rlike(PERSON_ID_PATTERN), F.lit(False))


def split_ids(col: Column) -> Column:
    """A comma-joined id list as an array; null stays null."""
    return F.split(col, ",")
