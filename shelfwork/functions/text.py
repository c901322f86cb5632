"""String matching and strict parsing of manually entered values. Invalid values become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
)

AMOUNT_TYPE = DecimalType(18, 2)
_INNER_CAPITAL = r"(?<!\A)(?=[A-Z])"


def ascii_ilike(text: Column, pattern: str) -> Column:
    """Match a pattern with `%` wildcards. Unlike `ilike`, this is case-insensitive for ASCII letters only."""
    prefix, *rest = (re.escape(part) for part in pattern.split("%"))
    middle = "".join(f"(?>.*?{part})" for part in rest[:-1])
    suffix = f".*{rest[-1]}" if rest else ""
    return text.rlike(rf"(?is)\A{prefix}{middle}{suffix}\z")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def parse_integer(text: Column, data_type: IntegralType = LongType()) -> Column:
    """Parse an integer of 1 to 18 digits with an optional minus sign."""
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast(data_type))


def parse_amount(text: Column, data_type: DecimalType = AMOUNT_TYPE) -> Column:
    """Parse a plain decimal number that fits `data_type` without rounding."""
    integer_pattern = f"[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
    fraction_pattern = rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
    return F.when(
        text.rlike(rf"\A-?{integer_pattern}{fraction_pattern}\z"),
        text.try_cast(data_type),
    )


def parse_date(text: Column, *, padded: bool = True) -> Column:
    """Parse a valid year-month-day date (year 1 or later); `padded` requires two-digit months and days."""
    digits = "[0-9]{2}" if padded else "[0-9]{1,2}"
    return F.when(
        text.rlike(rf"\A(?!0000)[0-9]{{4}}-{digits}-{digits}\z"), text.try_cast("date")
    )


def parse_month_first_date(text: Column) -> Column:
    """Parse a valid month/day/year date, the format used by the worklist."""
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given data type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_amount(text, data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return text.try_cast(data_type)


def snake_case(name: Column) -> Column:
    """Convert `ClientId` and `Client_Id` to `client_id`. Acronyms are split: `ClientID` becomes `client_i_d`."""
    return F.replace(
        F.lower(F.regexp_replace(name, _INNER_CAPITAL, "_")), F.lit("__"), F.lit("_")
    )


def snake_case_name(name: str) -> str:
    """Convert a DataFrame column name using the same rules as `snake_case`."""
    return re.sub(_INNER_CAPITAL, "_", name).lower().replace("__", "_")
