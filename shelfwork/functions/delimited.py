"""Column expressions for splitting delimited lines into fields.

Spark's CSV reader is too permissive for these loads: it accepts malformed quoting and thousands
separators, and does not report the field count per line. Lines are therefore split with expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.text import blank_to_null


def split_plain(line: Column, delimiter: str) -> Column:
    """Split on every delimiter, treating quotes as literal characters."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return F.split(line, re.escape(delimiter), -1)


def split_csv(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Split a line of optionally quoted fields, unescaping doubled quotes. Return null if the quoting is malformed."""
    sep_re, quote_re, open_quoted_re = _build_patterns(delimiter, quote)
    field_re = f"(?>{open_quoted_re}{quote_re}|[^{quote_re}{sep_re}]*+)"
    fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(f"{sep_re}({field_re})")
    )
    unquoted = F.transform(fields, lambda field: _unquote(field, quote))
    is_well_formed = line.rlike(rf"\A{field_re}(?:{sep_re}{field_re})*+\z")
    return F.when(~line.contains(quote), split_plain(line, delimiter)).when(
        is_well_formed, unquoted
    )


def split_record(record: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Split a full record using spreadsheet rules: only a field's leading quote opens quoting; others are literal."""
    sep_re, quote_re, open_quoted_re = _build_patterns(delimiter, quote)
    field_re = f"(?:{open_quoted_re}{quote_re})?+[^{sep_re}]*+"
    fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(f"{sep_re}({field_re})")
    )

    def parse_field(field: Column) -> Column:
        quoted_prefix = F.regexp_extract(field, rf"\A{open_quoted_re}{quote_re}", 0)
        return F.concat(
            _unquote(quoted_prefix, quote), F.substr(field, F.length(quoted_prefix) + 1)
        )

    return F.when(record.contains(quote), F.transform(fields, parse_field)).otherwise(
        split_plain(record, delimiter)
    )


def ends_inside_quotes(
    line: Column, starts_quoted: bool, delimiter: str = ",", quote: str = '"'
) -> Column:
    """Check whether a line ends inside a quoted field, using the same rules as `split_record`."""
    sep_re, quote_re, open_quoted_re = _build_patterns(delimiter, quote)
    text = F.concat(F.lit(quote), line) if starts_quoted else line
    is_unclosed = text.rlike(
        rf"\A(?:(?:{open_quoted_re}{quote_re}|(?!{quote_re}))[^{sep_re}]*+{sep_re})*+{open_quoted_re}\z"
    )
    return F.when(line.contains(quote), is_unclosed).otherwise(starts_quoted)


def get_field_by_index(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return blank_to_null(F.get(fields, index))


def get_field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Return the field for the first header column matching `name`, or null if it is missing or empty."""
    return get_field_by_index(fields, (F.array_position(header, name) - 1).cast("int"))


def _build_patterns(delimiter: str, quote: str) -> tuple[str, str, str]:
    """Return regex patterns for the delimiter, the quote, and a quoted field without its closing quote."""
    if len(delimiter) != 1 or len(quote) != 1 or delimiter == quote:
        raise ValueError(
            "with quoting, the delimiter and the quote are two different single characters"
        )
    sep_re, quote_re = (
        f"\\x{{{ord(character):x}}}" for character in (delimiter, quote)
    )
    return sep_re, quote_re, f"{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+"


def _unquote(field: Column, quote: str) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith(quote), F.replace(inner, F.lit(quote * 2), F.lit(quote))
    ).otherwise(field)
