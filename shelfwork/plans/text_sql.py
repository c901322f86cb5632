"""DuckDB SQL fragments for parsing staged lines, shared by the other `*_sql` modules."""

_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",]*)"""

INTEGER_PATTERN = "'-?[0-9]{1,18}'"
AMOUNT_PATTERN = r"'-?[0-9]{1,16}(\.[0-9]{1,2})?'"

CSV_LINES = f"""
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)
    ] END AS fields
    FROM staged_lines
"""
