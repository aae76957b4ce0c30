"""Strict parsing, validation and casting of CSV fields in landing files.

Spark's built-in conversions are too lenient for a warehouse load: they trim whitespace, drop
thousands separators and extra decimal places, and complete partial dates. Here a value is cast
only if it matches the regex for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for each type.
_INTEGER = r"-?\d+"
_MONEY = r"-?\d{1,10}(\.\d{1,2})?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_MONTH_FIRST_DATE = r"(\d\d)/(\d\d)/(?!0000)(\d{4})"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal(12,2)": _MONEY,
    "timestamp_ntz": DATE_PATTERN + _TIME,
    "date": f"{DATE_PATTERN}({_TIME})?",
}

# One RFC 4180 field. Possessive quantifiers match in linear time and avoid stack overflows on
# long values.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def cast_field_sql(field: str, sql_type: str) -> str:
    """Return SQL that casts `field` to `sql_type`, yielding null if it is null or malformed."""
    if sql_type == "string":
        return field
    when_clauses = rf"WHEN {field} RLIKE r'^{_TYPE_PATTERNS[sql_type]}\z' THEN {field}"
    if sql_type == "date":
        when_clauses += (
            rf" WHEN {field} RLIKE r'^{_MONTH_FIRST_DATE}\z'"
            f" THEN regexp_replace({field}, r'{_MONTH_FIRST_DATE}', '$3-$1-$2')"
        )
    return f"try_cast(CASE {when_clauses} END AS {sql_type})"


def split_record(record_col: str) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if quoting is malformed."""
    text = F.col(record_col)
    is_plain = ~(text.contains('"') | text.contains("\r") | text.contains("\n"))
    is_well_formed = text.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(is_plain, F.split(text, ",")).when(is_well_formed, fields)


def unquote_field_sql(field: str) -> str:
    """Return SQL that unquotes a `split_record` field. Empty fields, quoted or not, become null."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return (
        f"""CASE WHEN {field} IN ('', '""') THEN NULL"""
        f""" WHEN startswith({field}, '"') THEN replace({inner}, '""', '"') ELSE {field} END"""
    )
