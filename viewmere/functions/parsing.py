"""Parse strings from source files into typed values. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from viewmere.functions.sql import literal

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# These patterns are stricter than Spark's casts, which accept '12d' as a number and '2024' as a timestamp.
_NUMBER_PATTERN = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,9})?"
_US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"trim({text}) RLIKE r'\A{pattern}\z'"


def _parse_number_sql(text: str) -> str:
    return f"CASE WHEN {_full_match_sql(text, _NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END"


def nullify_tokens_sql(text: str) -> str:
    """Build SQL that replaces ``text`` with null if it exactly matches one of the :data:`NULL_TOKENS`."""
    return f"IF({text} IN ({', '.join(map(literal, NULL_TOKENS))}), NULL, {text})"


def parse_number(text: str) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return expr(_parse_number_sql(text))


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse a whole number in integer, decimal or scientific notation: ``2001``, ``2001.0`` or ``2.001e3``."""
    digits_only = _full_match_sql(text, r"[+-]?[0-9]++")
    number = _parse_number_sql(text)
    return expr(
        f"CASE WHEN {digits_only} THEN try_cast({text} AS {data_type}) "
        f"WHEN {number} % 1 = 0 THEN try_cast(try_cast({text} AS DOUBLE) AS {data_type}) END"
    )


def parse_bit(text: str) -> Column:
    """Parse a number equal to 0 or 1 as an integer."""
    return expr(f"CASE {_parse_number_sql(text)} WHEN 0 THEN 0 WHEN 1 THEN 1 END")


def parse_boolean(text: str) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive), or a number equal to 1 or 0, as a boolean."""
    from_number = (
        f"CASE {_parse_number_sql(text)} WHEN 1 THEN true WHEN 0 THEN false END"
    )
    return expr(
        f"IF({_full_match_sql(text, '(?i:true|false)')}, try_cast({text} AS BOOLEAN), {from_number})"
    )


def parse_timestamp(text: str, fractional_seconds: bool = False) -> Column:
    """Parse ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``yyyy-MM-dd HH:mm:ss`` (space or ``T``) as a ``TIMESTAMP_NTZ``."""
    iso_pattern = f"{_ISO_DATE_PATTERN}({_TIME_PATTERN}{_FRACTION_PATTERN if fractional_seconds else ''})?"
    return expr(
        f"try_cast(CASE WHEN {_full_match_sql(text, '(?!0000)' + iso_pattern)} THEN trim({text}) "
        f"WHEN {_full_match_sql(text, _US_DATE_PATTERN + '(?<!0000)')} THEN regexp_replace({text}, r'{_US_DATE_PATTERN}', '$3-$1-$2') "
        "END AS TIMESTAMP_NTZ)"
    )


def parse_as(text: str, data_type: str, fractional_seconds: bool = False) -> Column:
    """Parse ``text`` as the Spark type named by ``data_type``."""
    match data_type:
        case "string":
            return expr(text)
        case "double":
            return parse_number(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "boolean":
            return parse_boolean(text)
        case "timestamp_ntz":
            return parse_timestamp(text, fractional_seconds)
        case "date":
            return parse_timestamp(text, fractional_seconds).cast("date")
    raise ValueError(f"Cannot read text as {data_type}")
