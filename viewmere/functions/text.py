"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_query(query: str) -> Column:
    """Lowercase a search query, then collapse and trim its whitespace. Return null if the result is empty."""
    return expr(
        rf"nullif(trim(regexp_replace(lower({query}), r'[ \t\r\n]+', ' ')), '')"
    )


def normalize_email(email: str) -> Column:
    """Trim and lowercase an email address. Return null if the result is empty."""
    return expr(f"nullif(lower(trim({email})), '')")


def words(text: str) -> Column:
    """Tokenize text in any script into lowercase words. Each emoji is a separate token."""
    return expr(
        rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{M}}\p{{N}}]+|\p{{So}}', 0)"
    )
