"""Normalization of inconsistently formatted text fields for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, upper, when

KNOWN_STATUSES = ("completed", "pending", "cancelled")


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return when(trim(text) != "", trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text. Statuses are compared in this form."""
    return lower(trimmed(text))


def classify_status(status: Column | str) -> Column:
    """Map a status to one of `KNOWN_STATUSES`, or to "other" if it is unrecognized or null."""
    return when(
        normalize_text(status).isin(*KNOWN_STATUSES), normalize_text(status)
    ).otherwise("other")


def code_key(code: Column | str) -> Column:
    """Normalize a client or product code by trimming and uppercasing it."""
    return upper(trimmed(code))


def name_key(name: Column | str) -> Column:
    """Normalize a product name by trimming, lowercasing and collapsing repeated spaces."""
    return regexp_replace(normalize_text(name), " {2,}", " ")
