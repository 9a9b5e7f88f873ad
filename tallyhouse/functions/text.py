"""Normalization of free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def folded(label: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return lower(regexp_replace(trim(label), " {2,}", " "))


def region_code(address: Column | str) -> Column:
    """Extract the two-letter uppercase region code from an address ending like ``, XB 01234``, or null if no match."""
    return nullif(regexp_extract(address, r", ([A-Z]{2}) [0-9]{5}\z", 1), lit(""))


def email_key(email: Column) -> Column:
    """Normalize an email address for matching, returning null for placeholders without an ``@``."""
    return when(email.contains("@"), lower(trim(email)))


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to its digits, returning null for placeholders with too few digits."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def message_pattern(message: Column | str) -> Column:
    """Return the first line of an error message with each number replaced by ``#``."""
    return regexp_replace(substring_index(message, "\n", 1), "[0-9]+", "#")
