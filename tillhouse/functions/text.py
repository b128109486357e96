"""String expressions for names, email addresses and business ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    greatest,
    length,
    lit,
    lower,
    lpad,
    split_part,
    trim,
    when,
)


def full_name() -> Column:
    """Concatenate the first and last name with a space. Returns null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def email_domain(email: Column | str) -> Column:
    """Extract the text after the first @, up to the next @ if any. Returns an empty string if there is no @."""
    return split_part(email, lit("@"), lit(2))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address for matching. Returns null if it has no @."""
    return when(contains(email, lit("@")), lower(trim(email)))


def format_business_id(prefix: str, number: Column, width: int) -> Column:
    """Return `prefix` plus `number`, zero-padded to at least `width` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))
