"""User id derivation and text normalization for comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PREFIX_LENGTH = 10


def user_id(uuid: Column) -> Column:
    """Derive the user id by dropping the first 10 characters of the login UUID. Empty if none remain."""
    return F.substr(uuid, F.lit(UUID_PREFIX_LENGTH + 1))


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only spaces; null for null input."""
    return F.trim(text) == ""


def comparable(text: Column) -> Column:
    """Trim and lowercase `text`, returning null if it is blank."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def digits(text: Column) -> Column:
    """Extract the ASCII digits from `text`, returning null if there are none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]+", ""), F.lit(""))


def format_mask(text: Column) -> Column:
    """Return the format mask of a phone number or postcode: digits become 9 and cased letters become A."""
    return F.mask(text, F.lit("A"), F.lit("A"), F.lit("9"))
