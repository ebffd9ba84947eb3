"""Format and parse single-line addresses: `<number> <street>, <city>, <state>, <country>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "
NULL_PLACEHOLDER = "None"


def format_address(
    number: Column, street: Column, city: Column, state: Column, country: Column
) -> Column:
    """Concatenate the five address components into one line, writing nulls as "None". Values are not trimmed."""
    number, street, *location_parts = (
        F.coalesce(p, F.lit(NULL_PLACEHOLDER))
        for p in (number, street, city, state, country)
    )
    return F.concat_ws(SEPARATOR, F.concat_ws(" ", number, street), *location_parts)


def is_complete(address: Column) -> Column:
    """Return whether `address` has all its separators, which a truncated address lacks. Never null."""
    return F.coalesce(F.substring_index(address, SEPARATOR, 3) != address, F.lit(False))


def extract_country(address: Column) -> Column:
    """Return the last address component verbatim, or null if the address is incomplete."""
    return F.when(is_complete(address), F.substring_index(address, SEPARATOR, -1))


def parse_address(address: Column) -> dict[str, Column]:
    """Parse an address into five named components, reading "None" as null. All are null if it is incomplete.

    Street names may contain the separator, so the address is parsed from the right.
    """
    parts = F.when(is_complete(address), F.split(address, SEPARATOR))
    street_line = F.array_join(F.slice(parts, 1, F.array_size(parts) - 3), SEPARATOR)
    number = F.regexp_extract(street_line, rf"\A([0-9]+|{NULL_PLACEHOLDER}) ", 1)
    components = {
        "street_number": F.when(number != "", number),
        "street_name": F.when(
            number != "", F.substr(street_line, F.length(number) + 2)
        ).otherwise(street_line),
        "city": F.element_at(parts, -3),
        "state": F.element_at(parts, -2),
        "country": F.element_at(parts, -1),
    }
    return {
        name: F.nullif(component, F.lit(NULL_PLACEHOLDER))
        for name, component in components.items()
    }
