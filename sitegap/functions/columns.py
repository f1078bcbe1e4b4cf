"""Column-level building blocks shared by the operators (all native Spark expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitegap.functions.h3cells import usable_coordinates

__all__ = [
    "usable_coordinates", "is_restaurant", "primary_cuisine", "rent_join_key", "zip_from_number",
    "desc_nulls_last_order", "NON_CUISINE_LABELS", "GENERIC_TAGS", "digits_only_zip",
]

# Tags that never name a cuisine: the first other tag of a listing is its primary cuisine.
GENERIC_TAGS = ["Restaurants", "Food"]

# Category labels that are not food or restaurant concepts; the dashboard hides them.
NON_CUISINE_LABELS = [
    "Nightlife", "Event Planning & Services", "Casinos", "Hotels", "Shopping",
    "Arts & Entertainment", "Active Life", "Local Services", "Automotive", "Health & Medical",
    "Beauty & Spas", "Home Services", "Financial Services", "Education", "Real Estate",
    "Mass Media", "Pets", "Professional Services", "Grocery", "Convenience Stores", "Caterers",
    "Venues & Event Spaces",
]

CATEGORY_TERM = "Restaurants"


def is_restaurant(categories: Column, term: str = CATEGORY_TERM) -> Column:
    """Case-sensitive substring test on the raw category text (null categories fail)."""
    return categories.isNotNull() & categories.contains(term)


def primary_cuisine(categories: Column, generic: list[str] | None = None, default: str = "General") -> Column:
    """First tag, splitting on exactly ', ', that is not a generic label; else ``default``.

    Tags are compared exactly (no trimming, case-sensitive) and an empty tag counts.
    """
    generic = GENERIC_TAGS if generic is None else generic
    tags = F.split(categories, ", ", -1)
    kept = F.filter(tags, lambda t: ~t.isin(*generic))
    return F.coalesce(F.get(kept, 0), F.lit(default))


def rent_join_key(zip_code: Column) -> Column:
    """Five-character join key: left-padded with '0' or cut to its first five characters."""
    return F.lpad(zip_code, 5, "0")


def zip_from_number(region: Column) -> Column:
    """Postal code stored as a number (leading zeros lost) back to five-character text."""
    text = region.cast("bigint").cast("string")
    return F.when(F.length(text) >= 5, text).otherwise(F.lpad(text, 5, "0"))


def digits_only_zip(code: Column) -> Column:
    """A trimmed all-digit code as its integer value padded to five characters, else null."""
    trimmed = F.regexp_replace(code, r"^\s+|\s+$", "")
    value = F.regexp_replace(trimmed, "^0+(?=.)", "")
    padded = F.when(F.length(value) >= 5, value).otherwise(F.lpad(value, 5, "0"))
    return F.when(trimmed.rlike("^[0-9]+$"), padded)


def desc_nulls_last_order(measure: str, *ties: str) -> list[Column]:
    """Ordering used by every ranking: measure descending with nulls last, then ties ascending."""
    return [F.col(measure).desc_nulls_last()] + [F.col(t).asc() for t in ties]
