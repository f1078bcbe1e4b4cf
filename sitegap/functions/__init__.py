"""Column functions: H3 cells, cuisine classification, postal-code keys."""

from sitegap.functions.columns import (  # re-exported for callers
    GENERIC_TAGS, NON_CUISINE_LABELS, desc_nulls_last_order, digits_only_zip, is_restaurant,
    primary_cuisine, rent_join_key, usable_coordinates, zip_from_number,
)
from sitegap.functions.h3cells import with_h3_cell

__all__ = [
    "GENERIC_TAGS", "NON_CUISINE_LABELS", "desc_nulls_last_order", "digits_only_zip", "is_restaurant",
    "primary_cuisine", "rent_join_key", "usable_coordinates", "zip_from_number", "with_h3_cell",
]
