"""Column expressions (Catalyst built-ins only) shared by every model."""

from storeloom.functions.text import blank_to_null, is_blank, norm, slug, utrim
from storeloom.functions.typing import to_decimal, to_instant, to_long
from storeloom.functions.products import (
    clean_title,
    family_name,
    line_product_key,
    name_family,
    product_family_key,
    size_rank,
    sku_is_usable,
    sku_stem,
)

__all__ = [
    "blank_to_null", "is_blank", "norm", "slug", "utrim",
    "to_decimal", "to_instant", "to_long",
    "clean_title", "family_name", "line_product_key", "name_family",
    "product_family_key", "size_rank", "sku_is_usable", "sku_stem",
]
