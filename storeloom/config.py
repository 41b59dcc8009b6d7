"""Business vocabularies that decide product identity and family roll-ups.

The lists are configuration: a shop can pass its own :class:`Vocabulary`, but
the defaults below are the rules the warehouse's results are defined by. The
size lists differ on purpose (catalog SKUs, reported SKUs, product names and
the residual-size audit each use their own); merging them changes results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# SKU values that many unrelated products share; a line sold under one of them
# is identified by its product name instead (exact match on the trimmed,
# lower-cased SKU).
GENERIC_SKUS: tuple[str, ...] = (
    "sticker", "stickers", "greeting card", "greeting-card", "greeting_card",
    "card", "cards", "patch", "patches", "pin", "pins", "magnet", "magnets",
    "tote bag", "tote-bag", "tote_bag", "tote", "decal", "decal sticker",
)

# Product names too generic to define a family: the generic SKUs without the
# hyphen and underscore spellings.
GENERIC_NAMES: tuple[str, ...] = (
    "sticker", "stickers", "greeting card", "card", "cards", "patch", "patches",
    "pin", "pins", "magnet", "magnets", "tote bag", "tote", "decal", "decal sticker",
)

# Size suffixes of current catalog SKUs (after '-'), in size-rank order 1..9.
CATALOG_SKU_SIZES: tuple[str, ...] = ("xs", "s", "m", "l", "xl", "2xl", "3xl", "4xl", "5xl")

# Size suffixes stripped from SKUs (after '-') when rolling products up into families.
FAMILY_SKU_SIZES: tuple[str, ...] = (
    "xxs", "xs", "s", "m", "l", "xl", "xxl", "2x", "2xl", "3x", "3xl", "4x",
    "4xl", "5x", "5xl", "6x", "6xl", "3xk",
)

# Size suffixes stripped from name slugs (after '_') when rolling products up into families.
FAMILY_NAME_SIZES: tuple[str, ...] = (
    "xx_small", "x_small", "small", "medium", "large", "x_large", "xx_large",
    "xxx_large", "1x", "2x", "3x", "4x", "xxs", "xs", "xl", "xxl", "2xl", "3xl",
    "4xl", "1x_large", "2x_large", "3x_large", "4x_large",
)

# Size tokens the residual-size audit looks for at the end of a family key (after '_').
AUDIT_NAME_SIZES: tuple[str, ...] = (
    "xx_small", "x_small", "small", "medium", "large", "x_large", "xx_large",
    "xxx_large", "xl", "xxl", "xxxl", "1x", "2x", "3x", "4x", "5x", "6x",
    "1x_large", "2x_large", "3x_large", "4x_large", "5x_large", "6x_large",
    "2xl", "3xl", "4xl", "5xl", "6xl",
)

# Java regex removed from the start of a trimmed catalog title: "size",
# whitespace, one alphanumeric token, then a hyphen with optional whitespace.
TITLE_SIZE_PREFIX = r"(?i)^size\s+[a-z0-9]+\s*-\s*"

# Width of the zero-padded line number inside an order line key.
LINE_NUMBER_WIDTH = 3


@dataclass(frozen=True)
class Vocabulary:
    """The vocabularies one warehouse build uses."""

    generic_skus: tuple[str, ...] = field(default=GENERIC_SKUS)
    generic_names: tuple[str, ...] = field(default=GENERIC_NAMES)
    catalog_sku_sizes: tuple[str, ...] = field(default=CATALOG_SKU_SIZES)
    family_sku_sizes: tuple[str, ...] = field(default=FAMILY_SKU_SIZES)
    family_name_sizes: tuple[str, ...] = field(default=FAMILY_NAME_SIZES)
    audit_name_sizes: tuple[str, ...] = field(default=AUDIT_NAME_SIZES)
    title_size_prefix: str = TITLE_SIZE_PREFIX
    line_number_width: int = LINE_NUMBER_WIDTH


DEFAULT_VOCABULARY = Vocabulary()
