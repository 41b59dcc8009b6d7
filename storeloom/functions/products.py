"""Product identity: keys, size stems and ranks, title cleaning and family roll-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloom.config import DEFAULT_VOCABULARY, Vocabulary
from storeloom.functions.text import ColumnOrName, _col, blank_to_null, is_blank, norm, slug, utrim


def _suffix_pattern(separator: str, sizes: Sequence[str]) -> str:
    # One trailing size token; '\z' anchors at the very end of the text.
    return f"{separator}({'|'.join(sizes)})\\z"


def sku_is_usable(sku: ColumnOrName, vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """A SKU identifies a product when it is non-blank and not a generic SKU."""
    s = norm(sku)
    return F.coalesce(s.isNotNull() & (s != F.lit("")) & ~s.isin(*vocab.generic_skus), F.lit(False))


def line_product_key(
    sku: ColumnOrName, name: ColumnOrName, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> Column:
    """``SKU|<norm(sku)>`` for a usable SKU, else ``NAME|<slug(name)>`` (NULL without a name)."""
    return F.when(sku_is_usable(sku, vocab), F.concat(F.lit("SKU|"), norm(sku))).otherwise(
        F.concat(F.lit("NAME|"), slug(name))
    )


def sku_stem(sku: ColumnOrName, sizes: Sequence[str]) -> Column:
    """``norm(sku)`` minus one trailing ``-<size>``."""
    return F.regexp_replace(norm(sku), _suffix_pattern("-", sizes), "")


def size_rank(sku: ColumnOrName, vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Rank of a catalog SKU's size suffix (xs=1 ... 5xl=9), 99 without one."""
    s = norm(sku)
    ranked = F.lit(99)
    for rank, size in reversed(list(enumerate(vocab.catalog_sku_sizes, start=1))):
        ranked = F.when(s.endswith(F.lit(f"-{size}")), F.lit(rank)).otherwise(ranked)
    return ranked


def clean_title(title: ColumnOrName, vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Trimmed title, blank as NULL, without a leading 'Size M - ' style prefix."""
    return F.regexp_replace(blank_to_null(title), vocab.title_size_prefix, "")


def name_family(name: ColumnOrName, vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """``slug(name)`` minus one trailing ``_<size>`` ('tee_x_large' -> 'tee')."""
    return F.regexp_replace(slug(name), _suffix_pattern("_", vocab.family_name_sizes), "")


def product_family_key(
    product_key: ColumnOrName,
    sku: ColumnOrName,
    product_name: ColumnOrName,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> Column:
    """Family of a historical product; the first matching rule wins.

    1. a non-blank SKU that is not generic and whose stem is not generic: the stem;
    2. a blank or generic product name: the normalized product key itself, so
       unrelated generic items never merge;
    3. otherwise the name slug without its trailing size token.
    """
    s = norm(sku)
    n = norm(product_name)
    stem = sku_stem(sku, vocab.family_sku_sizes)
    by_sku = (
        s.isNotNull()
        & (s != F.lit(""))
        & ~s.isin(*vocab.generic_skus)
        & ~stem.isin(*vocab.generic_skus)
    )
    generic_name = n.isNull() | (n == F.lit("")) | n.isin(*vocab.generic_names)
    return (
        F.when(F.coalesce(by_sku, F.lit(False)), stem)
        .when(F.coalesce(generic_name, F.lit(False)), norm(product_key))
        .otherwise(name_family(product_name, vocab))
    )


def family_name(
    product_name: ColumnOrName, sku: ColumnOrName, product_key: ColumnOrName
) -> Column:
    """Display name of a family row: the first non-blank of name and SKU, else the key (untrimmed)."""
    return (
        F.when(~is_blank(product_name), _col(product_name))
        .when(~is_blank(sku), _col(sku))
        .otherwise(_col(product_key))
    )


__all__ = [
    "clean_title", "family_name", "line_product_key", "name_family", "norm",
    "product_family_key", "size_rank", "sku_is_usable", "sku_stem", "utrim",
]
