"""Reusable DataFrame operators: grain changes, row selection and identity linking."""

from storeloom.operators.grain import (
    fill_from_siblings,
    keep_best,
    number_within,
    rollup_to_grain,
)

__all__ = ["fill_from_siblings", "keep_best", "number_within", "rollup_to_grain"]
