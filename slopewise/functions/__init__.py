"""Column expressions: vector arithmetic on array columns, text parsing, splits, checks.

Everything here builds native Spark expressions (no Python UDFs), so it runs
inside whole-stage code generation where Spark allows.
"""

from slopewise.functions.parsing import parse_decimal, price_value
from slopewise.functions.splits import holdout_side
from slopewise.functions.validation import example_reasons, is_valid_example, listing_reasons
from slopewise.functions.vectors import (
    matvec,
    row_gradient,
    vec_add,
    vec_dot,
    vec_scale,
    vec_sub,
)

__all__ = [
    "parse_decimal",
    "price_value",
    "holdout_side",
    "example_reasons",
    "is_valid_example",
    "listing_reasons",
    "matvec",
    "row_gradient",
    "vec_add",
    "vec_dot",
    "vec_scale",
    "vec_sub",
]
