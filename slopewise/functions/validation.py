"""Row checks that decide which rows the trainers and the price model may use.

Each ``*_reasons`` function returns an ``array<string>`` of the failed check
names in a fixed order (empty when the row passes), so a quarantine table can
say everything that is wrong with a row at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.functions.parsing import price_value

FEATURE_WIDTH = 4

# Check names for training examples, in reporting order.
EXAMPLE_CHECKS = (
    "label_null",
    "label_not_finite",
    "features_null",
    "features_width",
    "features_bad_element",
)

# Check names for listing versions, in reporting order.
LISTING_CHECKS = ("price", "cut", "color", "clarity", "carat", "depth")

_INF = float("inf")


def not_finite(x: Column) -> Column:
    """True for NaN and ±infinity (null for null)."""
    return F.isnan(x) | (F.abs(x) == F.lit(_INF))


def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def example_checks(
    label: str = "label", features: str = "features", width: int = FEATURE_WIDTH
) -> list[tuple[str, Column]]:
    y, x = F.col(label), F.col(features)
    bad_element = F.exists(x, lambda e: e.isNull() | not_finite(e))
    return [
        ("label_null", y.isNull()),
        ("label_not_finite", y.isNotNull() & not_finite(y)),
        ("features_null", x.isNull()),
        ("features_width", x.isNotNull() & (F.size(x) != F.lit(width))),
        ("features_bad_element", x.isNotNull() & bad_element),
    ]


def example_reasons(
    label: str = "label", features: str = "features", width: int = FEATURE_WIDTH
) -> Column:
    """Failed example checks, in :data:`EXAMPLE_CHECKS` order."""
    return _reasons(example_checks(label, features, width))


def is_valid_example(
    label: str = "label", features: str = "features", width: int = FEATURE_WIDTH
) -> Column:
    """True when the label is finite and features has ``width`` finite elements."""
    y, x = F.col(label), F.col(features)
    cond = y.isNotNull() & ~not_finite(y) & x.isNotNull() & (F.size(x) == F.lit(width))
    # The width is fixed, so the element checks are unrolled scalar expressions
    # (compiled with the rest of the filter); try_element_at stays safe on
    # arrays of another width.
    for i in range(1, width + 1):
        e = F.try_element_at(x, F.lit(i))
        cond = cond & e.isNotNull() & ~not_finite(e)
    return cond


def listing_reasons(price: str = "price") -> Column:
    """Failed listing checks, in :data:`LISTING_CHECKS` order.

    Category text is not judged: any non-null spelling passes.
    """
    return _reasons(
        [
            ("price", price_value(price).isNull()),
            ("cut", F.col("cut").isNull()),
            ("color", F.col("color").isNull()),
            ("clarity", F.col("clarity").isNull()),
            ("carat", F.col("carat").isNull()),
            ("depth", F.col("depth").isNull()),
        ]
    )
