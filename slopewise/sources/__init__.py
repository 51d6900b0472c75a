"""Table readers with declared schemas, plus deduplication and validation views."""

from slopewise.sources.examples import (
    EXAMPLE_SCHEMA,
    STATE_SCHEMA,
    quarantined_examples,
    read_examples,
    read_states,
    valid_examples,
)
from slopewise.sources.files import linear_dataset, read_csv, to_examples
from slopewise.sources.listings import (
    LISTING_SCHEMA,
    current_listings,
    listing_versions,
    read_dealers,
    read_estimates,
    read_listings,
    read_tuning_grid,
    with_price_value,
)

__all__ = [
    "EXAMPLE_SCHEMA",
    "STATE_SCHEMA",
    "LISTING_SCHEMA",
    "quarantined_examples",
    "read_examples",
    "read_states",
    "valid_examples",
    "linear_dataset",
    "read_csv",
    "to_examples",
    "current_listings",
    "listing_versions",
    "read_dealers",
    "read_estimates",
    "read_listings",
    "read_tuning_grid",
    "with_price_value",
]
