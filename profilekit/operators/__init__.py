"""DataFrame-to-DataFrame operators: enrichment joins and latest version per key."""

from profilekit.operators.joins import (
    enrich,
    key_match,
    key_pair_names,
    resolve_label,
    with_key_pair,
    with_suffix,
)
from profilekit.operators.versions import Order, latest_per_key, newest, oldest, sort_key

__all__ = [
    "Order",
    "enrich",
    "key_match",
    "key_pair_names",
    "latest_per_key",
    "newest",
    "oldest",
    "resolve_label",
    "sort_key",
    "with_key_pair",
    "with_suffix",
]
