"""Column-to-Column cleaning functions used by the profile jobs."""

from profilekit.functions.codes import (
    DEFAULT_THRESHOLD,
    STATUS_LABELS,
    fill_default,
    map_codes,
    member_flag,
    suffix_flag,
    to_long_strict,
)
from profilekit.functions.documents import (
    document_problem,
    json_number,
    number_from_text,
    problem_of,
    top_level_keys,
    value_text,
    with_document_number,
    with_document_problem,
)
from profilekit.functions.names import (
    MAKER_RULES,
    NOISE_WORDS,
    MakerRule,
    any_rule_matches,
    canonical_from_tokens,
    canonical_maker,
    maker_tokens,
    normalize_text,
    remove_words,
    with_canonical_maker,
)
from profilekit.functions.nulls import (
    PLACEHOLDERS,
    UNICODE_WHITESPACE,
    is_placeholder,
    nan_to_null,
    scrub_nulls,
    scrub_placeholder,
    strip_whitespace,
)
from profilekit.functions.times import (
    DISPLAY_ZONE,
    MAX_EPOCH_SECONDS,
    epoch_to_local,
    epoch_to_timestamp,
    instant_literal,
    instant_to_local,
    parse_utc,
    valid_epoch,
)

__all__ = [
    "DEFAULT_THRESHOLD",
    "DISPLAY_ZONE",
    "MAKER_RULES",
    "MAX_EPOCH_SECONDS",
    "NOISE_WORDS",
    "PLACEHOLDERS",
    "STATUS_LABELS",
    "UNICODE_WHITESPACE",
    "MakerRule",
    "any_rule_matches",
    "canonical_from_tokens",
    "canonical_maker",
    "document_problem",
    "epoch_to_local",
    "epoch_to_timestamp",
    "fill_default",
    "instant_literal",
    "instant_to_local",
    "is_placeholder",
    "json_number",
    "maker_tokens",
    "map_codes",
    "member_flag",
    "nan_to_null",
    "normalize_text",
    "number_from_text",
    "problem_of",
    "parse_utc",
    "remove_words",
    "scrub_nulls",
    "scrub_placeholder",
    "strip_whitespace",
    "suffix_flag",
    "to_long_strict",
    "top_level_keys",
    "valid_epoch",
    "value_text",
    "with_canonical_maker",
    "with_document_number",
    "with_document_problem",
]
