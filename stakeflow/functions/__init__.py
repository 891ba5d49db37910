"""Native column expressions used across the library."""

from stakeflow.functions.ownership import (
    PRIVATE_CLASS,
    STATE_CLASS,
    STATE_NEEDLE,
    is_state,
    owner_class,
    positive_measure,
    round_total,
    share_pct,
    weighted,
    year_label,
)
from stakeflow.functions.text import (
    ascii_fold,
    clean_name,
    clean_text,
    file_table_name,
    normalized_key,
    strip_punctuation,
    strip_whitespace,
    to_ascii,
)

__all__ = [
    "PRIVATE_CLASS",
    "STATE_CLASS",
    "STATE_NEEDLE",
    "ascii_fold",
    "clean_name",
    "clean_text",
    "file_table_name",
    "is_state",
    "normalized_key",
    "owner_class",
    "positive_measure",
    "round_total",
    "share_pct",
    "strip_punctuation",
    "strip_whitespace",
    "to_ascii",
    "weighted",
    "year_label",
]
