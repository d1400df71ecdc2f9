"""Column expressions shared by the operators: parsing, text rules and time keys."""

from clickguard.functions.parsing import parse_epoch_s, parse_item_id, parse_stars, strip_ws
from clickguard.functions.text import is_blank, non_blank, spam_reasons, spam_rule_flags
from clickguard.functions.time import bucket_start, utc_hour_parts

__all__ = [
    "bucket_start",
    "is_blank",
    "non_blank",
    "parse_epoch_s",
    "parse_item_id",
    "parse_stars",
    "spam_reasons",
    "spam_rule_flags",
    "strip_ws",
    "utc_hour_parts",
]
