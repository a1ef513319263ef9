"""Column-level helpers: card lists, flags, bins and normal-distribution math."""

from replaylab.functions.bins import FLOOD_BINS, bin_lower, bin_upper, flood_bin
from replaylab.functions.cards import (
    card_tokens,
    contains_any,
    count_members,
    parse_card_list,
    token_count,
)
from replaylab.functions.flags import flag_to_int, seat_label
from replaylab.functions.stats import norm_pdf, norm_ppf, truncated_normal_fit

__all__ = [
    "FLOOD_BINS", "bin_lower", "bin_upper", "flood_bin",
    "card_tokens", "contains_any", "count_members", "parse_card_list", "token_count",
    "flag_to_int", "seat_label",
    "norm_pdf", "norm_ppf", "truncated_normal_fit",
]
