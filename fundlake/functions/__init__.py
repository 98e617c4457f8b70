"""Column expressions: text, dates and exact numerics."""

from fundlake.functions.dates import parse_date, parse_day_or_month, parse_month
from fundlake.functions.numeric import exact_mean, round_to, share_pct, to_crore
from fundlake.functions.text import title_case, trigram_set, trigram_similarity, trim_ws

__all__ = [
    "exact_mean",
    "parse_date",
    "parse_day_or_month",
    "parse_month",
    "round_to",
    "share_pct",
    "title_case",
    "to_crore",
    "trigram_set",
    "trigram_similarity",
    "trim_ws",
]
