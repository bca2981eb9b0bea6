"""Column expressions and small DataFrame helpers shared by every operator."""

from offerloom.functions.dates import week_end, week_start, day_number, to_date_lit
from offerloom.functions.hashing import sha_hex, unit_hash, seeded_unit_hash, hex_prefix_uint
from offerloom.functions.text import clean_card_number, norm_flag, upper_trim
from offerloom.functions.ranking import top_k, first_per_group, global_position, equal_count_groups

__all__ = [
    "week_end",
    "week_start",
    "day_number",
    "to_date_lit",
    "sha_hex",
    "unit_hash",
    "seeded_unit_hash",
    "hex_prefix_uint",
    "clean_card_number",
    "norm_flag",
    "upper_trim",
    "top_k",
    "first_per_group",
    "global_position",
    "equal_count_groups",
]
