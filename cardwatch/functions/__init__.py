"""Column expressions: parsers for raw text, sector lookup, bins and ratios."""

from cardwatch.functions.parsing import (
    parse_money, parse_timestamp, parse_month_year, parse_upper_yes_no,
    parse_trimmed_yes_no, parse_label_value, parse_id_text, parse_code_int,
    mcc_group, unicode_trim, SECTOR_RANGES, OTHER_SECTOR, UNKNOWN_DESCRIPTION,
)
from cardwatch.functions.measures import (
    percent, clip_upper, safe_ratio, equal_width_bin, is_missing,
)

__all__ = [
    "parse_money", "parse_timestamp", "parse_month_year", "parse_upper_yes_no",
    "parse_trimmed_yes_no", "parse_label_value", "parse_id_text", "parse_code_int",
    "mcc_group", "unicode_trim", "SECTOR_RANGES", "OTHER_SECTOR",
    "UNKNOWN_DESCRIPTION", "percent", "clip_upper", "safe_ratio",
    "equal_width_bin", "is_missing",
]
