import datetime as dt
from decimal import Decimal

import pytest

COLUMNS = [("id", "bigint"), ("name", "string"), ("amount", "decimal(18,2)"),
           ("date", "timestamp_ntz"), ("day", "date"), ("flag", "boolean"), ("lat", "double")]

# awkward text made up for the round trip: spaces, quotes, commas, newlines, Unicode, empty
ROWS = [
    (1, "  Corner  Market ", Decimal("1.05"), dt.datetime(2020, 1, 2, 3, 4, 5), dt.date(2020, 1, 1),
     True, 12.345678901),
    (2, 'say "hi", ok', Decimal("-0.50"), None, None, None, None),
    (3, "line1\nline2", None, dt.datetime(2016, 2, 29, 0, 0), dt.date(1999, 12, 1), False, -90.0),
    (4, "", Decimal("0.00"), None, None, False, 0.1),
    (5, None, None, None, None, None, None),
    (6, "Ｆｕｌｌ　ｗｉｄｔｈ ß ✓", Decimal("99999.99"), None, None, True, 1e-7),
]


def test_scale_settings_grow_with_input():
    from cardwatch.config import scale_settings
    small = scale_settings(10 << 20)
    huge = scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(huge["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
