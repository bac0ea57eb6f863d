"""Percentage calculations for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, try_divide

from linkaudit.functions.text import ColumnOrName, as_column


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int = 1) -> Column:
    """Return `part` as a percentage of `total`, rounded half to even; null if `total` is 0."""
    # Scale before dividing so that rounding ties are exactly representable in floating point.
    scale = 10**decimals
    return bround(try_divide(as_column(part) * (100 * scale), total)) / scale
