"""Order-preserving packing of an (integer, integer) pair into one exact decimal.

Aggregates of ``min``/``max`` over a struct run as sort-based aggregates,
because a struct buffer cannot be updated in place. Packing a (bigint, int)
pair into a ``decimal(38,0)`` keeps lexicographic order and lets Spark use
its hash aggregate instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.columns import ColumnOrName, col

_SHIFT = 10**10
# Offset that makes any int non-negative and below the shift.
_INT_OFFSET = 2**31
PACKED_TYPE = "decimal(38,0)"


def pack_pair(high: ColumnOrName, low: ColumnOrName) -> Column:
    """``high * 10^10 + (low + 2^31)``: ordered like the pair (high, low) for a bigint and an int."""
    h = col(high).cast(PACKED_TYPE)
    lo = col(low).cast(PACKED_TYPE) + F.lit(_INT_OFFSET).cast(PACKED_TYPE)
    return (h * F.lit(_SHIFT).cast(PACKED_TYPE) + lo).cast(PACKED_TYPE)


def unpack_high(packed: ColumnOrName) -> Column:
    """The bigint half of a packed pair."""
    return F.floor(col(packed) / F.lit(_SHIFT).cast(PACKED_TYPE)).cast("bigint")


def unpack_low(packed: ColumnOrName) -> Column:
    """The int half of a packed pair."""
    p = col(packed)
    high = F.floor(p / F.lit(_SHIFT).cast(PACKED_TYPE)).cast(PACKED_TYPE)
    return (p - high * F.lit(_SHIFT).cast(PACKED_TYPE) - F.lit(_INT_OFFSET)).cast("int")
