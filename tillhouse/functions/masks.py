"""Bitmap sets of integer keys, with one 64-bit bitmap per bucket of 64 consecutive values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright

MASK_BYTES = 8


def bitmap_bucket(key_col: str) -> Column:
    """Return the bitmap bucket number for a key."""
    return shiftright(key_col, 6)


def bitmap_agg(key_col: str) -> Column:
    """Aggregate one bucket into a bitmap with a bit set for each key present."""
    return expr(f"bit_or(shiftleft(1L, int({key_col} & 63)))")


def is_in_bitmap(key_col: str, bitmap_col: str) -> Column:
    """Check whether the key's bit is set in its bucket's bitmap."""
    return expr(f"getbit({bitmap_col}, int({key_col} & 63)) = 1")
