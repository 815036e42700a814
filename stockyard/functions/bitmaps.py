"""Bitmap encoding of id sets as 64-bit words, so one row covers up to 64 consecutive ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftleft, shiftright


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the bitmap word that contains the id."""
    return shiftright(id_column, 6)


def bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return expr(f"shiftleft(1L, int({id_column} & 63))")


def lowest_set_id(word_column: str, bits_column: str) -> Column:
    """Return the lowest id in a non-zero bitmap word."""
    # Subtracting 1 sets the bits below the lowest set bit. It overflows only for the sign bit.
    bit_index = (
        f"coalesce(bit_count(~{bits_column} & try_subtract({bits_column}, 1)), 63)"
    )
    return shiftleft(word_column, 6) + expr(bit_index)
