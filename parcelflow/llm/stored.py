"""Tables that an operator writes once and reads several times, and pieces of long texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.sources.tables import stored

__all__ = ["some_piece", "stored"]


def some_piece(text: Column, size: int) -> Column:
    """A text of up to ``size`` characters whole, and of a longer one a piece of that size, chosen by a hash."""
    pieces = F.ceil(F.char_length(text) / size)
    return F.when(pieces <= 1, text).otherwise(F.substr(text, (F.pmod(F.xxhash64(text), pieces) * size + 1).cast("int"), F.lit(size)))
