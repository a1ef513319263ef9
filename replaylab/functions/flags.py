"""Seat and result flags.

Exports spell the 0/1 flags ``on_play`` and ``won`` either as ``1``/``0`` or
as ``True``/``False``, depending on the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# The accepted spellings of a true and a false flag.
TRUE_SPELLINGS = ["1", "True"]
FALSE_SPELLINGS = ["0", "False"]


def flag_to_int(c: Column, dtype: DataType = StringType()) -> Column:
    """0/1 int of a flag column; null when the value is not a valid flag."""
    if isinstance(dtype, BooleanType):
        return c.cast("int")
    if isinstance(dtype, NumericType):
        return F.when(c.isin(0, 1), c.cast("int"))
    return F.when(c.isin(TRUE_SPELLINGS), F.lit(1)).when(c.isin(FALSE_SPELLINGS), F.lit(0))


def seat_label(on_play: Column | str) -> Column:
    """'Play' for the seat that goes first (1), 'Draw' for the other (0)."""
    c = F.col(on_play) if isinstance(on_play, str) else on_play
    return F.when(c == 1, F.lit("Play")).when(c == 0, F.lit("Draw"))
