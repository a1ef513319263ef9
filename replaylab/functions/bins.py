"""Flood-share bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOOD_BINS = 20


def flood_bin(lands: Column, total: Column, bins: int = FLOOD_BINS) -> Column:
    """Smallest b in 1..bins with lands/total <= b/bins, decided in integers.

    Bins are closed above and open below, and the first one includes 0, so
    a share of exactly 0.5 falls in bin 10 of 20. ``total`` is positive.
    Written as ceil(bins * lands / total): the quotient of two small integers
    is either exact or at least 1/total away from the next integer, so the
    double division cannot move it across a bin edge.
    """
    b = F.ceil((F.lit(bins) * lands) / total).cast("int")
    return F.greatest(F.lit(1), F.least(F.lit(bins), b))


def bin_lower(b: Column, bins: int = FLOOD_BINS) -> Column:
    return (b - 1) / F.lit(float(bins))


def bin_upper(b: Column, bins: int = FLOOD_BINS) -> Column:
    return b / F.lit(float(bins))
