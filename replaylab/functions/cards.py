"""Card-list columns.

A card list is a string of card ids joined by ``|``, for example
``81134|81128|81160``. Repeated ids are separate cards. Some exports write
ids as floats (``81134.0``), and a broken export may hold a non-numeric token
such as ``n/a``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a card id when it is digits with an optional decimal fraction.
NUMERIC_TOKEN = r"^[0-9]+(\.[0-9]*)?$"
# A whole card list is valid when it is numeric tokens joined by pipes.
VALID_LIST = r"^[0-9]+([.][0-9]*)?([|][0-9]+([.][0-9]*)?)*$"


def card_tokens(c: Column | str) -> Column:
    """Tokens of a card list; null for a null or empty list.

    The separator is a literal pipe, escaped the one way that ``split``
    handles without a regular expression.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.split(F.nullif(c, F.lit("")), r"\|")


def parse_card_list(c: Column | str) -> Column:
    """Card list as ``array<bigint>`` in list order, repeats kept.

    ``81134.0`` becomes 81134; a non-numeric token becomes a null element; a
    null or empty list is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    one_by_one = F.transform(
        card_tokens(c),
        lambda t: F.when(
            t.rlike(NUMERIC_TOKEN),
            F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint"),
        ),
    )
    # Nearly all lists are valid and can be read as a whole, which takes half the time.
    whole_numbers = F.when(F.contains(c, F.lit(".")), F.regexp_replace(c, "[.][0-9]*", "")).otherwise(c)
    # Digits and pipes alone need no closer look: an empty token is null either way.
    whole = ~c.rlike("[^0-9|]") | c.rlike(VALID_LIST)
    return F.when(whole, card_tokens(whole_numbers).try_cast("array<bigint>")).otherwise(one_by_one)


def count_members(ids: Column | str, members: Sequence[int]) -> Column:
    """Number of elements of an id array that are in ``members``; 0 for null.

    ``members`` is a bounded id set (see ``operators.lookups``); Catalyst turns
    the membership test into a hash-set lookup.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    values = list(members)
    if not values:
        return F.lit(0)
    return F.coalesce(F.array_size(F.filter(ids, lambda x: x.isin(values))), F.lit(0))


def contains_any(ids: Column | str, members: Sequence[int]) -> Column:
    """Whether any element of an id array is in ``members``; false for null."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    values = list(members)
    if not values:
        return F.lit(False)
    return F.coalesce(F.exists(ids, lambda x: x.isin(values)), F.lit(False))


def token_count(ids: Column | str) -> Column:
    """Number of cards in an id array; 0 for null."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.coalesce(F.array_size(ids), F.lit(0))
