"""Text expressions: byte decoding, composed names and addresses, length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD.

    NULL stays NULL and empty bytes give the empty string.
    """
    return F.make_valid_utf8(binary.cast("string"))


def full_name(first: Column, last: Column) -> Column:
    """``first last`` with exactly one space; NULL when either part is NULL.

    Parts are copied as they are: no trimming and no Unicode normalization.
    """
    return F.concat(first, F.lit(" "), last)


def postal_address(number: Column, street: Column, city: Column, state: Column, country: Column) -> Column:
    """``number street, city, state, country``; NULL when any part is NULL."""
    return F.concat(number.cast("string"), F.lit(" "), street, F.lit(", "), city,
                    F.lit(", "), state, F.lit(", "), country)


def state_and_country(address: Column) -> tuple[Column, Column]:
    """The last two parts of an address written by :func:`postal_address`.

    Street names may hold commas of their own, so the parts are taken from the
    end.  Both are NULL for an address with fewer than four parts.
    """
    parts = F.split(address, ", ", -1)
    whole = F.size(parts) >= 4
    return (F.when(whole, F.try_element_at(parts, F.lit(-2))), F.when(whole, F.try_element_at(parts, F.lit(-1))))


def too_long(value: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (not bytes); NULL passes."""
    return F.coalesce(F.char_length(value) > F.lit(limit), F.lit(False))
