"""Wire formats of keys and values, as native column expressions.

* int:    4 bytes, big-endian two's complement
* long:   8 bytes, big-endian two's complement
* string: UTF-8; decoding replaces every maximal invalid subpart with U+FFFD

Null bytes decode to null and null values encode to null.  The decoders do
not check lengths; callers compare ``F.length(b)`` with :data:`WIDTH` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = {"int": 4, "long": 8}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_bytes(c) -> Column:
    """Int to 4 bytes big-endian two's complement."""
    x = _col(c).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(x), 8, "0"))


def long_to_bytes(c) -> Column:
    """Long to 8 bytes big-endian two's complement (``hex`` of a negative long
    already gives its 16-digit two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))


def bytes_to_int(b) -> Column:
    """4 bytes big-endian two's complement to int (other lengths: undefined)."""
    unsigned = F.conv(F.hex(_col(b)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return signed.cast("int")


def bytes_to_long(b) -> Column:
    """8 bytes big-endian two's complement to long (negative base = signed)."""
    return F.conv(F.hex(_col(b)), 16, -10).cast("bigint")


def utf8_decode(b) -> Column:
    """UTF-8 bytes to string, each maximal invalid subpart replaced by U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def utf8_encode(s) -> Column:
    """String to its UTF-8 bytes (no terminator, no length prefix)."""
    return _col(s).cast("binary")
