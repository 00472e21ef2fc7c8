"""MD5-based seeded hashing, computed in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def md5_prefix_hex(text: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of MD5 of ``text`` (lower case)."""
    return F.substring(F.md5(text), 1, digits)


def md5_unit(text: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of MD5 of ``text`` over 2^32."""
    as_int = F.conv(md5_prefix_hex(text, 8), 16, 10).cast("bigint")
    return as_int.cast("double") / F.lit(float(TWO_POW_32))


def md5_mod(text: Column, modulus: int) -> Column:
    """The whole 128-bit MD5 of ``text``, read as an unsigned big-endian
    integer, modulo ``modulus`` (at most 2^31).

    The digest is folded in four 32-bit pieces, ``acc = (acc * 2^32 + piece) % m``,
    which stays inside a signed long.
    """
    if not 0 < modulus <= 2**31:
        raise ValueError("modulus must lie in 1..2^31")
    digest = F.md5(text)
    if modulus & (modulus - 1) == 0:
        # A power of two divides 2^32, so only the lowest 32 bits matter.
        low = F.conv(F.substring(digest, 25, 8), 16, 10).cast("bigint")
        return F.pmod(low, F.lit(modulus).cast("bigint")).cast("int")
    acc = F.lit(0).cast("bigint")
    m = F.lit(modulus).cast("bigint")
    for k in range(4):
        piece = F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(TWO_POW_32) + piece, m)
    return acc.cast("int")
