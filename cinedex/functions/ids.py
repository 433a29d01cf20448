"""Row ids in fewer bytes, for steps that move many of them, and marks in bitmaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Stands before an id that is no UUID, so that it can't have the length of one.
_OTHER = bytes(17)
# Numbers that one bitmap covers.
BITMAP_SIZE = 32_768


def pack_id(ident: Column) -> Column:
    """An id as bytes: 16 for a lower-case UUID with dashes, a little more than its text for any other."""
    return F.when(ident.rlike(_UUID), F.unhex(F.translate(ident, "-", ""))).otherwise(
        F.concat(F.lit(_OTHER), ident.cast("binary")))


def unpack_id(packed: Column) -> Column:
    """The id that ``pack_id`` packed."""
    uuid = F.regexp_replace(F.lower(F.hex(packed)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    other = F.substring(packed, len(_OTHER) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(packed) == 16, uuid).otherwise(other)


def has_bit(bitmap: Column, place: Column) -> Column:
    """Whether a bitmap of ``bitmap_construct_agg`` holds the number ``place``."""
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1
