"""The 31-bit BKDR string hash used as a surrogate user key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BKDR_SEED = 131


def bkdr_hash(text: Column) -> Column:
    """``h = h*131 + c`` over the UTF-16 code units of ``text``, wrapping at 32 bits, then ``& 0x7FFFFFFF``.

    The units come from the UTF-16BE encoding, four hex digits each; the running value is kept
    modulo 2^32 in a long, so no step can overflow.
    """
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1),
        lambda u: F.conv(u, 16, 10).cast("long"),
    )
    folded = F.aggregate(
        units, F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(BKDR_SEED) + c, F.lit(4294967296).cast("long")),
    )
    return folded.bitwiseAND(F.lit(0x7FFFFFFF).cast("long")).cast("int")


def bkdr_hash_py(text: str) -> int:
    """The same hash in plain Python, for checks."""
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * BKDR_SEED + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h & 0x7FFFFFFF
