"""Binary row keys of the keyed action store: 1 type byte, 8-byte big-endian epoch ms, UTF-8 uid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortia.functions.formats import epoch_millis, from_epoch_millis


def decode_action_key(key: Column) -> tuple[Column, Column, Column]:
    """``(action_type, ts, uid)`` of a binary key: unsigned first byte, signed 8-byte ms, UTF-8 rest."""
    action_type = F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int")
    millis = F.conv(F.hex(F.substring(key, 2, 8)), 16, -10).cast("long")
    uid = F.decode(F.substring(key, 10, 2**31 - 1), "UTF-8")
    return action_type, from_epoch_millis(millis), uid


def encode_action_key(action_type: Column, ts: Column, uid: Column) -> Column:
    """The inverse of :func:`decode_action_key`."""
    type_byte = F.unhex(F.lpad(F.hex(action_type.cast("long")), 2, "0"))
    millis = F.unhex(F.lpad(F.hex(epoch_millis(ts).cast("long")), 16, "0"))
    return F.concat(type_byte, millis, F.encode(uid, "UTF-8"))


def action_key_decode(df: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Adds ``action_type``, ``ts`` and ``uid`` decoded from the binary key column."""
    action_type, ts, uid = decode_action_key(F.col(key_col))
    return df.withColumn("action_type", action_type).withColumn("ts", ts).withColumn("uid", uid)


def key_prefix_bytes(action_type: int, at: datetime | None = None) -> bytes:
    """Key bytes of a type, optionally followed by an instant's epoch milliseconds."""
    out = bytes([action_type])
    if at is not None:
        millis = int((at - datetime(1970, 1, 1)).total_seconds() * 1000)
        out += millis.to_bytes(8, "big", signed=True)
    return out
