"""Tokens that stand for client pins in shared tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def pin_token(pin: Column, secret: str) -> Column:
    """HMAC-SHA256 of the exact pin text under ``secret``, as hex digits; null for a null pin.

    Pins are short, so a plain digest would give them away to anyone who tries them all.
    Here that takes the secret.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret is empty")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, pin.cast("binary")), 256))), 256)
