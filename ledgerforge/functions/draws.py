"""Seeded uniform draws as native column expressions.

``rand(seed)`` depends on how rows are split into partitions, so generated
data would change with the cluster size. Instead every draw hashes
``(seed, scope, purpose, row key)``: the same row always gets the same draw,
whatever the partitioning, and a resumed or batched run reproduces exactly
the rows of a single run. ``purpose`` separates independent draws for one
row (value, NULL gate, operation, position, ...).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _key_columns(key) -> list[Column]:
    if isinstance(key, (list, tuple)):
        return [F.col(k) if isinstance(k, str) else k for k in key]
    return [F.col(key) if isinstance(key, str) else key]


def coordinate_seed(seed: int, scope: str, purpose: str) -> int:
    """A signed 64-bit constant for the draw coordinates, folded once on the driver."""
    digest = hashlib.sha256(f"{int(seed)}|{scope}|{purpose}".encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "big", signed=True)


def draw_hash(seed: int, scope: str, purpose: str, key) -> Column:
    """A 64-bit hash (xxhash64) of the draw coordinates and the row key."""
    return F.xxhash64(F.lit(coordinate_seed(seed, scope, purpose)), *_key_columns(key))


def uniform(seed: int, scope: str, purpose: str, key) -> Column:
    """A uniform double in [0, 1) determined by the seed, scope, purpose and key."""
    return F.shiftrightunsigned(draw_hash(seed, scope, purpose, key), 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, scope: str, purpose: str, key, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both ends included, as a long."""
    span = int(high) - int(low) + 1
    if span <= 0:
        raise ValueError(f"empty integer range [{low}, {high}]")
    return (F.lit(int(low)) + F.floor(uniform(seed, scope, purpose, key) * F.lit(span))).cast("long")


def hex_digits(seed: int, scope: str, purpose: str, key, length: int) -> Column:
    """``length`` lowercase hex characters: 32 per MD5 block of the draw coordinates and key."""
    if length < 0:
        raise ValueError("length must not be negative")
    if length == 0:
        return F.lit("")
    keys = [c.cast("string") for c in _key_columns(key)]
    blocks = [F.md5(F.concat_ws("|", F.lit(format(coordinate_seed(seed, scope, f"{purpose}#{block}") & (2**64 - 1),
                                                         "x")), *keys))
              for block in range((length + 31) // 32)]
    text = blocks[0] if len(blocks) == 1 else F.concat(*blocks)
    return text if length % 32 == 0 else F.substring(text, 1, length)


def alphanumeric(seed: int, scope: str, purpose: str, key, length: int) -> Column:
    """``length`` characters from [A-Za-z0-9], from the base64 text of hashed bytes.

    The two base64 symbols outside the alphabet are mapped to letters, so two
    letters are twice as likely as the others; everything stays in codegen.
    """
    if length <= 0:
        return F.lit("")
    hexes = hex_digits(seed, scope, purpose, key, ((length * 3 + 3) // 4 + 7) // 8 * 16)
    text = F.translate(F.base64(F.unhex(hexes)), "+/", "qZ")
    return F.substring(text, 1, length)


def uuid4_from_hex(h: Column) -> Column:
    """Format 32 hex characters as a version-4 UUID (version and variant digits set).

    ``h`` is referenced several times: pass a column computed in an earlier
    projection so the hash is evaluated once per row.
    """
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
                    F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12))


def uuid4(seed: int, scope: str, purpose: str, key) -> Column:
    """A version-4 UUID text drawn from the key: 122 hashed bits, version and variant set."""
    return uuid4_from_hex(hex_digits(seed, scope, purpose, key, 32))
