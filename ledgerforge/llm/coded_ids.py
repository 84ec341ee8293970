"""Directly addressable codes: integers of varying size in bytes, any of them readable on its own.

Each id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of every id, level
1 the second chunk of those that need one, and so on. A bitmap on each level marks the ids that
continue, and a rank directory holds the marks before every block of 512 bits, so that an id's
place on the next level takes one lookup and one count inside a block.

Layout, little-endian: magic ``DAC8``, u32 levels, then for each level u64 entries, the chunks, the
bitmap padded to whole blocks, and u64 marks for each block.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC8"
BLOCK_BITS = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """The code of an array of unsigned integers below 2**32."""
    rest, levels = np.asarray(ids, np.uint32), []
    while True:
        more = rest > 255
        bitmap = np.packbits(np.pad(more, (0, -len(more) % BLOCK_BITS)), bitorder="little")
        marks = np.bitwise_count(bitmap.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.uint64)
        levels.append(np.uint64(len(rest)).tobytes() + (rest & 255).astype(np.uint8).tobytes()
                      + bitmap.tobytes() + (np.cumsum(marks, dtype=np.uint64) - marks).tobytes())
        if not more.any():
            return MAGIC + np.uint32(len(levels)).tobytes() + b"".join(levels)
        rest = rest[more] >> np.uint32(8)


class CodedIds:
    """Reads ids from a code without copying it."""

    def __init__(self, code: bytes):
        if code[:4] != MAGIC:
            raise ValueError("not a directly addressable code")
        self.levels, at = [], 8
        for _ in range(int(np.frombuffer(code, "<u4", 1, 4)[0])):
            size = int(np.frombuffer(code, "<u8", 1, at)[0])
            blocks = -(-size // BLOCK_BITS)
            chunks = np.frombuffer(code, np.uint8, size, at + 8)
            bitmap = np.frombuffer(code, np.uint8, blocks * BLOCK_BITS // 8, at + 8 + size)
            at += 8 + size + len(bitmap)
            self.levels.append((chunks, bitmap, np.frombuffer(code, "<u8", blocks, at)))
            at += 8 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        """One id, from one chunk a level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for number, (chunks, bitmap, marks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * number)
            if not bitmap[place >> 3] >> (place & 7) & 1:
                break
            block = place // BLOCK_BITS
            inside = bitmap[block * BLOCK_BITS // 8:place >> 3]
            partly = int(bitmap[place >> 3]) & ((1 << (place & 7)) - 1)
            place = int(marks[block]) + int(np.bitwise_count(inside).sum()) + partly.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        values = self.levels[0][0].astype(np.uint32)
        places = np.arange(len(values))
        for number, (chunks, bitmap, _) in enumerate(self.levels):
            if number:
                values[places] |= chunks.astype(np.uint32) << np.uint32(8 * number)
            places = places[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
        return values
