"""Values that a worker computed lately, kept in memory of a set size."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from sys import getsizeof

ROOM = 128 << 20  # bytes of one generation
LONGEST = 1024  # bytes of a key and its value; longer ones hardly return and are computed each time
ENTRY = 100  # bytes that an entry takes besides


class Recent(dict):
    """Computes the byte string of a key when it is first asked for, and forgets those not asked for lately.

    Two generations of at most ``room`` bytes are kept.  When the newer one is full it becomes the
    older, so frequent keys are never lost and a full memory costs no sorting.
    """

    def __init__(self, compute: Callable[..., bytes], room: int = ROOM):
        self.compute, self.room, self.used, self.older = compute, room, 0, {}

    def __missing__(self, key) -> bytes:
        value = self.older.get(key) or self.compute(key)
        size = getsizeof(key) + getsizeof(value)
        if size > LONGEST:
            return value
        if self.used + size + ENTRY > self.room:
            self.older, self.used = dict(self), 0
            self.clear()
        self.used += size + ENTRY
        self[key] = value
        return value

    def joined(self, keys: Iterable) -> bytes:
        """The values of the keys, end to end."""
        return b"".join(map(self.__getitem__, keys))
