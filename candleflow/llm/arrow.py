"""Reading text columns in Python tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE_BYTES = 4_000_000


def batches(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes, in order, in lists of about ``size`` bytes; a null is an empty text.

    One text is never split, so a list holds more than ``size`` bytes only by its last text.
    """
    some, held = [], 0
    for t in texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()):
        some.append(t.as_py() or b"")
        held += len(some[-1])
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some
