"""Fast encoding of whole texts by tokenizers that split at spaces.

Byte-level and word-level BPE encode each pre-token on its own, and a single
space before a visible character always starts a new pre-token.  A text can
therefore be cut there, each distinct piece encoded once, and the ids joined.
Natural text repeats most of its pieces, so this saves most of the encoding.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable


#: A space that does not start a pre-token by itself: white space or the end follows.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_PIECE_START = re.compile(r" (?=\S)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCache(dict):
    """Little-endian 32-bit ids of each piece seen, by its text.

    ``encode`` maps one piece to a list of ids.  The cache is emptied when it
    holds ``max_pieces``, so its memory is bounded whatever the corpus.
    """

    def __init__(self, encode: Callable[[str], list[int]], max_pieces: int = 1_200_000):
        super().__init__()
        self._encode = encode
        self._max_pieces = max_pieces

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._max_pieces:
            self.clear()
        ids = _packed(self._encode(" " + piece))
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of the whole text."""
        parts = _PIECE_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        first = _packed(self._encode(parts[0])) if parts[0] else b""
        return first + b"".join(map(self.__getitem__, parts[1:]))
