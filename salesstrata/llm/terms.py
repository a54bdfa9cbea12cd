"""Splitting texts into terms as UTF-8 bytes.

Terms are the longest runs of kept characters, with A-Z in lower case.
Everything beyond ASCII belongs to a term, so that bytes can be split without
decoding them.
"""

from __future__ import annotations

import string
from collections.abc import Callable

LETTERS = string.ascii_letters.encode()
LETTERS_AND_DIGITS = LETTERS + string.digits.encode()


def splitter(kept: bytes) -> Callable[[bytes], list[bytes]]:
    """A function that gives the terms of a text, made of ``kept`` ASCII and all other characters."""
    table = bytes(i if i > 127 or i in kept else 32 for i in range(256)).lower()
    return lambda text: text.translate(table).split()
