"""Texts as arrays of folded bytes, the form that the byte-based models read."""

from __future__ import annotations

import regex

SPACE = 0x20
LETTER = regex.compile(r"\p{L}")
#: Bytes below 0x80 that are no letters count as white space.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalpha() else SPACE for b in range(256))


def folded_bytes(text: str) -> bytes:
    """The text in lower case as UTF-8, with digits, marks and controls of ASCII as spaces."""
    return text.lower().encode("utf-8", "replace").translate(FOLDED)
