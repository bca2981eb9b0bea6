"""Words as all text operators of this package see them.

A word is a run of ASCII letters or digits and of any characters beyond
ASCII, with A-Z lower-cased; everything else separates words.  The work is
done on UTF-8 bytes, where one table lookup and one split cover a whole text.
"""

from __future__ import annotations

TO_WORDS = bytes(
    code + 32 if 65 <= code <= 90 else code if 48 <= code <= 57 or 97 <= code <= 122 or code > 127 else 32
    for code in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; none for a null or empty text."""
    return text.encode().translate(TO_WORDS).split() if text else []
