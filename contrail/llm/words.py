"""Words of letters and digits, taken from the bytes of a text.

A-Z are lower-cased, and every ASCII character that is neither a letter nor a digit divides words.
All characters beyond ASCII belong to words.
"""

from __future__ import annotations

_kept = [c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)]
FOLD = bytes(_kept).lower()
"""For ``bytes.translate``: lower-cased words with spaces between them."""
