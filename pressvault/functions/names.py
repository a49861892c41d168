"""Spelling-insensitive keys of names."""

from __future__ import annotations

import unicodedata


def name_key_of(name: str | None) -> str | None:
    """A name in Unicode NFC, lower case and trimmed, with single spaces."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).lower().split())
