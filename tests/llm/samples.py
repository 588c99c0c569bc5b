"""The plain definition of a word that the tests compare with."""

from __future__ import annotations

import re


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
