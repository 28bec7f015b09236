"""A word list and helpers for small invented texts."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Makes invented prose: the same seed gives the same text."""
    words = [a + b for a in ("ba", "ko", "tri", "me", "lu", "san", "ver", "pli") for b in
             ("rin", "to", "mek", "dal", "vo", "sti", "gar", "ne")]

    def text(seed: int, n: int) -> str:
        return " ".join(random.Random(seed).choices(words, k=n))

    return text
