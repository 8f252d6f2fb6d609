"""Helpers for the tests of corpus operators; all texts there are made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n", "one", "é 😀 ß", "word " * 30_000]


@pytest.fixture(scope="session")
def prose():
    """A function that makes up ``n`` words."""

    def make(n: int, seed: int) -> list[str]:
        source = random.Random(seed)
        return ["".join(source.choices("abcdefghij", k=source.randint(2, 7))) for _ in range(n)]

    return make
