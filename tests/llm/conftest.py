import random

import pytest


@pytest.fixture
def words():
    """A maker of invented texts: ``words(seed, n)`` gives n words."""

    def make(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n))

    return make
