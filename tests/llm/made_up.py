"""Made-up input for the tests."""

import random


def prose(seed, count):
    """Words of random letters, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(count))
