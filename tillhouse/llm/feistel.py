"""Keyed permutations over arbitrary integer ranges, using a Feistel network (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt, prod
from typing import TypeVar

Item = TypeVar("Item")

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Maps each value to the one ``step`` positions later in a key-derived order, so no value maps to itself.

    Negating ``step`` gives the inverse. ``tweak`` provides domain separation: each kind of value gets its own order.
    """

    key: bytes
    step: int = 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute an integer within the range [0, ``size``)."""
        subkey = hmac.digest(self.key, f"{tweak}/{size}".encode(), "sha256")
        position = _cycle_walk(subkey, value, size, forward=True)
        return _cycle_walk(subkey, (position + self.step) % size, size, forward=False)

    def choices(
        self, items: Sequence[Item], alphabets: Sequence[Sequence[Item]], tweak: str
    ) -> list[Item]:
        """Map ``items`` to another sequence over the same per-position alphabets, using mixed-radix encoding."""
        value = 0
        for item, alphabet in zip(items, alphabets):
            value = value * len(alphabet) + alphabet.index(item)
        value = self.number(value, prod(map(len, alphabets)), tweak)
        decoded = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            decoded.append(alphabet[index])
        return decoded[::-1]


def _cycle_walk(subkey: bytes, value: int, size: int, forward: bool) -> int:
    """Encrypt or decrypt over the smallest square domain covering ``size``, repeating until the result is in range."""
    modulus = isqrt(size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 9

    def round_function(round_index: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_128(b"%b%d/%d" % (subkey, round_index, half)).digest(
                digest_size
            )
        )

    while True:
        left, right = divmod(value, modulus)
        if forward:
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        else:
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        value = left * modulus + right
        if value < size:
            return value
