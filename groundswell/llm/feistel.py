"""Keyed permutations of integer ranges of arbitrary size, using a Feistel network with cycle walking.

Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002.
"""

import hashlib
import hmac

_ROUNDS = 10


class FeistelPermutation:
    """A keyed permutation of ``range(size)``. Each ``purpose`` and ``size`` gives an independent permutation."""

    def __init__(self, key: bytes, purpose: str, size: int) -> None:
        self.size = size
        self._key = hmac.digest(key, f"{purpose}:{size:x}".encode(), "sha256")
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)

    def shift(self, value: int, steps: int) -> int:
        """Advance ``value`` by ``steps`` along a keyed cycle of all values. One step has no fixed point if size > 1."""
        return self._walk(
            (self._walk(value, range(_ROUNDS)) + steps) % self.size,
            range(_ROUNDS)[::-1],
        )

    def _walk(self, value: int, rounds: range) -> int:
        """Apply the network until the result is in range (cycle walking). Reversing ``rounds`` gives the inverse."""
        mask = (1 << self._half_bits) - 1
        num_bytes = self._half_bits // 8 + 1
        while True:
            left = value >> self._half_bits
            right = value & mask
            for index in rounds:
                round_hash = hashlib.shake_256(
                    self._key + bytes([index]) + right.to_bytes(num_bytes)
                ).digest(num_bytes)
                left, right = right, left ^ (int.from_bytes(round_hash) & mask)
            value = right << self._half_bits | left
            if value < self.size:
                return value
