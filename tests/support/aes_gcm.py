"""Pure-Python AES-256-GCM (FIPS 197, SP 800-38D), used as a reference independent of Spark."""

from __future__ import annotations

import os
from functools import cache, reduce
from operator import xor


def _gf_double(byte: int) -> int:
    return (byte << 1) ^ (0x11B if byte & 0x80 else 0)


def _build_sbox() -> list[int]:
    powers = [1]
    for _ in range(254):
        powers.append(powers[-1] ^ _gf_double(powers[-1]))
    inverse = {
        0: 0,
        **{power: powers[-exponent] for exponent, power in enumerate(powers)},
    }
    return [
        reduce(
            xor,
            ((inverse[byte] * 0x101 >> 8 - rotation) & 0xFF for rotation in range(5)),
            0x63,
        )
        for byte in range(256)
    ]


_SBOX = _build_sbox()


def _round_table_entry(position: int, byte: int, mix_columns: bool) -> int:
    """Return one state byte's contribution to the next state, before AddRoundKey."""
    value, row = _SBOX[byte], position % 4
    column = (position // 4 - row) % 4
    terms = (
        (_gf_double(value), value, value, _gf_double(value) ^ value)
        if mix_columns
        else (value, 0, 0, 0)
    )
    return sum(
        term << 8 * (15 - 4 * column - (row + offset) % 4)
        for offset, term in enumerate(terms)
    )


_MIXED, _LAST = (
    [
        [_round_table_entry(position, byte, mix_columns) for byte in range(256)]
        for position in range(16)
    ]
    for mix_columns in (True, False)
)


@cache
def _expand_key(key: bytes) -> list[int]:
    words = [key[start : start + 4] for start in range(0, 32, 4)]
    for i in range(8, 60):
        word = words[-1]
        if i % 4 == 0:
            word = bytes(_SBOX[byte] for byte in word)
        if i % 8 == 0:
            word = bytes([word[1] ^ (1 << i // 8 - 1), word[2], word[3], word[0]])
        words.append(bytes(map(xor, words[-8], word)))
    return [
        int.from_bytes(b"".join(words[start : start + 4])) for start in range(0, 60, 4)
    ]


def _encrypt_block(key: bytes, block: bytes) -> int:
    initial_key, *round_keys = _expand_key(key)
    state = int.from_bytes(block) ^ initial_key
    for tables, round_key in zip([_MIXED] * 13 + [_LAST], round_keys):
        state = reduce(
            xor, map(list.__getitem__, tables, state.to_bytes(16)), round_key
        )
    return state


@cache
def _build_ghash_tables(key: bytes) -> list[list[int]]:
    """Precompute the product of the hash subkey with each byte value at each block position."""
    shifted, tables = _encrypt_block(key, bytes(16)), []
    for _ in range(16):
        table = [0]
        for _ in range(8):
            table = [product ^ term for product in table for term in (0, shifted)]
            shifted = (shifted >> 1) ^ (0xE1 << 120 if shifted & 1 else 0)
        tables.append(table)
    return tables


def _compute_auth_tag(
    key: bytes, nonce: bytes, associated: bytes, ciphertext: bytes
) -> bytes:
    parts = (associated, ciphertext)
    blocks = b"".join(part + bytes(-len(part) % 16) for part in parts)
    blocks += b"".join((8 * len(part)).to_bytes(8) for part in parts)
    digest = 0
    for start in range(0, len(blocks), 16):
        block = (digest ^ int.from_bytes(blocks[start : start + 16])).to_bytes(16)
        digest = reduce(xor, map(list.__getitem__, _build_ghash_tables(key), block))
    return (digest ^ _encrypt_block(key, nonce + (1).to_bytes(4))).to_bytes(16)


def _apply_keystream(key: bytes, nonce: bytes, data: bytes) -> bytes:
    counters = (
        nonce + count.to_bytes(4) for count in range(2, 2 + (len(data) + 15) // 16)
    )
    keystream = b"".join(
        _encrypt_block(key, counter).to_bytes(16) for counter in counters
    )
    return bytes(map(xor, data, keystream))


def aes_gcm_encrypt(key: bytes, associated: str, plaintext: bytes) -> bytes:
    nonce = os.urandom(12)
    ciphertext = _apply_keystream(key, nonce, plaintext)
    return (
        nonce
        + ciphertext
        + _compute_auth_tag(key, nonce, associated.encode(), ciphertext)
    )


@cache
def unseal(key: bytes, associated: str, sealed: bytes) -> bytes | None:
    """Return the decrypted plaintext, or None if authentication fails."""
    nonce = sealed[:12]
    ciphertext = sealed[12:-16]
    tag = sealed[-16:]
    if len(sealed) < 28 or tag != _compute_auth_tag(
        key, nonce, associated.encode(), ciphertext
    ):
        return None
    return _apply_keystream(key, nonce, ciphertext)
