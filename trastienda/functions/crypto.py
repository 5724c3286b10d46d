"""AES-GCM and HMAC expressions. A ciphertext consists of the nonce, encrypted data and tag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONCE_BYTES = 12
TAG_BYTES = 16

# The SHA-256 block size and the ipad and opad bytes from RFC 2104.
_HMAC_BLOCK_BYTES = 64
_HMAC_INNER_PAD = 0x36
_HMAC_OUTER_PAD = 0x5C


def encrypt(plaintext: Column, key: Column, associated_data: Column) -> Column:
    """Encrypt with a fresh random nonce. Null input returns null."""
    return F.aes_encrypt(
        plaintext.cast("binary"),
        key,
        mode=F.lit("GCM"),
        aad=associated_data.cast("binary"),
    )


def decrypt(ciphertext: Column, key: Column, associated_data: Column) -> Column:
    """Return the plaintext bytes, or null if authentication fails."""
    return F.try_aes_decrypt(
        ciphertext, key, mode=F.lit("GCM"), aad=associated_data.cast("binary")
    )


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def hmac_pads(key: Column) -> Column:
    """Return the ``inner`` and ``outer`` padded keys. Compute them once rather than per row."""
    key_hex = F.when(F.length(key) > _HMAC_BLOCK_BYTES, F.sha2(key, 256)).otherwise(
        F.hex(key)
    )
    octets = F.regexp_extract_all(
        F.rpad(key_hex, 2 * _HMAC_BLOCK_BYTES, "0"), F.lit(".."), 0
    )

    def xor_key(pad: int) -> Column:
        def xor_octet(octet: Column) -> Column:
            return F.lpad(
                F.hex(F.conv(octet, 16, 10).cast("int").bitwiseXOR(pad)), 2, "0"
            )

        return F.unhex(F.array_join(F.transform(octets, xor_octet), ""))

    return F.struct(
        xor_key(_HMAC_INNER_PAD).alias("inner"), xor_key(_HMAC_OUTER_PAD).alias("outer")
    )


def hmac_sha256(message: Column, pads: Column) -> Column:
    """Return the HMAC-SHA256 as 64 lowercase hex digits, given the key's :func:`hmac_pads`."""
    inner_digest = F.unhex(F.sha2(F.concat(pads["inner"], message.cast("binary")), 256))
    return F.sha2(F.concat(pads["outer"], inner_digest), 256)
