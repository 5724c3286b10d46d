import pytest
from pyspark.sql import functions as F

from tests.support.aes_gcm import unseal
from tests.support.rows import DAY, day, make_df, values
from tests.support.sales import KEY_CODES, make_sales_row, make_sales_df
from tests.support.sessions import get_query_plan
from trastienda.sales.keysets import KeysetRing, decrypt_exports, parse_keyset
from trastienda.sales.retirement import key_usage
from trastienda.sales.views import PROFILES

# Test-only keyset generated with Tink 1.16; these random keys protect no real data. It contains a
# disabled key, a 128-bit key, a raw key and the primary key. Each key was used to encrypt the
# plaintext "123", with its label in CIPHERTEXTS as the associated data.
KEYSET = bytes.fromhex(
    "08fad5d4f60812640a580a30747970652e676f6f676c65617069732e636f6d2f676f6f676c652e63727970746f2e"
    "74696e6b2e41657347636d4b657912221a200ed7c200da583f0662bb2a3b294ba8f899e5357ff8468cf559f04d0e"
    "e7b2a1121801100218fbf9acbd09200112540a480a30747970652e676f6f676c65617069732e636f6d2f676f6f67"
    "6c652e63727970746f2e74696e6b2e41657347636d4b657912121a105e8a90f000647c4462e2e230a4eb2b601801"
    "100118f8eb99e606200112640a580a30747970652e676f6f676c65617069732e636f6d2f676f6f676c652e637279"
    "70746f2e74696e6b2e41657347636d4b657912221a20e1f2dabfa381552b140e1ad5f897a536b393c424a4ce7b79"
    "b4bf80dcb3aaa7151801100118afd496c20d200312640a580a30747970652e676f6f676c65617069732e636f6d2f"
    "676f6f676c652e63727970746f2e74696e6b2e41657347636d4b657912221a202610239cdea7cceac47eb64e0423"
    "7e00f65f6138ba5df99b25f26ef8d1d8811e1801100118fad5d4f6082001"
)
CIPHERTEXTS = {
    "disabled": "0197ab3cfbb1eba9fb0ce1d3374a165228f10e4448ec12550714350806d7a65369b2bb69",
    "old": "016cc675f82f39a0885e4e698da21118ecc075dd70aebf4443e6bd328a49972d2b601135",
    "raw": "fc1746f4efd996fa445d855d9731aec666a7785181c0540e0cbea7e2b1c75e",
    "new": "018ed52afae62cf7ada5ef360d1db546fccc61feff366b862a1bd6c98e77d0d71c879f01",
}


@pytest.fixture
def keysets(spark):
    rows = [(name, code, KEYSET) for name in "ab" for code in KEY_CODES[name]]
    return make_df(spark, "column_keys", rows)


def test_decrypts_values_with_any_enabled_key(spark, keysets):
    documents = {**CIPHERTEXTS, "moved": CIPHERTEXTS["new"], "empty": ""}
    rows = [
        make_sales_row(code, customer_document=bytes.fromhex(documents[code]))
        for code in documents
    ]
    decrypted_df = decrypt_exports(make_sales_df(spark, rows), keysets, strict=False)
    assert dict(values(decrypted_df, "internal_code", "customer_document")) == {
        **dict.fromkeys(["old", "raw", "new"], "00000123"),
        **dict.fromkeys(["disabled", "moved", "empty"]),
    }
    plan = get_query_plan(decrypted_df, "extended").lower()
    assert not any(key.secret.hex()[:16] in plan for key in parse_keyset(KEYSET))


def test_key_is_in_use_only_if_it_decrypts_a_value(spark, keysets):
    def make_encrypted_row(code, label, **columns):
        return make_sales_row(
            code, customer_document=bytes.fromhex(CIPHERTEXTS[label]), **columns
        )

    rows = [
        make_encrypted_row("raw", "raw"),
        make_encrypted_row("raw", "raw", partition_date=day(-1)),
    ]
    rows += [
        make_encrypted_row("disabled", "disabled"),
        make_encrypted_row("moved", "old"),
        make_sales_row("anonymous"),
    ]
    usage_df = key_usage(make_sales_df(spark, rows), keysets)
    assert usage_df.count() == 40
    assert values(
        usage_df.where("key_set = 'a' AND code = 'C_ID'").drop("key_set", "code")
    ) == [
        (0x6CC675F8, "enabled", False, 0, None, 0, True),
        (0x8ED52AFA, "enabled", True, 0, None, 0, False),
        (0x97AB3CFB, "disabled", False, 0, None, 1, False),
        (0xD845AA2F, "enabled", False, 2, DAY, 0, False),
    ]


def test_encrypts_new_values_with_primary_key(spark, keysets):
    encrypted_col = KeysetRing(keysets).encrypt(
        F.lit("Ana"), "customer_name", PROFILES["b"].protection
    )
    ciphertext = spark.range(1).select(encrypted_col).first()[0]
    assert CIPHERTEXTS["new"].startswith(ciphertext[:5].hex())
    assert unseal(parse_keyset(KEYSET)[0].secret, "1", ciphertext[5:]) == b"Ana"


@pytest.mark.parametrize(
    "data", [b"", KEYSET[:-10], KEYSET[:108], b"\xff" * 32, b"\x10\x01"]
)
def test_parse_keyset_rejects_invalid_bytes(data):
    with pytest.raises(ValueError):
        parse_keyset(data)
