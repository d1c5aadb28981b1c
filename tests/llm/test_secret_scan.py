"""All keys, tokens and passwords in this module are synthetic test data, not real credentials."""

import base64
import json
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.key_formats import detect_private_key, detect_signed_jwt
from shelfrank.llm.secret_scan import find_secrets
from tests.llm.texts import collect_column, collect_sorted_rows, make_documents_df


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return encode_der(
        0x30,
        *(
            encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))
            for value in values
        ),
    )


def encode_algorithm_id(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def token(header: object, signature_length: int) -> str:
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_length)),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def fixed_rule_spans(text: str) -> list[tuple[str, int, int]]:
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(pattern, text, re.A | re.I)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


P, Q = 2**521 - 1, 2**127 - 1
RSA = integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11)
PUBLIC = encode_der(
    0x30, encode_algorithm_id("2b6570"), encode_der(3, bytes(range(33)))
)
KEYS = {
    "pkcs1-rsa": RSA,
    "dsa": integers(0, 2 * P + 1, P, 2, 3, 4),
    "sec1-ec": encode_der(0x30, encode_der(2, b"\1"), encode_der(4, bytes(range(32)))),
    "pkcs8-ed25519": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_id("2b6570"),
        encode_der(4, encode_der(4, bytes(range(32)))),
    ),
    "pkcs8-encrypted": encode_der(
        0x30, encode_algorithm_id("2a864886f70d01050d"), encode_der(4, bytes(range(64)))
    ),
    "openssh": b"openssh-key-v1\0"
    + strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + strings(b"public", b"private"),
}


@pytest.mark.parametrize("name", KEYS)
def test_private_key_detection_requires_consistent_lengths(name):
    assert [
        detect_private_key(data)
        for data in (KEYS[name], KEYS[name][:-1], KEYS[name] + b"\0")
    ] == [name, None, None]


@given(st.binary(max_size=30), st.sampled_from([b"", b"\x30", b"openssh-key-v1\0"]))
def test_arbitrary_bytes_are_not_detected_as_private_keys(data, prefix):
    assert (
        detect_private_key(prefix + data[:20]) is None
        and detect_private_key(encode_der(0x30, data[:15])) is None
    )


@pytest.mark.parametrize(
    "header", [{"alg": "HS512"}, {"alg": "none"}, {"alg": []}, {"typ": "JWT"}, ["alg"]]
)
def test_jwt_detection_requires_algorithm_matching_signature_length(header):
    assert detect_signed_jwt(token(header, 32)) is None


def test_encoded_secrets_are_reported_only_when_structurally_valid(spark):
    secrets = {
        encode_pem(RSA): ("key", "pkcs1-rsa"),
        encode_pem(RSA).replace("\n", "\\n"): ("key", "pkcs1-rsa"),
        textwrap.fill(b64(RSA), 64): ("key", "pkcs1-rsa"),
        b64(encode_pem(KEYS["openssh"]).encode()): ("key", "openssh"),
        b64(KEYS["pkcs8-ed25519"]): ("key", "pkcs8-ed25519"),
        KEYS["sec1-ec"].hex(":").upper(): ("key", "sec1-ec"),
        token({"alg": "HS256"}, 32): ("token", "jwt-hs256"),
        f"Basic {b64(b'someone:something')}": ("login", "http-basic"),
    }
    non_secrets = [
        encode_pem(PUBLIC, "PUBLIC KEY"),
        encode_pem(RSA[:-9]),
        b64(bytes(range(90))),
        token({"alg": "HS256"}, 9),
    ]
    non_secrets += [
        b64(integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)),
        "Basic training",
    ]
    actual = collect_column(
        find_secrets(
            make_documents_df(
                spark, [f"😀 {text} ." for text in [*secrets, *non_secrets]]
            )
        ),
        "secrets",
    )
    expected = [
        [(kind, 2, 2 + len(text), evidence)]
        for text, (kind, evidence) in secrets.items()
    ]
    assert [
        [tuple(span.values()) for span in doc_spans] for doc_spans in actual
    ] == expected + [[]] * len(non_secrets)


def test_overlapping_fixed_rule_matches_are_redacted_as_one_span(spark):
    texts = [
        f"é TOKEN = '{'ab12' * 6}' x",
        "token=short secret:longer",
        "ſecret=abcdefg",
        "token=token=a",
    ]
    texts += [
        "f" * 100_000,
        "AKIA" + "X" * 15,
        "xAKIA" + "X" * 16,
        'Api_Key":  "a.b-c/d',
        "a" * 23,
    ]
    rows = collect_sorted_rows(find_secrets(make_documents_df(spark, [*texts, None])))
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in rows
    ]
    assert spans == [*map(fixed_rule_spans, texts), []]
    assert (rows[0]["redacted_text"], rows[-1]["redacted_text"]) == (
        "é [ASSIGN]' x",
        None,
    )
