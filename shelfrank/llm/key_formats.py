"""Detect secrets by their structure. Each detector returns the name of the format, or None.

Public keys, certificates, digests and random bytes all return None, even though they are valid base64 or hex.
"""

import base64
import binascii
import json
import re

# DER tags, including the context-specific tag for elliptic-curve key parameters.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_PARAMETERS = 0xA0
# Encoded OIDs of key algorithms, followed by the OID prefixes of password-based encryption schemes.
_KEY_ALGORITHMS = {
    "2a864886f70d010101": "rsa",
    "2a864886f70d01010a": "rsa-pss",
    "2a8648ce380401": "dsa",
    "2a8648ce3d0201": "ec",
    "2b656e": "x25519",
    "2b656f": "x448",
    "2b6570": "ed25519",
    "2b6571": "ed448",
}
_PASSWORD_SCHEMES = ("2a864886f70d0105", "2a864886f70d010c")
_CURVE_BYTES = (24, 28, 32, 48, 64, 66)
# Valid JWT signature lengths in bytes, by algorithm.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(128, 1025)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_BLOCK = re.compile(rb"-----BEGIN [A-Z0-9 ]++-----([A-Za-z0-9+/=\s\\]++)-----END ")
_LINE_BREAKS = re.compile(r"\s|\\[nr]")


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, ignoring padding and real or escaped newlines. Return b'' if invalid."""
    encoded = _LINE_BREAKS.sub("", text).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key(data: bytes) -> str | None:
    """Detect a DER or OpenSSH private key, either as raw bytes or inside a PEM block."""
    blobs = [data, *(from_base64(body.decode()) for body in _PEM_BLOCK.findall(data))]
    return next(
        filter(
            None, (_detect_der_key(blob) or _detect_openssh_key(blob) for blob in blobs)
        ),
        None,
    )


def detect_signed_jwt(token: str) -> str | None:
    """Detect a JWT whose signature length matches the algorithm in its header."""
    header, _, signature = map(from_base64, token.split("."))
    try:
        algorithm = json.loads(header)["alg"]
        return (
            f"jwt-{algorithm.lower()}"
            if len(signature) in _SIGNATURE_BYTES[algorithm]
            else None
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return None


def detect_basic_auth(data: bytes) -> str | None:
    """Detect decoded HTTP Basic auth credentials (``user:password``)."""
    return "http-basic" if re.fullmatch(rb"[!-9;-~]+:[ -~]+", data) else None


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements into (tag, value) pairs. Return [] unless they span the input exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _detect_der_key(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]) or len(outer := _parse_der_elements(data)) != 1:
        return None
    fields = _parse_der_elements(outer[0][1])
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and values[0] in (b"\0", b"\1")
        and _parse_der_elements(values[2])
    ):
        algorithm = _KEY_ALGORITHMS.get(_parse_algorithm_oid(values[1]))
        return algorithm and f"pkcs8-{algorithm}"
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "pkcs8-encrypted"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and values[0] == b"\1"
        and len(values[1]) in _CURVE_BYTES
    ):
        return "sec1-ec" if all(tag >= _PARAMETERS for tag in tags[2:]) else None
    if tags[:9] == [_INTEGER] * 9:
        _, modulus, _, _, p, q = map(int.from_bytes, values[:6])
        return "pkcs1-rsa" if 1 < p * q <= modulus and modulus % (p * q) == 0 else None
    if tags == [_INTEGER] * 6:
        version, p, q = map(int.from_bytes, values[:3])
        return "dsa" if version == 0 and q > 1 and p % q == 1 else None
    return None


def _parse_algorithm_oid(identifier: bytes) -> str:
    elements = _parse_der_elements(identifier)
    return elements[0][1].hex() if elements and elements[0][0] == _OBJECT_ID else ""


def _detect_openssh_key(data: bytes) -> str | None:
    """Detect the OpenSSH private key layout: cipher, KDF, KDF options, key count, public keys, private section."""
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    offset = _skip_ssh_strings(data, len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh"
        if 0 < num_keys < len(data)
        and _skip_ssh_strings(data, offset + 4, num_keys + 1) == len(data)
        else None
    )


def _skip_ssh_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
    return offset
