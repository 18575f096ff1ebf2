"""Strict JSON parsing: exactly one object per line, with no type coercion of its fields.

``from_json`` is too permissive for this: it ignores trailing text and coerces numbers and nested objects to
strings.
"""

from __future__ import annotations

import json


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Keep integer literals as raw bytes to distinguish them from strings and floats.
_decode = json.JSONDecoder(parse_int=str.encode, parse_constant=_reject_constant).decode


def parse_object(line: str | bytes) -> dict | None:
    """Parse a JSON object, or return None if invalid. Duplicate keys keep the last value. Bytes must be UTF-8."""
    try:
        record = _decode(line if isinstance(line, str) else line.decode())
    except (ValueError, RecursionError):
        return None
    return record if isinstance(record, dict) else None


def text(value: object) -> bytes | None:
    """Return a field's UTF-8 bytes if it is a string without lone surrogates, otherwise None."""
    try:
        return value.encode() if isinstance(value, str) else None
    except UnicodeEncodeError:
        return None


def get_digits(value: object) -> bytes | None:
    """Return a field's digits if it is an unsigned integer, otherwise None."""
    return value if isinstance(value, bytes) and value.isdigit() else None
