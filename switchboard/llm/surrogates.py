"""Generate format-preserving surrogates from an entity's keyed digest and shape."""

from __future__ import annotations

import hashlib
import string
import struct
from collections.abc import Iterator, Sequence
from itertools import count

from switchboard.llm.names import (
    NAME_SUFFIXES,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    SYLLABLE_LETTERS,
    UNKNOWN,
)

# After this many collisions, a format is considered exhausted and longer surrogates are generated.
_ATTEMPTS_PER_LENGTH = 16
_SEPARATOR = "\t"
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_FORMATTED_KINDS = ("card", "iban", "national_id", "phone")

# The alphabet for each mask placeholder. Any other character is a literal.
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "я": "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "ω": "αβγδεζηθικλμνξοπρστυφχψω",
    "!": "!#$%&*?^",
    "2": "23456789",
    "x": "0123456789abcdef",
}


def to_mask(text: str) -> str:
    """Replace each letter, digit and symbol with the placeholder for its character class."""

    def get_placeholder(character: str) -> str:
        fallback = "a" if character.isalnum() else character
        return next(
            (name for name, alphabet in _ALPHABETS.items() if character in alphabet),
            fallback,
        )

    return "".join(map(get_placeholder, text))


def masked_shape(mask: str, prefix: str = "", suffix: str = "") -> str:
    return _SEPARATOR.join([prefix, suffix, mask])


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _random_integers(seed: bytes) -> Iterator[int]:
    for block in count():
        yield from struct.unpack(
            "<16I", hashlib.sha512(seed + block.to_bytes(4)).digest()
        )


def _random_choice(rng: Iterator[int], choices: Sequence):
    return choices[next(rng) % len(choices)]


def _fill_mask(rng: Iterator[int], mask: str) -> str:
    return "".join(
        _random_choice(rng, _ALPHABETS.get(character, character)) for character in mask
    )


def _generate_name(rng: Iterator[int], shape: str, attempt: int) -> str:
    role, gender, script = shape.split()
    if gender == UNKNOWN:
        gender = _random_choice(rng, (FEMALE, MALE))
    if role == "given" and attempt < _ATTEMPTS_PER_LENGTH // 2:
        return _random_choice(rng, GIVEN_NAMES[script, gender]).lower()
    stem = "".join(
        _random_choice(rng, letters)
        for letters in SYLLABLE_LETTERS[script] * (2 + attempt // _ATTEMPTS_PER_LENGTH)
    )
    return stem + _random_choice(rng, NAME_SUFFIXES[script][role][gender])


def draw(kind: str, digest: bytes, shape: str, attempt: int) -> str:
    """Generate an entity's deterministic surrogate for the given attempt, with valid check digits where needed."""
    rng = _random_integers(digest + f"{attempt} {shape}".encode())
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind == "name":
        return _generate_name(rng, shape, attempt)
    if kind == "ipv4":
        octets = (
            _random_choice(rng, range(1, 255) if extra_length else _OCTETS[len(part)])
            for part in shape.split(".")
        )
        return (
            ".".join(map(str, octets))
            if extra_length < 2
            else "fd" + _fill_mask(rng, "xx" + ":xxxx" * 7)
        )
    prefix, suffix, mask = shape.split(_SEPARATOR, 2)
    body = _fill_mask(rng, mask + "9" * extra_length)
    if kind == "card":
        return f"{prefix}{body}{-luhn_remainder(f'{prefix}{body}0') % 10}"
    if kind == "iban":
        return f"{prefix}{98 - iban_remainder(f'{prefix}00{body}'):02}{body}"
    return prefix + body + suffix


def match_original_format(original: str, kind: str, value: str, surrogate: str) -> str:
    """Format the ``surrogate`` for ``value`` with the case, grouping and any country code of ``original``."""
    if kind in _FORMATTED_KINDS:
        positions = [
            index for index, character in enumerate(original) if character.isalnum()
        ][-len(value) :]
        replacements = dict(zip(positions, surrogate, strict=False))
        return (
            "".join(
                replacements.get(index, character)
                for index, character in enumerate(original)
            )
            + surrogate[len(value) :]
        )
    if original != value and original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if kind == "name" else surrogate
