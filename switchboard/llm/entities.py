"""Detect personally identifiable information (PII) and secrets in text."""

from __future__ import annotations

import ipaddress
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from switchboard.llm.names import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    NAME_STOPWORDS,
    SYLLABLE_LETTERS,
    TITLES,
    UNKNOWN,
)
from switchboard.llm.surrogates import (
    iban_remainder,
    luhn_remainder,
    to_mask,
    masked_shape,
)

_NATIONAL_DIGITS = 10


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    """The canonical entity value, independent of how this mention is formatted."""
    shape: str
    """The format a surrogate must preserve. It does not reveal the value."""


class EntityRule(NamedTuple):
    kind: str
    hint: str
    """A prefilter regex that Arrow evaluates in linear time. It must match any text that ``pattern`` matches."""
    pattern: str
    read: Callable[[str], tuple[str, str] | None]
    """Parser that returns the value and shape of a match, or None for a false positive."""


def _keep_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _parse_secret(text: str) -> tuple[str, str]:
    if regex.fullmatch("[0-9a-f]{16,}|[0-9A-F]{17,}", text):
        return text.lower(), masked_shape("x" * len(text))
    return text, masked_shape(to_mask(text))


def _parse_email(text: str) -> tuple[str, str]:
    address, dot, tld = text.lower().rpartition(".")
    return text.lower(), masked_shape(to_mask(address), suffix=dot + tld)


def _parse_iban(text: str) -> tuple[str, str] | None:
    value = _keep_alphanumeric(text)
    return (
        (value, masked_shape(to_mask(value[4:]), value[:2]))
        if iban_remainder(value) == 1
        else None
    )


def _parse_card(text: str) -> tuple[str, str] | None:
    value = _keep_alphanumeric(text)
    return (
        (value, masked_shape("9" * (len(value) - 2), value[0]))
        if luhn_remainder(value) == 0
        else None
    )


def _parse_phone(text: str) -> tuple[str, str] | None:
    """Normalise a phone number to its national digits, dropping any country code or trunk prefix zero."""
    if not 8 <= len(_keep_alphanumeric(text)) <= 15:
        return None
    value = _keep_alphanumeric(
        regex.sub(r"^\+(\d{1,3}(?=\D)|[17]|\d\d)", "", text)
    ).lstrip("0")[-_NATIONAL_DIGITS:]
    return (value, masked_shape("2992999999"[: len(value)])) if value else None


def _parse_national_id(text: str) -> tuple[str, str]:
    return _keep_alphanumeric(text), masked_shape("992929992")


def _parse_ipv4(text: str) -> tuple[str, str] | None:
    return (
        (text, to_mask(text))
        if all(int(octet) < 256 for octet in text.split("."))
        else None
    )


def _parse_ipv6(text: str) -> tuple[str, str] | None:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return text.lower(), masked_shape(regex.sub("[^:]", "x", text[1:]), text[0].lower())


_SECRET_KEYWORD = (
    "(?i:password|passwd|passphrase|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_KEY_PREFIX = "(?:AIza|gh[opsru]_|[rs]k_(?:live|test)_|sk-|xox[abprs]-|Bearer )"
_OWN_START = r"(?<!\w|[0-9][.-])"
_OWN_END = r"(?!\w|[.-][0-9])"

# Earlier rules take precedence when matches overlap. \K excludes the preceding text from the match.
_ENTITY_RULES = (
    EntityRule(
        "secret",
        "PRIVATE KEY-",
        r"-BEGIN [A-Z ]*PRIVATE KEY-----\s*\K[A-Za-z0-9+/=\s]+(?=\n-)",
        _parse_secret,
    ),
    EntityRule("secret", "A[KS]IA", r"\bA[KS]IA\K[A-Z0-9]{16}\b", _parse_secret),
    EntityRule(
        "secret",
        _KEY_PREFIX,
        rf"\b{_KEY_PREFIX}\K[A-Za-z0-9_.-]{{19,}}[A-Za-z0-9]",
        _parse_secret,
    ),
    EntityRule(
        "secret",
        rf"{_SECRET_KEYWORD}[\"']? *[:=]",
        rf"{_SECRET_KEYWORD}(?:[\"']? *[:=] *(?:[\"']|(?=\S{{0,64}}[0-9]))|=)\K[^\s\"'\0]{{5,}}[\w=]",
        _parse_secret,
    ),
    EntityRule(
        "email",
        "@",
        r"(?<!\w)\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}(?!\p{L})",
        _parse_email,
    ),
    EntityRule(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _parse_iban,
    ),
    EntityRule(
        "ipv6",
        "[0-9a-fA-F]{4}:",
        r"(?<![\w:])[23fF][0-9a-fA-F]{3}(?::[0-9a-fA-F]{0,4}){2,7}\b",
        _parse_ipv6,
    ),
    EntityRule(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<!\w|[0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
        _parse_ipv4,
    ),
    EntityRule(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        rf"{_OWN_START}(?:\+?1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_OWN_END}",
        lambda text: _parse_phone(_keep_alphanumeric(text)[-_NATIONAL_DIGITS:]),
    ),
    EntityRule(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        rf"{_OWN_START}(?<!\+)(?:[2-6][0-9]{{3}}([ -]?)(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{4,5}})"
        rf"|[3-6][0-9]{{12,18}}){_OWN_END}",
        _parse_card,
    ),
    EntityRule(
        "national_id",
        "[0-9]-[0-9]{2}-[0-9]",
        rf"{_OWN_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_OWN_END}",
        _parse_national_id,
    ),
    EntityRule(
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}(?!\w)",
        _parse_phone,
    ),
)

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_NAME_HINT = rf"(?:{'|'.join([*TITLES, *_GENDER_BY_NAME])})\.? \p{{Lu}}"
_NAME_WORD = rf"(?!(?:{'|'.join([*NAME_STOPWORDS, *TITLES])})\b)(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?\b"
_INITIAL = r"(?: \p{Lu}\.)?"
_FULL_NAME = (
    rf"\b(?:(?P<title>{'|'.join(TITLES)})\.?(?: (?P<word>{_NAME_WORD}){_INITIAL}){{1,3}}"
    rf"|(?P<word>{'|'.join(_GENDER_BY_NAME)})(?! (?P=word)\b){_INITIAL}(?: (?P<word>{_NAME_WORD})){{1,2}})"
)


def _name_shape(word: str, is_given_name: bool, gender: str) -> str:
    """Return a name's type, gender and script. Infer gender from known given names or Cyrillic/Greek surname endings."""
    script = unicodedata.name(word[-1], "").partition(" ")[0].lower()
    if is_given_name:
        gender = _GENDER_BY_NAME.get(word, gender)
    elif script == "cyrillic":
        gender = FEMALE if word[-1] in "ая" else MALE
    elif script == "greek":
        gender = MALE if word[-1] == "ς" else FEMALE
    else:
        gender = UNKNOWN
    return f"{'given' if is_given_name else 'family'} {gender} {script if script in SYLLABLE_LETTERS else 'latin'}"


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or known given name, and yield every occurrence of each of their words."""
    entities_by_word = {}
    for match in regex.finditer(_FULL_NAME, text):
        words = match.captures("word")
        for position, word in enumerate(words):
            is_given_name = position < len(words) - 1 and (
                position == 0 or word in _GENDER_BY_NAME
            )
            entity = word.lower(), _name_shape(
                word, is_given_name, TITLES.get(match["title"], UNKNOWN)
            )
            entities_by_word[word] = entities_by_word[word.upper()] = (
                entities_by_word.get(word, entity)
            )
    for match in (
        regex.finditer(r"\b(?:O')?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?\b", text)
        if entities_by_word
        else ()
    ):
        if match[0] in entities_by_word:
            yield Mention(*match.span(), "name", *entities_by_word[match[0]])


def _find_text_mentions(
    text: str, rules: list[EntityRule], include_names: bool
) -> list[Mention]:
    mentions = []
    for rule in rules:

        def record_and_mask(match: regex.Match, rule: EntityRule = rule) -> str:
            if not (entity := rule.read(match[0])):
                return match[0]
            mentions.append(Mention(*match.span(), rule.kind, *entity))
            return "\0" * len(match[0])

        text = regex.sub(rule.pattern, record_and_mask, text)
    return sorted([*mentions, *(_find_name_mentions(text) if include_names else ())])


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted, non-overlapping mentions for each text with a match. Texts must be non-null."""
    prefilters = [*(rule.hint for rule in _ENTITY_RULES), _NAME_HINT]
    is_candidate = np.array(
        [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in prefilters
        ]
    )
    for row in np.flatnonzero(is_candidate.any(axis=0)).tolist():
        text = texts[row].as_py()
        if mentions := _find_text_mentions(
            text,
            [_ENTITY_RULES[i] for i in np.flatnonzero(is_candidate[:-1, row])],
            is_candidate[-1, row],
        ):
            yield row, text, mentions
