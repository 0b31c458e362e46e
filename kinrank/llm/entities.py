"""Detect personally identifiable information (PII) and credentials in a single text."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from kinrank.llm.names import (
    CLOSING_SURNAMES,
    CONNECTIVES,
    KIND_OF_GIVEN_NAME,
    LEADING_SURNAMES,
    NAME_KINDS,
    TITLES,
)


def luhn_remainder(digits: str) -> int:
    values = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip_address(identity: str) -> bool:
    try:
        ipaddress.ip_address(identity)
    except ValueError:
        return False
    return any(map(str.isdigit, identity))


class Detector(NamedTuple):
    """A regex-based entity detector.

    The first capture group of ``pattern`` is an entity if its normalized value passes ``accepts``.
    ``triggers`` is a prefilter: a text with none of its characters cannot match and is skipped.
    """

    kind: str
    triggers: str
    pattern: str
    accepts: Callable[[str], bool] = bool


DIGITS = "0123456789"
_KEYWORD = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)"


def _number_pattern(pattern: str) -> str:
    """Wrap a pattern of ASCII digits so that it cannot match inside a longer number or word."""
    return rf"(?a)(?<!\w)(?<!\d[.-]){pattern}(?!\w|[.-]\d)"


DETECTORS = [
    Detector("email", "@", r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"),
    Detector(
        "secret",
        "=:",
        _KEYWORD + r"""["']? ?[=:] ?["']([^\s"'\udc80-\udcff]{8,})["']""",
    ),
    Detector("secret", "=:", _KEYWORD + r" ?[=:] ?(?=[\w+/-]*\d)([\w+/-]{8,})"),
    Detector("secret", "K_-", r"\b(?:AKIA|gh[oprsu]_|sk-|sk_live_)([A-Za-z0-9]{16,})"),
    Detector("secret", "-", r"xox[abprs]-([A-Za-z0-9-]{16,})"),
    Detector("secret", "B", r"(?a)Bearer (?=[\w.+/-]*\d)([\w.+/-]{15,}\w)"),
    Detector("secret", "J", r"(?a)eyJ(?<![\w-]eyJ)([\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"),
    Detector("secret", "@", r"(?a)://[\w.%-]+:([\w.%!$&*+=~-]+)@"),
    Detector(
        "secret",
        "-",
        r"(?a)-BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}\s*+([A-Za-z\d+/=\s]{16,})",
    ),
    Detector(
        "iban",
        DIGITS,
        _number_pattern(r"([A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)"),
        lambda identity: iban_remainder(identity) == 1,
    ),
    Detector(
        "card",
        DIGITS,
        _number_pattern(r"(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"),
        # A 16-digit number is still sensitive even if a typo makes it fail the Luhn check.
        lambda identity: len(identity) == 16 or luhn_remainder(identity) == 0,
    ),
    Detector("ssn", "-", _number_pattern(r"(\d{3}-\d{2}-\d{4})")),
    Detector(
        "ipv4", DIGITS, _number_pattern(r"((?:\d{1,3}\.){3}\d{1,3})"), _is_ip_address
    ),
    Detector(
        "ipv6",
        ":",
        r"(?ai)(?<![\w:])([\da-f]{4}(?:::?[\da-f]{1,4}){1,7})\b",
        _is_ip_address,
    ),
    Detector(
        "phone",
        DIGITS,
        _number_pattern(r"(?:1-)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"),
    ),
    Detector(
        "phone",
        "+",
        _number_pattern(r"\+(?:\d{1,3}[ .-]|\d)(\(?\d(?:[ ().-]{0,2}\d){6,13})"),
    ),
]

_CAPITALIZED = r"\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}++)?"
_SHORT_TITLE = r"(?:Mrs?|Ms|Mme|Sra|Dr|Prof|MRS?|MS|MME|SRA|DR|PROF)\."
_WORD = regex.compile(rf"\b{_CAPITALIZED}\b")
# Initials and particles may appear between the words of a name, and are not reported as entities.
_NAME_INFIXES = r"(?: (?:\p{Lu}\.|v[ao]n|de[lnr]?|d[aiu]|l[ae]|bin))*"
_TITLE_OR_WORD = rf"(?:{_SHORT_TITLE}|{_CAPITALIZED})"
_NAME_LIKE = regex.compile(
    rf"\b{_TITLE_OR_WORD}(?:{_NAME_INFIXES} {_TITLE_OR_WORD})+\b"
)


def normalize_entity(kind: str, surface_form: str) -> str:
    """Return the canonical form shared by all spellings of an entity."""
    if kind == "secret":
        return surface_form
    if kind in NAME_KINDS or kind in ("email", "ipv4", "ipv6"):
        return surface_form.lower()
    return "".join(filter(str.isalnum, surface_form))


def find_entities(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` per entity, keeping the leftmost-longest match on overlap."""
    previous_end = 0
    for start, end, kind in sorted(
        [*_find_pattern_entities(text), *_find_person_names(text)],
        key=lambda e: (e[0], -e[1]),
    ):
        if start >= previous_end:
            yield start, end, kind
            previous_end = end


def _find_pattern_entities(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, triggers, pattern, is_valid in DETECTORS:
        if any(trigger in text for trigger in triggers):
            for match in re.finditer(pattern, text):
                if is_valid(normalize_entity(kind, match[1])):
                    yield *match.span(1), kind


def _find_person_names(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield all occurrences of words from names that start with a title or known given name."""
    kind_by_word: dict[str, str] = {}
    for match in _NAME_LIKE.finditer(text):
        for word, kind in _extract_name_tokens(
            [word.lower() for word in _WORD.findall(match[0])]
        ):
            kind_by_word.setdefault(word, kind)
    if kind_by_word:
        for match in _WORD.finditer(text):
            if kind := kind_by_word.get(match[0].lower()):
                yield *match.span(), kind


def _extract_name_tokens(words: list[str]) -> Iterator[tuple[str, str]]:
    """Yield ``(token, kind)`` for each name token in a sequence of capitalized words."""
    end, has_name = 0, False
    for position, word in enumerate(words):
        # A trailing given name alone, as in "Santa Barbara", does not indicate a person.
        if position == len(words) - 1 and not has_name:
            break
        if position >= end and (given_name_kind := _infer_name_kind(word)):
            end = _find_name_end(words, position)
            name_tokens = words[position + (word in TITLES) : end]
            has_name |= bool(name_tokens)
            for index, token in enumerate(name_tokens):
                is_first_or_middle = index < min(2, len(name_tokens) - 1)
                yield token, KIND_OF_GIVEN_NAME.get(
                    token, given_name_kind if is_first_or_middle else "surname"
                )


def _infer_name_kind(word: str) -> str | None:
    return TITLES.get(word) or KIND_OF_GIVEN_NAME.get(word)


def _find_name_end(words: list[str], start: int) -> int:
    """Return a name's exclusive end index: a connective, the next name, or the end of ``words``."""
    for position in range(start + 1, len(words)):
        previous = words[position - 1]
        word = words[position]
        expects_surname = bool(_infer_name_kind(previous))
        if word in LEADING_SURNAMES and previous in TITLES:
            continue
        if word in CLOSING_SURNAMES and expects_surname and position == len(words) - 1:
            continue
        starts_next_name = word in TITLES or (
            word in KIND_OF_GIVEN_NAME and not expects_surname
        )
        if starts_next_name or word in CONNECTIVES:
            return position
    return len(words)
