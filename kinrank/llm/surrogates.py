"""Keyed surrogate generation that preserves an entity's type, gender, script and format."""

import hmac
import os
import string
from random import Random

from kinrank.llm.entities import iban_remainder, luhn_remainder
from kinrank.llm.names import (
    NAME_SUFFIXES,
    GIVEN_NAMES,
    NAME_KINDS,
    LETTERS_BY_SCRIPT,
    get_unicode_script,
)

# After this many collisions, widen the format as far as the entity type allows.
MAX_ATTEMPTS = 12
ATTEMPTS_WITH_REAL_NAMES = 3

OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
ALL_OCTETS = range(1, 255)


def propose(secret: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate a candidate surrogate that can't be predicted or reversed without ``secret``."""
    rng = _keyed_rng(secret, kind, identity, attempt)
    if attempt >= MAX_ATTEMPTS:
        identity = _widen_template(kind, identity, attempt - MAX_ATTEMPTS + 1)
    match kind:
        case "email":
            local_part, _, domain = identity.rpartition("@")
            host, _, tld = domain.rpartition(".")
            new_host = _randomize_preserving_format(
                host, _keyed_rng(secret, "domain", domain, 0)
            )
            return f"{_randomize_preserving_format(local_part, rng)}@{new_host}.{tld}"
        case "card":
            payload = identity[0] + _randomize_preserving_format(identity[1:-1], rng)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            country = identity[:2]
            account = _randomize_preserving_format(identity[4:], rng)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4" if attempt >= MAX_ATTEMPTS:
            return ".".join(map(str, rng.choices(ALL_OCTETS, k=4)))
        case "ipv4":
            octets = (
                rng.choice(OCTETS_BY_LENGTH[len(octet)])
                for octet in identity.split(".")
            )
            return ".".join(map(str, octets))
        case "phone" | "ssn":
            return rng.choice("2345678") + _randomize_preserving_format(
                identity[1:], rng
            )
        case "ipv6" | "secret":
            return _randomize_preserving_format(
                identity, rng, is_hex=set(identity) <= set(string.hexdigits + ":")
            )
    return _generate_name(kind, identity, attempt, rng)


def spell_like(surface: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the case and separators of the mention it replaces."""
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind in NAME_KINDS:
        return surrogate.upper() if surface.isupper() else surrogate.capitalize()
    if kind in ("email", "ipv6") and len(surrogate) > len(surface.lower()):
        return surrogate.upper() if surface.isupper() else surrogate
    surrogate_chars = filter(str.isalnum, surrogate)
    chars = (
        (next(surrogate_chars) if char.isalnum() else char, char.isupper())
        for char in surface
    )
    formatted = "".join(char.upper() if is_upper else char for char, is_upper in chars)
    return formatted + "".join(surrogate_chars)


def _widen_template(kind: str, identity: str, extra_chars: int) -> str:
    """Return a template with more possible surrogates. Fixed-length numbers keep their length."""
    match kind:
        case "email":
            return next(filter(str.isalpha, identity), "a") * extra_chars + identity
        case "secret":
            return "0" * extra_chars + identity
        case "ipv6":
            return ":".join(["00aa"] * 8)
        case "phone":
            return identity.ljust(10, "0")
    return identity[0] * extra_chars + identity if kind in NAME_KINDS else identity


def _keyed_rng(secret: bytes, *parts: object) -> Random:
    return Random(hmac.digest(secret, "\0".join(map(str, parts)).encode(), "sha256"))


def _randomize_preserving_format(value: str, rng: Random, is_hex: bool = False) -> str:
    return "".join(rng.choice(_replacement_chars(char, is_hex)) for char in value)


def _replacement_chars(char: str, is_hex: bool) -> str:
    """Return the valid replacements for ``char``, in the same script and case."""
    if not char.isalnum():
        return char
    if not char.isalpha():
        return string.digits
    if letter_groups := LETTERS_BY_SCRIPT.get(get_unicode_script(char)):
        letters = "abcdef" if is_hex else "".join(letter_groups)
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        c
        for c in nearby_chars
        if c.isalpha() and get_unicode_script(c) == get_unicode_script(char)
    )


def _generate_name(kind: str, name: str, attempt: int, rng: Random) -> str:
    """Pick a real given name on early attempts if available, otherwise synthesize a name.

    Synthetic names grow by one syllable every two attempts.
    """
    script = get_unicode_script(name[0])
    if script not in LETTERS_BY_SCRIPT:
        return _randomize_preserving_format(name, rng)
    if attempt < ATTEMPTS_WITH_REAL_NAMES and (kind, script) in GIVEN_NAMES:
        return rng.choice(GIVEN_NAMES[kind, script])
    consonants, vowels = LETTERS_BY_SCRIPT[script]
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + attempt // 2)
    )
    suffixes = rng.sample(NAME_SUFFIXES[kind, script], len(NAME_SUFFIXES[kind, script]))
    return stem + max(
        suffixes,
        key=lambda suffix: len(os.path.commonprefix([suffix[::-1], name[::-1]])),
    )
