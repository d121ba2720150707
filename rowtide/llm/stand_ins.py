"""Generate a keyed surrogate for an entity, preserving its kind, gender, script and format."""

from __future__ import annotations

import hmac
import random
import string
import unicodedata

from rowtide.llm.entities import GIVEN_NAMES, iban_remainder

# Letters and digits are replaced within their group: digits, then vowels and consonants by script.
LETTER_GROUPS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)

# Russian, Polish and Greek surname suffixes that are preserved because they indicate gender.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ska ski ου ος ης ας".split()

# The last letter of a generated given name, by script and gender.
NAME_ENDINGS = {
    "latin": {"female": "a", "male": "o", "neutral": "i"},
    "cyrillic": {"female": "а", "male": "н", "neutral": "и"},
    "greek": {"female": "α", "male": "ς", "neutral": "ι"},
}

# After this many collisions, treat the format as exhausted and lengthen the surrogate by one character.
ATTEMPTS_PER_LENGTH = 8

_NAME_TO_GROUP = {
    name.lower(): names for names in GIVEN_NAMES.values() for name in names
}


def is_known_name(kind: str, value: str) -> bool:
    return kind.endswith("_name") and value in _NAME_TO_GROUP


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a deterministic surrogate for a mention's `value`, derived only from the arguments."""
    if is_known_name(kind, value):
        return _next_in_cycle(key, value)
    rng = random.Random(
        hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256")
    )
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "ipv4":
        return ".".join(
            _random_octet(rng, 0 if extra_length else len(octet))
            for octet in value.split(".")
        )
    prefix, suffix = _get_preserved_affixes(kind, value)
    stem = value[len(prefix) : max(len(value) - len(suffix), len(prefix) + 1)]
    surrogate = (
        prefix
        + "".join(
            _random_similar_letter(rng, char) for char in stem + stem[-1] * extra_length
        )
        + suffix
    )
    # Name-based mailboxes reuse their names' surrogates, so other mailboxes must not start with a known name.
    while kind == "mailbox" and surrogate.startswith(tuple(_NAME_TO_GROUP)):
        surrogate = "".join(_random_similar_letter(rng, char) for char in surrogate)
    if kind == "card":
        return surrogate[:-1] + _luhn_digit(surrogate[:-1])
    if kind == "iban":
        return f"{surrogate[:2]}{98 - iban_remainder(f'{surrogate[:2]}00{surrogate[4:]}'):02}{surrogate[4:]}"
    return surrogate


def apply_original_format(original: str, kind: str, replacement: str) -> str:
    """Apply the separators and capitalization of `original` to `replacement`."""
    if kind == "ipv4":
        return replacement
    if kind.endswith("_name"):
        if original.islower():
            return replacement
        return replacement.upper() if original.isupper() else replacement.capitalize()
    replacement_chars = iter(replacement)
    output = []
    alnum_end = 0
    for original_char in original:
        char = next(replacement_chars) if original_char.isalnum() else original_char
        output.append(char.upper() if original_char.isupper() else char)
        alnum_end = len(output) if original_char.isalnum() else alnum_end
    return "".join([*output[:alnum_end], *replacement_chars, *output[alnum_end:]])


def _get_preserved_affixes(kind: str, value: str) -> tuple[str, str]:
    """Return the (prefix, suffix) that preserve a card's network, an IBAN's country or a name's gender."""
    if kind == "surname":
        return "", next(
            (
                suffix
                for suffix in GENDERED_ENDINGS
                if value.endswith(suffix) and len(value) > len(suffix) + 1
            ),
            "",
        )
    if kind.endswith("_name"):
        return "", NAME_ENDINGS.get(_unicode_script(value[0]), {}).get(
            kind.removesuffix("_name"), ""
        )
    return value[: {"card": 1, "iban": 2}.get(kind, 0)], ""


def _next_in_cycle(key: bytes, name: str) -> str:
    """Map a name to another of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    cycle = sorted(
        map(str.lower, _NAME_TO_GROUP[name]),
        key=lambda other: hmac.digest(key, other.encode(), "sha256"),
    )
    return cycle[cycle.index(name) - 1]


def _random_similar_letter(rng: random.Random, char: str) -> str:
    base_char = unicodedata.normalize("NFD", char)[0]
    for group in LETTER_GROUPS:
        if base_char in group:
            return rng.choice(group)
    nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    char_class = (unicodedata.category(char), _unicode_script(char))
    return rng.choice(
        [
            c
            for c in nearby_chars
            if (unicodedata.category(c), _unicode_script(c)) == char_class
        ]
    )


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0].lower()


def _random_octet(rng: random.Random, num_digits: int) -> str:
    """Return a random IPv4 octet with `num_digits` digits, or of any length if `num_digits` is 0."""
    return str(
        rng.randint(10 ** (num_digits - 1), min(10**num_digits - 1, 254))
        if num_digits
        else rng.randint(0, 255)
    )


def _luhn_digit(digits: str) -> str:
    digit_sums = (
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return str(-sum(digit_sums) % 10)
