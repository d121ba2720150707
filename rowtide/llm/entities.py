"""Detect personally identifiable information (PII) in a single text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender, used both for detection and as replacement values.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Monika Olivia Patricia Sarah Sofia
        Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David Diego Francisco George Jacques James Javier
        John Joseph Juan Klaus Louis Lucas Manuel Michael Miguel Pablo Paul Peter Pierre Richard Robert Stefan
        Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics by gender, in English, German, French, Spanish, Russian, Greek, Arabic, Hebrew and Hindi.
TITLES = {
    "female": """Miss Mrs Ms Frau Madame Mlle Mme Señora Sra Srta Госпожа госпожа Κυρία κυρία
        السيدة גברת श्रीमती""".split(),
    "male": "Mr Sir Herr Monsieur Señor Sr Господин господин Κύριος κύριος السيد אדון श्री".split(),
    "neutral": "Dr Mx Prof Professor".split(),
}

NAME_TO_GENDER = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_TITLE_TO_GENDER = {
    title: gender for gender, titles in TITLES.items() for title in titles
}

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_EMAIL = re.compile(
    r"(?<![\w.%+-])(?P<mailbox>[\w.%+-]++)@(?P<domain>[\w-]+(?:\.[\w-]+)*)\.[^\W\d_]{2,}"
)
_NAMED_MAILBOX = re.compile(r"(?P<given>[A-Za-z]+)[._-](?P<surname>[A-Za-z]{2,})")
# Card check digits are not validated, because a mistyped number can still identify its owner.
_NUMBER = re.compile(
    rf"""(?=[0-9(+A-Z])(?<![\w+])(?<![0-9]\.)(?:
        (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?)
      | (?P<ipv4>(?:{_OCTET}\.){{3}}{_OCTET})
      | (?P<card>[0-9]{{4}}(?:[ -]?[0-9]{{4}}){{3}}|3[47][0-9]{{2}}[ -]?[0-9]{{6}}[ -]?[0-9]{{5}})
      | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?:\+1[\s.-]?)?(?P<phone>(?:\([0-9]{{3}}\)\s?|[0-9]{{3}}[.-])[0-9]{{3}}[\s.-][0-9]{{4}})
      | \+(?:[17]|[0-9]{{2,3}}(?=[ .-])|[0-9]{{2}})[ .-]?(?P<phone_abroad>[0-9](?:[ -]?[0-9]){{7,11}})
    )(?!\w|\.[0-9])""",
    re.VERBOSE,
)
_NAME = r"\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)?"
# Caseless scripts have no capitals to mark where a name ends, so match only the first word after a title.
_CASELESS_NAME = r"\p{Lo}[\p{Lo}\p{M}]++"
_PERSON = regex.compile(
    rf"\m(?:(?P<title>\L<titles>)\.? (?:\L<titles>\.? ){{0,2}}+"
    rf"(?:(?:(?P<given>{_NAME}) )?(?P<surname>{_NAME})|(?P<surname>{_CASELESS_NAME}))"
    rf"|(?P<given>\L<names>) (?P<surname>{_NAME}))\M",
    titles=list(_TITLE_TO_GENDER),
    names=list(NAME_TO_GENDER),
)
_NAME_LIKE = regex.compile(rf"\m(?:{_NAME}|\p{{Lu}}{{2,}}+|{_CASELESS_NAME})\M")

# Prefilters compatible with Arrow's fast regex engine. A text that matches neither has no detectable PII.
NAME_PREFILTER = (
    rf"(?:{'|'.join([*_TITLE_TO_GENDER, *NAME_TO_GENDER])})\.? [\p{{Lu}}\p{{Lo}}]"
)
NUMBER_PREFILTER = r"@|[0-9][ .-]?[0-9]"


class Mention(NamedTuple):
    """An entity's span in a text. `value` is the normalized form shared by all spellings of that entity."""

    start: int
    end: int
    kind: str
    value: str


def significant(spelling: str) -> str:
    """Normalize a spelling to lowercase letters and digits, so that formatting does not affect matching."""
    return "".join(char.lower()[0] for char in spelling if char.isalnum())


def find_mentions(
    text: str, include_numbers: bool = True, include_names: bool = True
) -> list[Mention]:
    """Return all mentions sorted by position. When mentions overlap, keep the one that starts first."""
    candidates = [
        *(_find_emails_and_numbers(text) if include_numbers else ()),
        *(_find_name_mentions(text) if include_names else ()),
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if significant(text[mention.start : mention.end]) and (
            not mentions or mention.start >= mentions[-1].end
        ):
            mentions.append(mention)
    return mentions


def iban_remainder(value: str) -> int:
    """Compute the ISO 7064 mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def _find_emails_and_numbers(text: str) -> Iterator[Mention]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        yield from _find_mailbox_mentions(text, *match.span("mailbox"))
        yield Mention(*match.span("domain"), "domain", significant(match["domain"]))
    for match in _NUMBER.finditer(text):
        kind = match.lastgroup.removesuffix("_abroad")
        raw_value = match[match.lastgroup]
        value = raw_value if kind == "ipv4" else significant(raw_value)
        if kind != "iban" or iban_remainder(value) == 1:
            yield Mention(*match.span(match.lastgroup), kind, value)


def _find_mailbox_mentions(text: str, start: int, end: int) -> Iterator[Mention]:
    """Yield a mailbox's mentions, splitting one like anna.holt into names so they are replaced consistently."""
    match = _NAMED_MAILBOX.fullmatch(text, start, end)
    if match and (gender := NAME_TO_GENDER.get(match["given"].capitalize())):
        yield Mention(
            *match.span("given"), f"{gender}_name", significant(match["given"])
        )
        yield Mention(*match.span("surname"), "surname", significant(match["surname"]))
    else:
        yield Mention(start, end, "mailbox", significant(text[start:end]))


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect people by a title or known given name, then yield every occurrence of their names in the text."""
    kind_by_name: dict[str, str] = {}
    for match in _PERSON.finditer(text):
        gender = NAME_TO_GENDER.get(match["given"]) or _TITLE_TO_GENDER[match["title"]]
        if match["surname"] not in (match["given"], match["title"]):
            kind_by_name.setdefault(significant(match["surname"]), "surname")
            if match["given"]:
                kind_by_name.setdefault(significant(match["given"]), f"{gender}_name")
    for match in _NAME_LIKE.finditer(text) if kind_by_name else ():
        if (value := significant(match[0])) in kind_by_name:
            yield Mention(*match.span(), kind_by_name[value], value)
