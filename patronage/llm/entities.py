"""Finding personal data in a text, and made-up values to put in its place."""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Titles that announce a person's name, by gender.
TITLES = {
    "m": ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "г-н"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "г-жа"),
    "n": ("Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор"),
}
# Given names by script and gender.
GIVEN = {
    ("latin", "m"): ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul"),
    ("latin", "f"): ("Alma", "Clara", "Diana", "Elena", "Emma", "Irene", "Julia", "Laura", "Nora", "Sara"),
    ("latin", "n"): ("Alex", "Charlie", "Jamie", "Jordan", "Kim", "Noel", "Robin", "Sam", "Sascha", "Toni"),
    ("cyrillic", "m"): ("Антон", "Борис", "Денис", "Егор", "Иван", "Максим", "Олег", "Павел"),
    ("cyrillic", "f"): ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
    ("cyrillic", "n"): ("Валя", "Женя", "Саша", "Слава", "Шура"),
}
# Consonants and vowels that made-up surnames alternate.
SOUNDS = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдклмнпрст", "аеиоу")}

# Names that are everyday words as well; at the start of a sentence they are taken for the word.
EVERYDAY = frozenset(
    "art baker bill bishop black brown carpenter chance christian cook dale dean drew faith fisher frank gene grace grant "
    "green hope hunter joy king lane law long major mark mason may miles miller page pat penny price reed rich rob rose "
    "ruby rusty sandy short sky smart star stone summer taylor thomas violet wade ward white will winter wood woods young "
    "bauer becker fischer klein kurz lang neu richter schneider schwarz stark weber wolf winter zimmermann "
    "blanc bon grand leblanc legrand petit roy blanco bueno cruz delgado flores guerra moreno reyes rico rojas".split()
)
# German offices, which follow a name without a comma.
OFFICES = frozenset(
    "arzt chef direktor gründer kanzler lehrer leiter minister mitglied präsident professor sprecher vorsitzender".split()
)

_TITLE = "|".join(sorted((re.escape(t) for ts in TITLES.values() for t in ts), key=len, reverse=True))
_LOWER = "".join(c for c in map(chr, range(0x61, 0x530)) if c.islower())
# Initials, or a capitalised word with its hyphens and apostrophes but no possessive s.
_WORD = rf"(?:(?:[^\W\d_{_LOWER}]\.-?)+|[^\W\d_{_LOWER}][^\W\d_]*(?:['’-](?!s\b)[^\W\d_]+)*)"
_PARTICLE = "(?:van|von|vom|zu|zur|der|den|de|del|la|las|los|du|des|le|di|da|dos|y|bin|al) "
NAME_WORD = re.compile(rf"(?<!\S){_WORD}")
# Country codes of two digits; 1 and 7 have one, all others three.
TWO_DIGIT_CODES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
# Groups are named for what they hold.
PATTERN = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w+-])(?P<card>[2-68]\d{3}(?:[ -]?\d{6}[ -]?\d{4,5}|[ -]\d{13}|(?:[ -]?\d{4}){2}[ -]?(?:\d{4}[ -]\d{3}|\d{1,7})))(?![\w-]*\d)"
    # North American numbers, others after a plus sign, then French, Spanish and German groupings.
    r"|(?<![\w+.])(?P<phone>\+?(?:\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d|[.-]\d)"
    r"|\+1(?:[ .-]?\(?\d\)?){10}(?!\d|[.-]\d)|\+(?=[2-9])(?:[ ./-]?\(?\d\)?){8,15}(?!\d)"
    r"|0\d(?:[ .-]\d{2}){4}(?!\d|[.-]\d)|[6-9]\d{2}(?:[ .-]\d{3}[ .-]\d{3}|(?:[ .-]\d{2}){3})(?!\d|[.-]\d| \d{3})|[89]\d \d{3} \d{2} \d{2}(?!\d|[.-]\d| \d{3})"
    r"|(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{4,8}(?:[ -]\d{2,4})?(?!\d|[.-]\d))"
    rf"|(?<!\w)(?P<title>{_TITLE})\.? (?:(?:{_TITLE})\.? )*(?P<name>(?:{_PARTICLE})*{_WORD}(?: (?:{_PARTICLE})*{_WORD})*)",
)
GERMAN = ("Herr", "Herrn", "Frau")
_ARTICLE = "der|die|das|den|dem|des|ein|eine|einen|einem|einer|eines"
SENTENCE_START = re.compile(r"(?:^|[.!?:…\n\"“„«»¿¡(]\s*)$")
# What Spark can look for first: every text with an entity has one of these.
HINT = rf"@|[0-9]{{3}}|\+[0-9]|[0-9]{{2}}[ .-][0-9]{{2}}|[0-9]\.[0-9]|(?:{_TITLE})\.? "


class Entity(NamedTuple):
    kind: str
    value: str
    start: int
    end: int


def _is_card(digits: str) -> bool:
    """Issuer ranges of the card schemes with their lengths, and the Luhn check digit."""
    four = int(digits[:4])
    lengths = (
        (13, 16, 19) if digits[0] == "4"
        else (15,) if digits[:2] in ("34", "37")
        else (16,) if 5100 <= four <= 5599 or 2221 <= four <= 2720
        else range(14, 20) if 3000 <= four <= 3059 or four == 3095 or digits[:2] in ("36", "38", "39")
        else range(16, 20) if 3528 <= four <= 3589 or four == 6011 or 6440 <= four <= 6599 or digits[:2] in ("62", "81")
        else ()
    )
    return len(digits) in lengths and _luhn(digits) == 0


def _own_digits(raw: str) -> int:
    """How many last digits of a phone number are left without country code and trunk zero."""
    digits = re.sub(r"\D", "", raw)
    # North American area codes have no trunk zero to leave out.
    if raw.startswith("+1") or re.search(r"\d{3}\)?[ .-]?\d{3}[ .-]\d{4}$", raw):
        return 10
    if not raw.startswith("+"):
        return len(digits) - (digits[0] == "0")
    code = 1 if digits[0] == "7" else 2 if digits[:2] in TWO_DIGIT_CODES else 3
    return len(digits) - code - (digits[code] == "0" and digits[:2] != "39")


def _luhn(digits: str) -> int:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10


def find_entities(text: str) -> Iterator[Entity]:
    """E-mail and IPv4 addresses, card and phone numbers, and names, in order.

    A name is found after a title, and then wherever the text has one of its words
    again, unless a sentence starts with it and it is an everyday word too.
    ``value`` is the same however an entity is written: digits without
    punctuation, addresses in lower case.  Each word of a name is an entity of
    its own, so a surname keeps its stand-in with and without a given name.
    """
    found = list(_announced(text))
    names: dict[str, Entity] = {}
    for e in found:
        if e.kind.startswith(("given", "surname")) and e.end - e.start > 1 and not e.value.endswith("."):
            for written in (text[e.start : e.end], e.value.upper(), e.value.title()):
                names.setdefault(written, e)
    if not names:
        yield from found
        return
    again = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
    at = 0
    for e in [*found, None]:
        for m in again.finditer(text, at, e.start if e else len(text)):
            if names[m[0]].value not in EVERYDAY or not (m[0].isupper() or SENTENCE_START.search(text[max(0, m.start() - 8) : m.start()])):
                yield Entity(names[m[0]].kind, names[m[0]].value, *m.span())
        if e:
            yield e
            at = e.end


def _announced(text: str) -> Iterator[Entity]:
    """What shows by its form or by a title ahead."""
    for found in PATTERN.finditer(text):
        kind = found.lastgroup
        start, end = found.span(kind)
        raw = found[kind]
        if kind == "name":
            gender = next(g for g, titles in TITLES.items() if found["title"] in titles)
            script = "cyrillic" if re.search("[а-яё]", raw.lower()) else "latin"
            words = list(NAME_WORD.finditer(raw))
            if found["title"] in GERMAN:
                # Nouns are capitalised too: the name ends before an office or what has an article elsewhere.
                noun = lambda w: w.lower() in OFFICES or re.search(rf"\b(?:{_ARTICLE}) (?:[a-zäöüß]+e[mnrs]? )?{re.escape(w)}\b", text)
                words = words[: next((i for i, w in enumerate(words) if i and noun(w[0])), None)]
            for i, word in enumerate(words):
                given = word[0].endswith(".") or i == 0 and len(words) > 1
                yield Entity(
                    f"given {script} {gender}" if given else f"surname {script}",
                    word[0].lower(), start + word.start(), start + word.end(),
                )
        elif kind in ("card", "phone"):
            digits = re.sub(r"\D", "", raw)
            if kind == "phone":
                # The country code stays, so a number is the same with and without it.
                n = _own_digits(raw)
                own = [m.start() for m in re.finditer(r"\d", raw)][-n]
                yield Entity(kind, digits[-n:], start + own, end)
            elif _is_card(digits):
                yield Entity(kind, digits, start, end)
            elif raw[-4] in " -" and _is_card(digits[:-3]):
                # The last three digits are a number of their own.
                yield Entity(kind, digits[:-3], start, end - 4)
        else:
            yield Entity(kind, raw.lower(), start, end)


def _draws(key: bytes, *parts: str) -> Callable[[int], int]:
    """A stream of keyed draws: each call returns a number below its argument."""
    number = int.from_bytes(hmac.digest(key, "\0".join(parts).encode(), "sha512"), "big")

    def draw(n: int) -> int:
        nonlocal number
        number, out = divmod(number, n)
        if number < 1 << 64:
            number = int.from_bytes(hmac.digest(key, number.to_bytes(8, "big") + bytes([out % 256]), "sha512"), "big")
        return out

    return draw


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """A made-up value of the same kind and shape that the key, value and attempt decide."""
    draw = _draws(key, kind, value, str(attempt))
    digits = lambda n: "".join(str(draw(10)) for _ in range(n))
    if kind == "email":
        # Letters stay letters and digits digits; later attempts grow longer.
        name = value.split("@")[0] + "a" * attempt
        shaped = "".join(
            str(draw(10)) if c.isdigit() else "abcdefghijklmnopqrstuvwxyz"[draw(26)] if c.isalpha() else c for c in name
        )
        return f"{shaped}@mail{digits(4)}.example.org"
    if kind == "ip":
        return ".".join(str(n) for n in (11 + draw(89), draw(256), draw(256), 1 + draw(254)))
    if kind == "card":
        body = value[: 2 if value[0] in "45" or value[:2] in ("34", "37") else 4]
        body += digits(len(value) - len(body) - 1)
        return body + str(-_luhn(body + "0") % 10)
    if kind == "phone":
        return str(2 + draw(8)) + digits(len(value) - 1)
    part, script, *gender = kind.split(" ")
    if part == "given":
        names = GIVEN[script, gender[0]]
        return "-".join(names[draw(len(names))] for _ in range(1 + attempt)).lower()
    consonants, vowels = SOUNDS[script]
    return "".join(s[draw(len(s))] for _ in range(3 + attempt) for s in (consonants, vowels)) + consonants[draw(len(consonants))]


def written_like(raw: str, new: str, kind: str) -> str:
    """Write a value in the punctuation and case of what it replaces."""
    if kind in ("card", "phone"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), raw)
    if raw.endswith("."):
        # An initial stays one.
        letters = iter(new * len(raw))
        return re.sub(r"[^\W\d_]", lambda _: next(letters).upper(), raw)
    if kind.startswith(("given", "surname")):
        return new.upper() if raw.isupper() else new.title()
    return new.upper() if raw.isupper() else new
