"""Keyed replacement of personal data and secrets.

Each detected entity gets a surrogate of its own kind and format: an address for an address, a
card number with a valid check digit for one that had it, a woman's name in Cyrillic for a woman's name in
Cyrillic.  The same entity gets the same surrogate in every text, so references stay intact.

Formats map onto numbers, and a keyed permutation of these numbers without fixed points gives the
surrogate.  So different entities can't meet, in one text or in two, and none stays as it was.  A family name
found once in a text is replaced wherever else it stands in that text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase, digits
from unicodedata import category, name as sign_name

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

from canteencast.llm.text import text_slices

#: Common first names by script and gender; each stands in one list only.
FIRST_NAMES = {
    ("latin", "f"): ("Anna Maria Laura Julia Sarah Emma Sophie Elena Clara Lucia Carmen Alice Charlotte Katharina Isabel "
        "Nadine Olivia Emily Jessica Linda Susan Karen Mary Patricia Jennifer Elizabeth Monika Sabine Claire "
        "Camille Pilar Marta Barbara Nancy Lisa Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol "
        "Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Anne Ann Jane Kate "
        "Katherine Catherine Rachel Hannah Helen Ruth Diane Victoria Lucy Sophia Isabella Amelia Mia Ella "
        "Ursula Petra Renate Claudia Birgit Heike Silke Anja Lena Lea Johanna Ingrid Gisela Nathalie Isabelle "
        "Sylvie Martine Juliette Chloé Léa Manon Élodie Amélie Ana Rosa Teresa Cristina Beatriz Lucía María "
        "Sofía Paula Raquel Silvia Giulia Francesca Chiara Fatima Aisha Priya").split(),
    ("latin", "m"): ("John James Robert Michael David William Thomas Daniel Peter Paul Martin Stefan Andreas Wolfgang "
        "Pierre Jacques Antoine Nicolas Carlos Miguel Javier Pablo Diego Fernando George Henry Kevin Brian "
        "Edward Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Kenneth Joshua Timothy "
        "Ronald Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon "
        "Benjamin Samuel Gregory Alexander Patrick Jack Dennis Tyler Aaron Adam Simon Philip Oliver Harry "
        "Hans Klaus Jürgen Dieter Uwe Bernd Markus Matthias Sebastian Tobias Florian Felix Lukas Jonas Jean "
        "Michel Philippe Alain François Laurent Julien Olivier Luc José Juan Antonio Manuel Francisco Luis "
        "Jorge Alejandro Rafael Sergio Marco Luca Giovanni Giuseppe Mohammed Muhammad Ahmed Ali Omar Raj").split(),
    ("cyrillic", "f"): ("Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Галина Марина "
        "Дарья Вера Надежда Валентина Ксения Виктория").split(),
    ("cyrillic", "m"): ("Иван Алексей Дмитрий Сергей Андрей Михаил Николай Павел Александр Владимир Максим Евгений Виктор "
        "Юрий Олег Игорь Антон Роман Борис Константин").split(),
}
#: Forms of address in English, German, French and Spanish.
TITLES = ("Mr.", "Mrs.", "Ms.", "Miss", "Mr", "Mrs", "Ms", "Dr.", "Prof.", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr.", "Sra.")
#: Letters of names that stand for each other, so that surrogates can be spoken.
_SOUNDS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõúùûü", "çñ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")
#: Capitalised words that may follow a first name but are no family name.
_COMMON = frozenset("The And But Or For Nor Of In On At To From By With Is Was Has Had He She It They We You His Her This That When Who "
                    "Und Der Die Das Ist Et Le La Les Des El Los Las Y И В На".split())
_PUBLIC_NETS = [n for n in range(1, 224) if n not in (10, 127, 172, 192)]
_KNOWN = {name: kind for kind, names in FIRST_NAMES.items() for name in names}
_WORD = r"[^\W\d_a-zа-яёß-ÿ][^\W\d_A-ZА-ЯЁ]+"
_FAMILY = rf"(?:(?:Mc|Mac|[OD]['’])(?=[A-Z]))?{_WORD}(?:-{_WORD})*"
_PARTICLES = "van von de del della der den di da dos du la le".split()
_INNER = rf"(?:[^\W\d_a-zа-яё]\. )?(?:(?:{'|'.join(_PARTICLES)}) ){{0,2}}"
_FIRST = "|".join(f"{c}(?:{'|'.join(n[1:] for n in names)})" for c, names in groupby(sorted(_KNOWN), lambda n: n[0]))
#: Beginnings of well-known key formats; they stay, so that a key's kind can still be told.
_KEY_HEADS = (r"AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|sk-|[rs]k_(?:live|test)_|xox[abeoprs]-|AIza|eyJ|(?i:bearer)\s+")
_AFTER_KEYWORD = r"[\"']?\s{0,3}(?:=>|:=|[:=])\s{0,3}"
_QUOTED = r"\"[^\"\n]+\"|'[^'\n]+'"

PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "secret": (
        # Passwords of any length; a capitalised word after a colon is a form's next label.
        rf"(?i:(?<=passwd)|(?<=password)|(?<=passphrase)|(?<=passwort)|(?<=pwd)){_AFTER_KEYWORD}(?:{_QUOTED}|(?![A-Z][a-z]+(?:\s|$))[^\s\"'<>]+)"
        r"|(?i:(?<=token)|(?<=secret)|(?<=api_key)|(?<=api-key)|(?<=apikey)|(?<=access_key)|(?<=secret_key)|(?<=private_key))"
        rf"(?:{_AFTER_KEYWORD}(?:{_QUOTED}|(?=[^\s\"'<>]*\d)[^\s\"'<>]{{6,}})|\W{{1,8}}[A-Za-z0-9_/+-]{{16,}}(?:[.~=]+[A-Za-z0-9_/+-]+)*)"
        r"|(?i:(?<=passwd)|(?<=password))\W{1,8}[A-Za-z0-9_/+-]{16,}"
        r"|(?<![\w-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|(?:gh[opsur]_|github_pat_)\w{20,}|(?:glpat-|sk-|xox[abeoprs]-)(?=[\w-]*\d)[\w-]{16,}"
        r"|[rs]k_(?:live|test)_\w{10,}|AIza[\w-]{35}|eyJ[\w-]{8,}(?:\.[\w-]+)+|(?i:bearer)\s+(?=\S*\d)[\w.~+/=-]{16,})"
        r"|(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\s]{16,}(?=-----END)"),
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7})(?!\d)",
    "phone": r"(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\.?\d)",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<!\w)(?:(?:{'|'.join(map(re.escape, TITLES))}) (?:(?:{_FIRST}) {_INNER}|{_WORD} {_INNER})?|(?:{_FIRST}) {_INNER}){_FAMILY}",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Texts without any of these hold no entity.
_HINT = f"[0-9@]|(?i:token|secret|passw|passphrase|pwd|api[_-]?key|_key|bearer|private key)|{'|'.join(map(re.escape, [*TITLES, *_KNOWN]))}"


@lru_cache(maxsize=None)
def like_signs(sign: str) -> str:
    """The letters or digits of the same script and case as ``sign``; only itself for any other sign."""
    for signs in (digits, ascii_lowercase, ascii_uppercase):
        if sign in signs:
            return signs
    if not (sign.isalpha() or sign.isdecimal()):
        return sign
    kind = lambda c: (category(c), sign_name(c, "").split(" ")[0])
    block = ord(sign) & ~0xFF
    return "".join(c for c in map(chr, range(max(128, block), block + 256)) if kind(c) == kind(sign))


@lru_cache(maxsize=None)
def like_sounds(sign: str) -> str:
    return next((sounds for sounds in _SOUNDS if sign in sounds), None) or like_signs(sign)


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode()).digest()

    def _shuffle(self, value: int, size: int, tweak: str, back: bool) -> int:
        """Feistel permutation of the numbers below ``size``, or its inverse."""
        half = max(1, (size.bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in reversed(range(6)) if back else range(6):
                known = left if back else right
                noise = int.from_bytes(b"".join(blake2b(f"{tweak}/{turn}/{known}/{block}".encode(), key=self.key).digest()
                                                for block in range(half // 512 + 1)), "big") & mask
                left, right = (right ^ noise, left) if back else (right, left ^ noise)
            value = left << half | right
            if value < size:
                return value

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Keyed permutation of the numbers below ``size`` that leaves none in place (but a single one)."""
        return self._shuffle((self._shuffle(value, size, tweak, False) + 1) % size, size, tweak, True)

    def signs(self, text: str, tweak: str, like=like_signs) -> str:
        """Each sign becomes one of those ``like`` it."""
        sets = [like(c) for c in text]
        value, size = 0, 1
        for c, letters in zip(text, sets):
            value, size = value * len(letters) + letters.index(c), size * len(letters)
        if size == 1:
            return text
        value, out = self.permute(value, size, f"{tweak}/{len(text)}"), []
        for letters in reversed(sets):
            value, at = divmod(value, len(letters))
            out.append(letters[at])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        local, domain = text.rsplit("@", 1)
        return f"{self.signs(local, 'local')}@{self.signs(domain, 'domain')}.example"

    def ip(self, text: str) -> str:
        """Private and special networks keep their first number, others change within the public ones."""
        first, *rest = map(int, text.split("."))
        value, nets = rest[0] << 16 | rest[1] << 8 | rest[2], [first]
        if first in _PUBLIC_NETS:
            value, nets = value | _PUBLIC_NETS.index(first) << 24, _PUBLIC_NETS
        value = self.permute(value, len(nets) << 24, f"ip{len(nets)}/{nets[0]}")
        return ".".join(str(n) for n in (nets[value >> 24], value >> 16 & 255, value >> 8 & 255, value & 255))

    def card(self, text: str) -> str:
        """The check digit stays right or wrong."""
        new = re.sub(r"\D", "", text)
        if check_digit(new[:-1]) == new[-1]:
            new = new[0] + self.signs(new[1:-1], "card")
            return refill(text, new + check_digit(new))
        while True:
            new = new[0] + self.signs(new[1:], "number")
            if check_digit(new[:-1]) != new[-1]:
                return refill(text, new)

    def phone(self, text: str) -> str:
        country, rest = re.match(r"(\+\d{1,3}(?=\D)|\+\d\d|)(.*)", text, re.S).groups()
        return country + refill(rest, self.signs(re.sub(r"\D", "", rest), f"phone{country}"))

    def number(self, text: str) -> str:
        return self.signs(text, "number")

    def secret(self, text: str) -> str:
        lead, value = re.match(rf"(\W*(?:{_KEY_HEADS})?)(.*)", text, re.S).groups()
        plain = re.sub(r"\W", "", value)
        hexadecimal = next((a for a in ("0123456789abcdef", "0123456789ABCDEF") if {*plain} <= {*a}), "")
        return lead + self.signs(value, f"secret{hexadecimal}", lambda c: hexadecimal if c in hexadecimal else like_signs(c))

    def family(self, text: str) -> str:
        """Vowels become vowels and other letters such letters; the case of each place stays."""
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        return "".join(new.upper() if old.isupper() and len(new.upper()) == 1 else new for old, new in zip(text, self.signs(low, "family", like_sounds)))

    def first(self, text: str) -> str:
        """Common first names change within their script and gender, others by their letters."""
        if text in _KNOWN:
            names = FIRST_NAMES[_KNOWN[text]]
            return names[self.permute(names.index(text), len(names), f"first{_KNOWN[text]}")]
        while (text := self.family(text)) in _KNOWN:
            pass
        return text

    def name(self, text: str) -> str:
        """Titles and particles stay."""
        *before, family = text.split(" ")
        return " ".join([*(w if w in TITLES or w in _PARTICLES else self.first(w) for w in before), self.family(family)])


def check_digit(number: str) -> str:
    """The Luhn digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(number)))
    return str(-total % 10)


def refill(text: str, new_digits: str) -> str:
    """The text with its digits replaced in order."""
    fresh = iter(new_digits)
    return re.sub(r"\d", lambda _: next(fresh), text)


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[str]]:
    """The text with surrogates, and the kind of each replaced entity in text order."""
    found = [(m.start(), m.end(), "card" if m.lastgroup == "gap" else m.lastgroup) for m in _ENTITY.finditer(text)]
    families = {text[a:b].rsplit(" ", 1)[-1] for a, b, kind in found if kind == "name"} - _COMMON
    if families:
        spellings = sorted({*families, *(f.upper() for f in families)}, key=len, reverse=True)
        alone, at = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, spellings))})(?!\w)"), 0
        for a, b, _ in [*found, (len(text), len(text), "")]:
            found += [(*m.span(), "family") for m in alone.finditer(text, at, a)]
            at = b
        found.sort()
    chosen: dict[tuple[str, str], str] = {}
    parts, kinds, at = [], [], 0
    for a, b, kind in found:
        old = text[a:b]
        entity = (kind, old.lower() if kind == "email" else old)
        if entity not in chosen:
            chosen[entity] = getattr(surrogates, kind)(entity[1])
        parts += [text[at:a], chosen[entity].upper() if kind == "email" and old.isupper() else chosen[entity]]
        kinds.append("name" if kind == "family" else kind)
        at = b
    return "".join([*parts, text[at:]]), kinds


def replace_private(docs: DataFrame, key: str, kinds_column: str | None = None) -> DataFrame:
    """All rows and columns of ``docs``, with surrogates in ``text``.

    ``kinds_column`` names a column to add with the kinds of the replaced entities.  Null texts
    stay null and have no entities; texts without entities come back as they were.
    """
    schema = docs.schema if kinds_column is None else StructType([*docs.schema.fields]).add(kinds_column, ArrayType(StringType()))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for part in text_slices(batches):
            column, where = part.column("text"), part.schema.get_field_index("text")
            hinted = pc.fill_null(pc.match_substring_regex(column, _HINT), False).to_pylist()
            texts, kinds = column.to_pylist(), [[]] * part.num_rows
            for i, hint in enumerate(hinted):
                if hint:
                    texts[i], kinds[i] = replace_entities(texts[i], surrogates)
            columns = [*part.columns]
            columns[where] = pa.array(texts, column.type)
            names = part.schema.names
            if kinds_column is not None:
                columns, names = [*columns, pa.array(kinds, pa.list_(pa.string()))], [*names, kinds_column]
            yield pa.record_batch(columns, names)

    return docs.mapInArrow(replace, schema)
