"""Replace personal data in texts by keyed surrogates of the same kind.

A surrogate is a keyed permutation of the characters that carry the value: digits stay digits,
vowels stay vowels, capitals stay capitals, a letter keeps its script, and separators stay where
they are. Within one kind and format the permutation maps different values to different ones and
none to itself, so texts that mention the same person or number still do so afterwards, and no
table of replacements has to be shared between tasks. Known given names are exchanged within
their gender and script, and no other name turns into one of them, so that names stay distinct too.
"""

import bisect
import functools
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that GB 2312 counts as common (its rows 16 to 55), and all others of the main Han block.
_COMMON_HAN = b"".join(bytes((row, cell)) for row in range(0xB0, 0xD8) for cell in range(0xA1, 0xFF)).decode("gb2312", "ignore")
_OTHER_HAN = "".join(sorted(set(map(chr, range(0x4E00, 0xA000))) - set(_COMMON_HAN)))

# Characters that may stand for each other, by script: vowels, consonants, marked letters.
_CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäèéêëîïôöùûü", "áíóúãõåæøœýÿ", "çñß",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
    _COMMON_HAN, _OTHER_HAN, "".join(map(chr, range(0xAC00, 0xD7A4))),  # Hangul syllables
    "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "אבגדהוזחטיכלמנסעפצקרשת",
)
_CLASS_OF = {c: alphabet for alphabet in _CLASSES for c in alphabet}

# Given names by gender and script, and titles that announce a name of a gender.
GIVEN_NAMES = {
    "male, Latin": ("james", "john", "robert", "michael", "david", "thomas", "peter", "paul", "hans", "karl", "pierre", "louis", "carlos", "miguel", "pablo", "daniel"),
    "female, Latin": ("mary", "anna", "linda", "susan", "sarah", "laura", "julia", "emma", "greta", "claire", "marie", "sophie", "carmen", "lucia", "elena", "maria"),
    "male, Cyrillic": ("иван", "пётр", "алексей", "сергей", "дмитрий", "николай", "андрей", "михаил"),
    "female, Cyrillic": ("анна", "мария", "елена", "ольга", "татьяна", "наталья", "ирина", "светлана"),
}
_LIST_OF = {name: (kind, names) for kind, names in GIVEN_NAMES.items() for name in names}
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Господин", "Госпожа")

# A search starts only where a run of address characters does and never gives any back, so that long
# runs without an @ take time in proportion to their length.
_EMAIL = re.compile(r"(?<![\w.%+-])(?P<before>[.%+-]*+)(?P<local>\w[\w.%+-]*+)@(?P<domain>(?:[\w-]+\.)+)(?P<top>[A-Za-z]{2,})")
_NUMBER = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))(?!\w|\.[0-9])"
    r"|(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)"
    r"|(?P<id>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
    r"|(?P<phone>\+[0-9]{1,3}(?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})){2,5}|(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4})(?!\w))"
)
_TITLE = rf"(?:{'|'.join(TITLES)})"
# Names of Han characters or Hangul have no spaces and are short, whatever text follows them.
_UNSPACED = "[\u4e00-\u9fff\uac00-\ud7a3]"
_NAME = re.compile(rf"(?<!\w)(?:{_TITLE}\.? )+(?!{_TITLE}\b)(?P<name>{_UNSPACED}{{2,4}}|[^\W\d_]+(?:-[^\W\d_]+)?(?: [^\W\d_]+(?:-[^\W\d_]+)?)?)")

_LETTERS = re.compile(r"[^\W\d_]+")
# A word that is no part of an e-mail address.
_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w|[\w.%+-]{0,64}@)")


def _places(text: str) -> list[int]:
    return [i for i, c in enumerate(text) if c.lower() in _CLASS_OF]


def _rank(text: str, places: list[int]) -> tuple[int, int]:
    """The place of `text` among all texts of its format, and how many there are."""
    value, size = 0, 1
    for i in places:
        alphabet = _CLASS_OF[text[i].lower()]
        value, size = value * len(alphabet) + alphabet.index(text[i].lower()), size * len(alphabet)
    return value, size


def _format(text: str) -> tuple:
    return tuple(_CLASS_OF.get(c, c) for c in text.lower())


_GIVEN_RANKS: dict[tuple, list[int]] = {}
for _name in _LIST_OF:
    bisect.insort(_GIVEN_RANKS.setdefault(_format(_name), []), _rank(_name, _places(_name))[0])


class Surrogates:
    """The replacements that follow from one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(bytes(4), key=key, digest_size=32).digest()

    def _number(self, *parts) -> int:
        return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=self.key, digest_size=32).digest(), "big")

    def _shifted(self, value: int, size: int, label: str) -> int:
        """A keyed permutation of 0 .. size - 1 that moves every value (size > 1)."""
        right = 1 << (size.bit_length() // 2)
        left = -(-size // right)

        def rounds(x: int, steps, sign: int) -> int:
            while True:  # steps outside the range are taken again, which keeps it a permutation
                a, b = divmod(x, right)
                for i in steps:
                    if i % 2:
                        a = (a + sign * self._number(label, size, i, b)) % left
                    else:
                        b = (b + sign * self._number(label, size, i, a)) % right
                x = a * right + b
                if x < size:
                    return x

        hidden = rounds(value, range(6), 1)
        return rounds((hidden + 1 + self._number(label, size) % (size - 1)) % size, range(5, -1, -1), -1)

    def characters(self, text: str, label: str, keep: int = 0, taken=()) -> str:
        """Permute the characters of `text` within their classes; the first `keep` of them stay.

        `taken` has the ranks, in order, of texts of the same format that are neither given nor returned.
        """
        places = _places(text)[keep:]
        value, size = _rank(text, places)
        if size == 1:
            return text
        value = self._shifted(value - bisect.bisect(taken, value), size - len(taken), label)
        for other in taken:
            value += other <= value
        out = list(text)
        for i in reversed(places):
            alphabet = _CLASS_OF[text[i].lower()]
            value, at = divmod(value, len(alphabet))
            out[i] = alphabet[at].upper() if text[i].isupper() and len(alphabet[at].upper()) == 1 else alphabet[at]
        return "".join(out)

    def name(self, text: str) -> str:
        """Replace each word by itself, so that a part of a name turns into that part of its surrogate."""
        return _LETTERS.sub(lambda m: self._part_of_name(m[0]), text)

    def _part_of_name(self, word: str) -> str:
        kind, names = _LIST_OF.get(word.lower(), ("", ()))
        if not names:
            return self.characters(word, "name", taken=_GIVEN_RANKS.get(_format(word), ()))
        new = names[self._shifted(names.index(word.lower()), len(names), kind)]
        return new.upper() if word.isupper() else new.capitalize()

    def card(self, text: str) -> str:
        """Keep the first digit, and a valid check digit valid (an invalid one as far off as it was)."""
        places = [i for i, c in enumerate(text) if c.isdigit()]
        new = self.characters(text[: places[-1]], "card", keep=1)
        off = (_luhn(text[: places[-1]]) + int(text[places[-1]])) % 10
        return new + str((off - _luhn(new)) % 10)

    def address(self, text: str) -> str:
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        return ".".join(map(str, self._shifted(value, 1 << 32, "ip").to_bytes(4, "big")))

    def email(self, m: re.Match) -> str:
        return f"{m['before']}{self.characters(m['local'], 'local')}@{self.characters(m['domain'], 'domain')}{m['top']}"


def _luhn(digits: str) -> int:
    """Sum of the digits before a check digit, every second one doubled, modulo 10."""
    values = [int(c) for c in digits if c.isdigit()]
    return sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(values))) % 10


def entities(text: str, surrogates: Surrogates):
    """Yield (start, end, surrogate) of the personal data in a text, kind by kind."""
    if "@" in text:
        for m in _EMAIL.finditer(text):
            yield *m.span(), surrogates.email(m)
    for m in _NUMBER.finditer(text):
        kind, found = m.lastgroup, m[0]
        if kind == "ip":
            yield *m.span(), surrogates.address(found)
        elif kind == "card":
            yield *m.span(), surrogates.card(found)
        elif kind == "id" or sum(c.isdigit() for c in found) >= 8:
            yield *m.span(), surrogates.characters(found, kind, keep=max(0, sum(c.isdigit() for c in found) - 10))  # a country code stays
    if any(title in text for title in TITLES):
        known, unspaced = set(), set()
        for m in _NAME.finditer(text):
            words = m["name"].split(" ")
            if words[0][0].islower():  # scripts without case pass
                continue
            name = words[0] if words[-1][0].islower() else m["name"]
            if re.match(_UNSPACED, name):
                unspaced.add(name)
            known.update(part.lower() for part in _LETTERS.findall(name) if len(part) > 1)
            yield m.start("name"), m.start("name") + len(name), surrogates.name(name)
        for start, end in _mentions(text, known):
            yield start, end, surrogates.name(text[start:end])
        for size in {len(name) for name in unspaced}:
            for start in range(len(text) - size + 1):
                if text[start : start + size] in unspaced:
                    yield start, start + size, surrogates.name(text[start : start + size])


def _mentions(text: str, known: set[str]):
    """Yield (start, end) of the runs of words in `known`, capitalised where the script has capitals."""
    start = end = -1
    for m in _WORD.finditer(text) if known else ():
        if not m[0][0].islower() and m[0].lower() in known:
            if end < 0 or text[end : m.start()] not in (" ", "-"):
                if end >= 0:
                    yield start, end
                start = m.start()
            end = m.end()
    if end >= 0:
        yield start, end


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, int]:
    """The text with surrogates, and how many were put in; of overlapping finds the first stays."""
    out, at, n = [], 0, 0
    for start, end, new in sorted(entities(text, surrogates), key=lambda e: (e[0], -e[1])):
        if start >= at:
            out += [text[at:start], new]
            at, n = end, n + 1
    return "".join([*out, text[at:]]), n


def _may_hold_entities(text: str):
    signs = F.col(text).rlike("[0-9@]")
    for title in TITLES:
        signs = signs | F.col(text).contains(title)
    return F.coalesce(signs, F.lit(False))


def with_surrogates(docs: DataFrame, key: bytes, text: str = "text", count: str = "n_entities") -> DataFrame:
    """Replace e-mail, IP, card, identity and phone numbers and names in `text`.

    Names are those that follow a title, and all further mentions of them or their parts in that text.
    Names in Han characters or Hangul are taken to have two to four of them.

    Adds `count`, the number of replacements (a column of that name is replaced). All other columns,
    null texts and texts without personal data stay as they are. The same key gives the same
    surrogates in every run.
    """
    surrogates = Surrogates(key)

    @F.pandas_udf("struct<text: string, n: long>")
    def replace(texts):
        import pandas as pd

        return pd.DataFrame([replace_entities(t, surrogates) if t is not None else (None, 0) for t in texts], columns=["text", "n"])

    done = docs.drop(count).withColumn("_done", F.when(_may_hold_entities(text), replace(F.when(_may_hold_entities(text), F.col(text)))))
    return done.withColumns({text: F.coalesce("_done.text", text), count: F.coalesce("_done.n", F.lit(0))}).drop("_done")


@functools.cache
def _key_of_this_run() -> bytes:
    return os.urandom(32)


def surrogate_key(spark: SparkSession) -> bytes:
    """The key set as spark.faregate.surrogateKey, or a random one that lasts as long as the process."""
    own = spark.conf.get("spark.faregate.surrogateKey", None)
    return hashlib.blake2b(own.encode(), digest_size=32).digest() if own else _key_of_this_run()


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    return with_surrogates(spark.read.parquet(f"{tables_dir}/documents.parquet"), surrogate_key(spark))
