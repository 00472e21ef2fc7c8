"""Replacing personal data with consistent surrogates.

Detected values are replaced by others of the same type and format under a
secret key. Letters and digits pass through a keyed permutation that keeps each
character's class, so different values get different surrogates and one value
gets the same surrogate in every document, without a table of values.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import read_table

ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
HEX = ["0123456789abcdef", "0123456789ABCDEF"]

PATTERNS = re.compile(
    r"""(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})
    |(?P<secret>(?<![\w])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\w]))
    |(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
    |(?P<phone>(?<![\w])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?![\w])|(?<![\w])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w]))
    |(?P<card>(?<![\w])(?:\d{4}[ -]?){3}\d{1,7}(?![\w]))
    |(?P<id>(?<![\w])\d{3}-\d{2}-\d{4}(?![\w]))""",
    re.VERBOSE,
)
#: Titles that mark a person's name, by gender; the last ones tell none.
TITLES = {"m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"], "": ["Dr", "Prof", "Doctor", "Professor"]}
_NAME = r"[^\W\d_]+(?:-[^\W\d_]+)?"
PERSON = re.compile(rf"\b(?P<title>{'|'.join(t for own in TITLES.values() for t in own)})\.?[ ](?P<name>{_NAME}(?:[ ](?:[^\W\d_]\.?[ ])?{_NAME})?)")
#: By script: letters that stand for themselves, then an escape sign for others.
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz*", "cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюя*"}
#: Surrogate names are built from these consonants and vowels in turn.
SYLLABLES = {
    "latin": [c + v for c in "bcdfghjklmnprstvwyz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрстфхш" for v in "аеиоу"],
}
#: Endings by script and gender: of given names, then of family names.
ENDINGS = {("latin", "m"): ("n", ""), ("latin", "f"): ("na", ""), ("cyrillic", "m"): ("н", "в"), ("cyrillic", "f"): ("на", "ва"), ("latin", ""): ("s", ""), ("cyrillic", ""): ("й", "")}


#: Attempts after which a surrogate may be longer than the value.
ROOM = 100


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), key=key, digest_size=32).digest(), "big")


def permute(value: str, key: bytes, tweak: str, alphabets: list[str] = ALPHABETS) -> str:
    """Keyed permutation of all strings of a format: each character stays in its
    alphabet, others stay as they are. A Feistel network over the halves."""
    where = [(i, a, a.index(c)) for i, c in enumerate(value) for a in alphabets if c in a]
    digits, half = [d for _, _, d in where], (len(where) + 1) // 2
    shape = "".join(str(alphabets.index(a)) for _, a, _ in where)
    for turn in range(8):
        left, right = (range(half), range(half, len(where))) if turn % 2 else (range(half, len(where)), range(half))
        stream = _number(key, tweak, shape, turn, [digits[i] for i in right])
        for i in left:
            if not stream:
                stream = _number(key, tweak, shape, turn, i, [digits[j] for j in right])
            stream, step = divmod(stream, len(where[i][1]))
            digits[i] = (digits[i] + step) % len(where[i][1])
    out = list(value)
    for (i, alphabet, _), digit in zip(where, digits):
        out[i] = alphabet[digit]
    return "".join(out)


def luhn(value: str) -> int:
    """Luhn check sum modulo 10; 0 for a valid card number."""
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def _walk(value: str, step: Callable[[str], str], fits: Callable[[str], bool]) -> str:
    """Apply a permutation until the result fits; values that fit stay distinct."""
    value = step(value)
    while not fits(value):
        value = step(value)
    return value


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """Replacement of one value; ``attempt`` picks another permutation."""
    tweak = f"{kind}:{attempt}"
    if kind == "email":
        local, _, domain = value.rpartition("@")
        # Short names at many domains need more room than their own length gives.
        local += "a" * (attempt // ROOM)
        place = "EXAMPLE.ORG" if domain.isupper() else "example.org"
        return f"{permute(local, key, tweak + domain.lower())}@{place}"
    if kind != "ip":
        # When all replacements of a short format are taken, the format grows.
        value += "0" * (attempt // ROOM)
    if kind == "secret":
        return permute(value, key, tweak, [HEX[value.upper() == value]])
    if kind == "ip":
        octets = lambda s: all(int(x) < 256 for x in s.split("."))
        if attempt >= ROOM:
            value = ".".join(str(100 + _number(key, tweak, value, i) % 156) for i in range(4))
        return _walk(value, lambda s: permute(s, key, tweak), octets)
    if kind == "card":
        return _walk(value, lambda s: permute(s, key, tweak), lambda s: (luhn(s) == 0) == (luhn(value) == 0))
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value).group()
        return country + permute(value[len(country) :], key, tweak + country)
    return permute(value, key, tweak)


def _name_part(part: str, script: str, key: bytes, tweak: str, attempt: int) -> str:
    """A keyed one-to-one mapping of all names of a script to rows of syllables.

    Each further attempt lengthens the name, so that there is always another.
    """
    letters, syllables = LETTERS[script], SYLLABLES[script]
    base, codes = len(letters), []
    for c in part.lower():
        if c in letters[:-1]:
            codes.append(letters.index(c))
        elif ord(c) < (base - 1) * base:
            codes += [base - 1, *divmod(ord(c), base)]
        else:
            codes += [base - 1, base - 1, *(ord(c) // base**i % base for i in range(5))]
    codes += [base - 1] * attempt
    mixed = permute("".join(letters[c] for c in codes), key, f"{tweak}:{attempt}", [letters])
    # Shorter rows of letters come first, then shorter rows of syllables.
    number = 0
    for c in mixed:
        number = number * base + letters.index(c) + 1
    out = []
    while number:
        number, last = divmod(number - 1, len(syllables))
        out.append(syllables[last])
    return "".join(reversed(out))


def _initial(part: str) -> bool:
    return len(part.rstrip(".")) == 1


class People:
    """The persons named in a text and the surrogates of their names.

    After a name with a title, the given name, the family name and either or both in
    capitals mean the same person. Every part of a name has one surrogate, of the
    same script and of the person's gender, that no other part has. Initials become
    other initials; those beyond a to z stay.
    """

    def __init__(self, text: str, key: bytes):
        self.key, self.forms, self.families = key, {}, set()
        self.parts: dict[tuple[str, str], str] = {}
        names: dict[str, str] = {}
        for m in PERSON.finditer(text):
            first, *rest = m["name"].split(" ")
            if first[:1].isupper():
                name = m["name"] if all(r[:1].isupper() for r in rest) else first
                names[name] = names.get(name) or next(g for g, own in TITLES.items() if m["title"] in own)
        for name, gender in names.items():
            *given, family = name.split(" ")
            self.families.add(family.lower())
            # An initial alone is no name.
            for form in [name, family, *(g for g in given if not _initial(g))]:
                for written in (form, form.upper()):
                    self.forms[written] = self.forms.get(written) or gender
        self.words = {word for form in self.forms for word in form.lower().split(" ")}

    def mentions(self, text: str) -> Iterator[re.Match]:
        if self.forms:
            yield from re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(self.forms, key=len, reverse=True)))})\b", text)

    def _part(self, part: str, role: str, gender: str) -> str:
        part = part.lower()
        if role == "given" and _initial(part):
            return permute(part, self.key, "initial")
        if (role, part) not in self.parts:
            script = "cyrillic" if re.search("[Ѐ-ӿ]", part) else "latin"
            ending = ENDINGS[script, gender][role == "family"]
            new = (_name_part(part, script, self.key, role, attempt) + ending for attempt in count())
            self.parts[role, part] = next(n for n in new if n not in self.words)
            self.words.add(self.parts[role, part])
        return self.parts[role, part]

    def surrogate(self, name: str) -> str:
        """A name of the same number of parts and case."""
        *given, last = name.split(" ")
        role = "family" if given or last.lower() in self.families else "given"
        new = [self._part(p, r, self.forms[name]) for p, r in [*((g, "given") for g in given), (last, role)]]
        return " ".join(p.upper() if name.isupper() else p.capitalize() for p in new)


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of the values replaced in order.

    Within a text, two values never share a surrogate and no surrogate equals a
    value that the text held: a clash is resolved by the next attempt.
    """
    found = [(m.start(), m.end(), m.lastgroup, m.group()) for m in PATTERNS.finditer(text)] if re.search("[0-9@]", text) else []
    people, taken = People(text, key), sorted((s, e) for s, e, _, _ in found)
    starts = [s for s, _ in taken]
    for m in people.mentions(text):
        before = bisect_right(starts, m.start()) - 1
        if before < 0 or taken[before][1] <= m.start():
            found.append((m.start(), m.end(), "person", m.group()))
    if not found:
        return text, []
    found.sort()
    originals = {value for *_, value in found}
    given: dict[str, str] = {}
    used: set[str] = set()
    for _, _, kind, value in sorted(found, key=lambda f: (f[2], f[3].count(" "), f[3])):
        if value in given:
            continue
        if kind == "person":
            given[value] = people.surrogate(value)
            continue
        for attempt in count():
            new = surrogate(kind, value, key, attempt)
            if new not in used and new not in originals:
                break
        given[value] = new
        used.add(new)
    out, at = [], 0
    for start, end, _, value in found:
        out += [text[at:start], given[value]]
        at = end
    return "".join([*out, text[at:]]), [kind for _, _, kind, _ in found]


def pseudonymize(docs: DataFrame, secret: str, *, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, the kinds of the
    values replaced in text order.

    Null and empty texts stay as they are, as do texts without such data. A very long
    text with more values than its formats can replace gets longer surrogates. A column
    ``replaced`` of the input is overwritten, and an empty table gives an empty one. All other columns and repeated rows are kept. Telephone, card and id numbers,
    secrets and addresses stay distinct across the whole corpus, and so do names
    unless a surrogate equals another name in the same text.
    """
    ship_package(docs.sparkSession)
    key = hashlib.sha256(secret.encode()).digest()
    out = docs.withColumn("replaced", F.array().cast("array<string>"))

    def batches_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if (t := v.as_py()) is None else replace_entities(t, key) for v in batch.column(text)]
            new = {text: pa.array([t for t, _ in done], pa.string()), "replaced": pa.array([k for _, k in done], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], batch.schema.names)

    return out.mapInArrow(batches_out, out.schema)


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data.

    The key comes from the setting ``spark.tessera.surrogateKey``; without it a
    fixed development key is used, which keeps reruns equal but is no secret.
    """
    secret = spark.conf.get("spark.tessera.surrogateKey", "development")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, secret).select("doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced")
