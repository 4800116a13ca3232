"""Replacing personal data by keyed surrogates of the same type and format.

An entity's letters and digits are permuted as one number within the set of all
strings of its format, under a secret key.  So an entity always gets the same
surrogate, and two entities never share one: the permutation has no collisions,
and results outside an entity's own type are passed over by permuting again.
Script, case, length and punctuation stay.  A title before a name, and with it
the gender, stays too.  Each part of a titled name is also replaced wherever
else it stands in the document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.ragged import slices
from obsflow.sources.tables import read_table

# Characters stand for others of their own alphabet.
ALPHABETS = [
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŒ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
]
# All other letters stand for letters of the same case in their part of Unicode:
# further Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic and Thai, kana, Han and Hangul.
BLOCKS = [(0xC0, 0x24F), (0x370, 0x3FF), (0x400, 0x52F), (0x531, 0x587), (0x5D0, 0x5EA), (0x620, 0x64A), (0x671, 0x6D3), *((x, x + 0x7F) for x in range(0x900, 0xE80, 0x80)), (0x1E00, 0x1EFF), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3)]
for low, high in BLOCKS:
    rest = [c for c in map(chr, range(low, high + 1)) if c.isalpha() and not any(c in a for a in ALPHABETS[:9])]
    ALPHABETS += ["".join(c for c in rest if (c.islower(), c.isupper()) == case) for case in ((True, False), (False, True), (False, False))]
ALPHABET = {c: a for a in ALPHABETS for c in a}

EMAIL = r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})"
ADDRESS = r"(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
PHONE = r"(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d))"
CARD = r"(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))"
# A name has up to four words that begin with a capital or a letter without case, with initials and particles between.
LOWER = "".join(c for c in map(chr, range(0x1F00)) if c.islower() and c.isalpha())
FIRST = rf"[^\W\d_{LOWER}]"
HAN = r"[\u4e00-\u9fff]{2,4}"
WORD = rf"(?:{HAN}|(?:[Aa]l-|[Ee]l-|[dl]['’])?(?:{FIRST}['’])?{FIRST}[^\W\d_]+(?:[-'’]{FIRST}[^\W\d_]+)*)"
BETWEEN = rf"(?:{FIRST}\.[ -]?|(?:von|van|vom|zu|zum|zur|der|den|dem|de|del|della|di|da|do|dos|du|des|la|le|las|los|ter|ten|bin|ibn|bint|y|e) ){{0,4}}"
NAME = rf"{BETWEEN}{WORD}(?: {BETWEEN}{WORD}){{0,3}}"
PERSON = rf"(?P<person>(?<=\bMr\. )|(?<=\bMrs\. )|(?<=\bMs\. )|(?<=\bDr\. )|(?<=\bHerr )|(?<=\bFrau )|(?<=\bMme )|(?<=\bSeñor )|(?<=\bSeñora ))(?!(?:Mr|Mrs|Ms|Dr|Prof)\. )(?P<name>{NAME})"
PART = re.compile(rf"{FIRST}[^\W\d_]*")
ENTITY = re.compile("|".join((EMAIL, ADDRESS, PHONE, CARD, PERSON)))
# Texts without any of this hold no entity.
TITLE = r"(?:Mr|Mrs|Ms|Dr)\. |Herr |Frau |Mme |Señor"
WORTH_READING = rf"@|\d[ .()-]*\d[ .()-]*\d|{TITLE}"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def permute(number: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size`` (a Feistel network, repeated until in range)."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(6):
            digest = hashlib.blake2b(b"%d:%d:%d" % (turn, size, right), key=key, digest_size=64).digest()
            left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
        number = left << half | right
        if number < size:
            return number


def disguise(value: str, key: bytes, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Another string of the same format for which ``valid`` holds, as it does for ``value``."""
    places = [(i, ALPHABET[c]) for i, c in enumerate(value) if c in ALPHABET]
    size = 1
    for _, alphabet in places:
        size *= len(alphabet)
    if size == 1:
        return value
    out = value
    for _ in range(10_000):
        number = 0
        for i, alphabet in places:
            number = number * len(alphabet) + alphabet.index(out[i])
        number, letters = permute(number, size, key), list(out)
        for i, alphabet in reversed(places):
            number, digit = divmod(number, len(alphabet))
            letters[i] = alphabet[digit]
        out = "".join(letters)
        if out != value and valid(out):
            return out
    return out


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The stand-in for one entity; the same for the same value and key everywhere."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "email":
        name, host = value.split("@")
        host, dot, country = host.rpartition(".")
        return disguise(f"{name}@{host}", key) + dot + country
    if kind == "address":
        number = permute(sum(int(x) << 8 * i for i, x in enumerate(value.split("."))), 1 << 32, key)
        return ".".join(str(number >> 8 * i & 255) for i in range(4))
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
        return code + disguise(value[len(code) :], key)
    if kind == "card":
        right = luhn(re.sub(r"\D", "", value))
        return disguise(value, key, lambda x: luhn(re.sub(r"\D", "", x)) == right)
    return disguise(value, key)


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many entities it had."""
    titled = ENTITY.finditer(text) if re.search(TITLE, text) else ()
    parts = {x for m in titled if m["name"] for x in PART.findall(m["name"]) if len(x) > 1}
    made = {x: surrogate("person", x, key) for x in parts}
    made = {x.upper(): y.upper() for x, y in made.items()} | made
    entity = ENTITY
    if made:
        # Parts of names without their title; a genitive s stays behind them.
        known = "|".join(sorted(made, key=len, reverse=True))
        cased = known.upper() != known.lower()
        one = rf"(?<![^\W\u4e00-\u9fff])(?:{known})(?=[sS]?(?![^\W\u4e00-\u9fff]))" if cased else rf"(?:{known})"
        entity = re.compile(rf"{ENTITY.pattern}|(?P<again>{one}(?:[ -]{one})*)")

    def stand_in(m: re.Match) -> str:
        if m["name"] or made and m["again"]:
            return PART.sub(lambda x: made.get(x[0]) or surrogate("person", x[0], key), m[0])
        return surrogate(m.lastgroup, m[0], key)

    return entity.subn(stand_in, text)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the text with surrogates for personal data, and their number.

    Finds e-mail and IPv4 addresses, phone and card numbers, names behind a title,
    and the parts of those names elsewhere in the document.  Null text stays null, texts without entities stay as they are,
    repeated rows are treated alike, other columns are ignored, and an empty
    table gives no rows.  Keep ``key`` (1 to 64 bytes) secret: it decides all
    surrogates.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            texts = part.column("text")
            worth = pc.fill_null(pc.match_substring_regex(texts, WORTH_READING), False)
            done = [replace_entities(t, key) for t in texts.filter(worth).to_pylist()]
            new = pc.replace_with_mask(texts, worth, pa.array([t for t, _ in done], texts.type))
            counts = pc.replace_with_mask(pa.array([0] * len(texts), pa.int64()), worth, pa.array([n for _, n in done], pa.int64()))
            yield pa.record_batch([part.column("doc_id"), new, counts], ["doc_id", "text", "n_entities"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(replace, "doc_id long, text string, n_entities long")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with keyed surrogates for its personal data.

    The key comes from the setting ``spark.obsflow.surrogate.key``; without it
    a fixed key serves, which suits trial runs only.
    """
    key = spark.conf.get("spark.obsflow.surrogate.key", "trial key").encode()
    return pseudonymise(read_table(spark, root, "documents"), key)
