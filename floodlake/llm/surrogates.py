"""Surrogates for personal data: every detected value is replaced by one of the same kind.

A value's characters are moved within their own alphabets by a keyed, reversible cipher,
so case, script, punctuation and length stay.  As the cipher is reversible, two different
values of one form never get the same surrogate, and one value has the same surrogate in
every document, without any table of values.

A person is recognised by a title before the name or by a common given name before a surname;
other mentions of that name in the same text are then replaced too, word by word by the same
surrogates.  A given name becomes one of the same gender: a common one another common one, any
other after a title a new one with an ending of that gender.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from floodlake.session import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"],
    "any": ["Dr", "Prof"],
}
# Common given names by gender and script.
GIVEN_NAMES = {
    ("female", "latin"): [
        "Alice", "Amanda", "Andrea", "Anna", "Barbara", "Carmen", "Catherine", "Charlotte", "Clara", "Elena", "Elizabeth", "Emily",
        "Emma", "Hannah", "Helen", "Ines", "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Laura", "Linda", "Lisa", "Lucia",
        "Maria", "Marie", "Mary", "Nancy", "Nicole", "Olivia", "Patricia", "Rebecca", "Sandra", "Sarah", "Sofia", "Susan", "Ursula",
    ],
    ("male", "latin"): [
        "Adam", "Alexander", "Andrew", "Anthony", "Antonio", "Carlos", "Charles", "Christopher", "Daniel", "David", "Edward", "Felix",
        "George", "Hans", "Henry", "Hugo", "James", "John", "Jonas", "Joseph", "Juan", "Klaus", "Louis", "Luis", "Martin", "Matthew",
        "Michael", "Miguel", "Patrick", "Paul", "Peter", "Pierre", "Richard", "Robert", "Stefan", "Thomas", "William", "Wolfgang",
    ],
    ("female", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"],
    ("male", "cyrillic"): ["Алексей", "Антон", "Борис", "Иван", "Олег", "Павел", "Пётр", "Сергей"],
}
# Capitalised words that follow a title or a given name without being a surname.
NOT_SURNAMES = [
    "Airport", "Analyst", "Avenue", "Bridge", "Director", "Editor", "Engineer", "Developer", "Falls", "Hospital", "Hotel", "Lake",
    "Manager", "Martens", "Officer", "Park", "Pepper", "President", "Producer", "River", "Road", "Scientist", "Square", "Station",
    "Street", "University", "Vice",
]
TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?"
# Small words inside names; they stay as they are.
PARTICLES = ["van", "von", "vom", "zu", "zur", "der", "den", "de", "del", "della", "da", "di", "do", "dos", "du", "la", "las", "le", "los", "al", "el", "bin", "ibn", "ten", "ter"]
# One word of a name, such as Smith, McDonald, O'Brien, d'Arcy, al-Assad or Jean-Pierre.  The
# repetitions never give back, so that long runs of words need no deep recursion.
LETTER = r"[\p{L}\p{M}]"
NAME_WORD = rf"(?:[dl]['’]|[ae]l-)?\p{{Lu}}(?:['’]\p{{Lu}})?{LETTER}++(?:['’]\p{{Lu}}{LETTER}*+|-{LETTER}++)*+"
NAME_PART = rf"(?:\p{{Lu}}\. ?)*+(?:(?:{'|'.join(PARTICLES)}) )*+{NAME_WORD}"
NO_SURNAME = rf"(?!(?:{'|'.join(NOT_SURNAMES)})(?!{LETTER}))"
NAME = rf"{NO_SURNAME}{NAME_PART}(?: {NO_SURNAME}{NAME_PART})*+"
GIVEN_NAME = rf"(?=\p{{Lu}})(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)})(?!{LETTER})"
UNTITLED = rf"(?<!{LETTER}){GIVEN_NAME}(?:[ -]{GIVEN_NAME})*+ (?:\p{{Lu}}\. ?)*+{NAME}"

# What stands before a password or token; it stays as it is.
SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)[ ]{0,2}[=:][ ]{0,2}[\"']?"

HEX = "[0-9a-fA-F]{1,4}"
SOME_HEX = f"(?:{HEX}(?::{HEX}){{0,5}})?"

# What counts as personal data.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
    r"|(?<![\w+.-])(?:1-)?[2-9]\d\d(?:-[2-9]\d\d-|\.[2-9]\d\d\.)\d{4}(?![\w-]|\.\d)",
    "social security number": r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]|\.\d)",
    "card": r"(?<![\d.-])(?:\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{4}|3[47]\d\d(?<space>[ -]?)\d{6}\k<space>\d{5})(?![\d-])",
    "bank account": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # Version numbers look the same.
    "ip": rf"(?<![\d.])(?<!(?i:version|release|build|ver\.|v\.|\bv)[ ]{{0,2}}){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?:(?:{HEX}:){{7}}{HEX}|(?=[0-9a-fA-F:]*\d){SOME_HEX}::{SOME_HEX})(?![\w:])",
    "name": rf"(?<!\p{{L}})(?:{TITLE} )++{NAME}|{UNTITLED}",
    "access key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "secret": rf"(?<![A-Za-z]){SECRET_NAME}[^\s\"'=:]{{8,}}",
}
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())

DIGITS = "0123456789"
ALPHABETS = [
    DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "äöüßàâçéèêëîïôûùñíóúá", "ÄÖÜÀÂÇÉÈÊËÎÏÔÛÙÑÍÓÚÁ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
]
HEX_ALPHABETS = [DIGITS, "abcdef", "ABCDEF"]
# Names keep their vowels and consonants in place, so that they can be spoken.
NAME_ALPHABETS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöüàâéèêëîïôûùíóúá", "ßçñ", "ÄÖÜÀÂÉÈÊËÎÏÔÛÙÍÓÚÁ", "ÇÑ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "ЪЬ",
]


def may_hold_data(text: Column) -> Column:
    """A cheap test that every text with personal data passes; most others fail it."""
    return text.rlike("[0-9@=:]") | may_hold_title(text) | text.rlike(rf"(?<!{LETTER}){GIVEN_NAME}")


def may_hold_title(text: Column) -> Column:
    return reduce(or_, [text.contains(t) for titles in TITLES.values() for t in titles])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shifted(value: Column, secret: Column, alphabets: list[str]) -> Column:
    """Each character moved within its alphabet, never to itself, by an amount from ``secret``."""
    stream = F.sha2(secret, 256)

    def move(stream: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            amount = F.conv(F.substr(stream, (i * 2) % 60 + 1, F.lit(4)), 16, 10).cast("int")
            out = c
            for letters in alphabets:
                place = F.instr(F.lit(letters), c)
                to = (place + amount % (len(letters) - 1)) % len(letters) + 1
                out = F.when(place > 0, F.substr(F.lit(letters), to, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(value, ""), one), "")

    return let(stream, move)


def ciphered(value: Column, key: str, alphabets: list[str] = ALPHABETS, tweak: Column | None = None) -> Column:
    """A reversible keyed replacement of the same form.

    The two halves move by amounts that come from each other, in three rounds.  The first
    half moves once, so the result always differs from ``value``.
    """
    also = F.lit("") if tweak is None else tweak
    half = F.ceil(F.length(value) / 2).cast("int")
    mixed = lambda step, other: F.concat_ws("\x1f", F.lit(key), F.lit(step), also, other)
    right = lambda left, r, step: shifted(r, mixed(step, left), alphabets)
    return let(
        F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1, F.length(value)).alias("b")),
        lambda v: let(
            right(v["a"], v["b"], "1"),
            lambda b: let(right(b, v["a"], "2"), lambda a: F.concat(a, right(a, b, "3"))),
        ),
    )


def check_digit(digits: Column) -> Column:
    """The Luhn digit that completes a number whose other digits are ``digits``."""
    values = F.reverse(F.split(F.regexp_replace(digits, r"\D", ""), ""))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return (10 - total % 10) % 10


def card_surrogate(value: Column, key: str) -> Column:
    """Another valid card number of the same brand; a number that fails the Luhn check is no card and stays."""
    brand = F.when(value.startswith("3"), 2).otherwise(1)
    body = F.substr(value, brand + 1, F.length(value) - brand - 1)
    first, last = F.substr(value, F.lit(1), brand), F.right(value, F.lit(1)).cast("int")
    new = let(F.concat(first, ciphered(body, key)), lambda new: F.concat(new, check_digit(new).cast("string")))
    return F.when(last == check_digit(F.concat(first, body)), new).otherwise(value)


def ip_surrogate(value: Column, key: str) -> Column:
    """Another address: its two 16-bit halves move by amounts that come from each other."""
    parts = F.split(value, r"\.")
    pair = lambda i: F.get(parts, F.lit(i)).cast("int") * 256 + F.get(parts, F.lit(i + 1)).cast("int")
    amount = lambda step, other: F.conv(F.substr(F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(step), other), 256), F.lit(1), F.lit(8)), 16, 10).cast("long")
    text = lambda n: F.concat_ws(".", F.floor(n / 256).cast("string"), (n % 256).cast("string"))
    moved = lambda n, other, step: ((n + 1 + amount(step, other.cast("string")) % 65535) % 65536).cast("int")
    return let(
        moved(pair(2), pair(0), "1"),
        lambda low: let(moved(pair(0), low, "2"), lambda high: F.concat_ws(".", text(high), text(low))),
    )


def account_remainder(account: Column) -> Column:
    """The remainder of an international account number by 97; it is 1 if the number is valid."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5), F.length(plain)), F.substr(plain, F.lit(1), F.lit(4))), "")
    number = lambda c: F.instr(F.lit(DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(turned, F.lit(0), lambda n, c: (n * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)


def account_surrogate(value: Column, key: str) -> Column:
    """Another valid account number of the same country; text with wrong check digits is none and stays."""
    country = F.substr(value, F.lit(1), F.lit(2))
    checks = lambda rest: F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), rest))).cast("string"), 2, "0")
    new = let(ciphered(F.substr(value, F.lit(5), F.length(value)), key), lambda rest: F.concat(country, checks(rest), rest))
    return F.when(account_remainder(value) == 1, new).otherwise(value)


def titled_given_names(text: Column, gender: str) -> Column:
    """The words of ``text`` that stand between a title of that gender and a surname."""
    title = "(?:" + "|".join(TITLES[gender]) + r")\.?"
    before_surname = rf"(?<!{LETTER}){title} (?:{TITLE} )*+{NO_SURNAME}({NAME_WORD}) {NO_SURNAME}{NAME_PART}"
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(before_surname), F.lit(1)), lambda n: F.split(n, "-")))
    return F.when(may_hold_title(text), F.array_distinct(words)).otherwise(F.array().cast("array<string>"))


def gendered(word: Column, key: str, vowel: str, other: str) -> Column:
    """A new given name: one that ends in ``vowel`` keeps that ending, any other gets ``other`` after it."""
    stem = F.substr(word, F.lit(1), F.length(word) - 1)
    return F.when(word.rlike(f"..[{vowel}]$"), F.concat(ciphered(stem, key, NAME_ALPHABETS), F.right(word, F.lit(1)))).otherwise(
        F.concat(ciphered(word, key, NAME_ALPHABETS), F.when(word.rlike(r"\p{IsCyrillic}"), other[1]).otherwise(other[0]))
    )


def name_surrogate(value: Column, key: str, women: Column | None = None, men: Column | None = None) -> Column:
    """Each word of a name replaced on its own, so that a part of the name gets the same surrogate.

    Titles and particles stay; a listed given name becomes another of its gender and script.
    ``women`` and ``men`` are the other given names whose gender the text tells.
    """
    given = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda n: hashlib.sha256(f"{key}\x1f{n}".encode()).digest())
        given |= dict(zip(order, order[1:] + order[:1], strict=True))
    listed, others = (F.array(*[F.lit(n) for n in names]) for names in (given.keys(), given.values()))
    title = F.regexp_extract(value, f"^(?:{TITLE} )*+", 0)

    def new_name(word: Column) -> Column:
        plain = ciphered(word, key, NAME_ALPHABETS)
        if women is None or men is None:
            return plain
        # Men's names that end in a consonant keep one there.
        man = F.when(word.rlike("[aeiouаеёиоуыэюя]$"), gendered(word, key, "oо", "nй")).otherwise(plain)
        return F.when(F.array_contains(women, word), gendered(word, key, "aа", "eя")).when(F.array_contains(men, word), man).otherwise(plain)

    def one(word: Column) -> Column:
        # A new name that happens to be a listed one is replaced again, so that it stays distinct.
        other = let(new_name(word), lambda n: F.when(F.array_contains(listed, n), ciphered(n, key, NAME_ALPHABETS)).otherwise(n))
        place = F.array_position(listed, word).cast("int")
        return F.when(word.isin(" ", "-", *PARTICLES), word).when(place > 0, F.get(others, place - 1)).otherwise(other)

    words = F.split(F.substr(value, F.length(title) + 1, F.length(value)), "(?<=[ -])|(?=[ -])")
    return F.concat(title, F.array_join(F.transform(words, one), ""))


def entities(text: Column) -> Column:
    """The pattern of all personal data in ``text``: the fixed kinds, and each name found in full."""
    named = may_hold_title(text) | text.rlike(UNTITLED)
    names = F.when(named, F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0)))
    words = F.flatten(F.transform(names, lambda n: F.split(F.regexp_replace(n, f"^(?:{TITLE} )++", ""), r"[ -]|\. ?")))
    words = F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{Lu}") & (F.length(w) > 1)))

    def mentions(words: Column) -> Column:
        # The words hold only letters and apostrophes, so they stand for themselves in a pattern.
        word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(rf")(?!{LETTER})"))
        return F.concat(F.lit(rf"{ENTITY}|(?<!{LETTER})"), word, F.lit("(?:[ -]"), word, F.lit(")*+"))

    return let(words, lambda w: F.when(F.size(w) > 0, mentions(w)).otherwise(F.lit(ENTITY)))


def surrogate(value: Column, key: str, women: Column | None = None, men: Column | None = None) -> Column:
    """The replacement of one detected value; ``women`` and ``men`` as in ``name_surrogate``."""
    is_kind = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    ending = F.regexp_extract(value, r"(\.[^.]*)$", 1)
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D))?", 0)
    named = F.regexp_extract(value, f"^{SECRET_NAME}", 0)
    rest = lambda start: F.substr(value, F.length(start) + 1, F.length(value))
    return (
        F.when(is_kind("email"), F.concat(ciphered(F.substr(value, F.lit(1), F.length(value) - F.length(ending)), key), ending))
        .when(is_kind("ip"), ip_surrogate(value, key))
        .when(is_kind("ipv6"), ciphered(value, key, HEX_ALPHABETS))
        .when(is_kind("card"), card_surrogate(value, key))
        .when(is_kind("bank account"), account_surrogate(value, key))
        .when(is_kind("social security number"), ciphered(value, key))
        .when(is_kind("phone"), F.concat(country, ciphered(rest(country), key)))
        .when(is_kind("access key"), F.concat(F.lit("AKIA"), ciphered(rest(F.lit("AKIA")), key)))
        .when(~value.rlike("[=:]"), name_surrogate(value, key, women, men))
        .when(rest(named).rlike("^[0-9a-fA-F]+$"), F.concat(named, ciphered(rest(named), key, HEX_ALPHABETS)))
        .otherwise(F.concat(named, ciphered(rest(named), key)))
    )


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``text`` with surrogates, and what was replaced.

    ``n_entities`` counts the replaced places and ``n_values`` the different values among
    them; ``distinct`` checks that as many different surrogates stand in the text.  Keep
    ``key`` secret: it lets its holder undo the replacement.  A null text stays null; a text
    without personal data stays as it is; repeated rows each get their own result; other
    columns are not read.
    """
    text = F.col(text_col)
    searched = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.when(may_hold_data(text), entities(text)).alias("pattern"))
    all_found = F.when(F.col("pattern").isNotNull(), F.regexp_extract_all("text", "pattern", F.lit(0)))
    found = searched.select("id", "text", "pattern", F.coalesce(all_found, F.array().cast("array<string>")).alias("found"))
    gendered_names = found.select("*", *(titled_given_names(F.col("text"), g).alias(g) for g in ("female", "male")))
    new = F.transform("found", lambda v: surrogate(v, key, F.col("female"), F.col("male")))
    replaced = gendered_names.select("id", "text", "pattern", "found", new.alias("new"))
    between = F.split("text", F.col("pattern"), -1)
    whole = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Numbers with wrong check digits stay as they are and do not count.
    pairs = F.filter(F.arrays_zip("found", "new"), lambda p: p["found"] != p["new"])
    old_values, new_values = (F.array_distinct(pairs[name]) for name in ("found", "new"))
    return replaced.select(
        F.col("id").alias(id_col),
        F.when(F.size("found") > 0, whole).otherwise(F.col("text")).alias("text"),
        F.size(pairs).cast("long").alias("n_entities"),
        F.size(old_values).cast("long").alias("n_values"),
        (F.size(old_values) == F.size(new_values)).alias("distinct"),
    )


def document_surrogates(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Give the same secret ``key`` to get the same surrogates again.  Without one, a random key is
    used and forgotten, so that nobody can undo the replacement.
    """
    return replace_personal_data(read_table(spark, sf_dir, "documents"), key or secrets.token_hex(32))
