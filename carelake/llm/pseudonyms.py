"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
that pass validation are permuted inside their own format by a keyed Feistel
network: the result is again a valid card, date and so on, written with the
same punctuation, and no two values share a pseudonym.  The halves of the
network are added modulo their own sizes, so a range that is no power of two
(the days of two centuries, valid social security numbers) is covered exactly.
E-mail addresses and access keys, which are no numbers, get a keyed hash in
their own form.  Equal values get equal pseudonyms in every document, so people
stay linked across a corpus; only the holder of the key can undo the numbers.

Everything is a Column expression, so texts never leave the JVM.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
SECRET = r"AKIA[0-9A-Z]{16}|(?i:password|passwd|token|secret|api_?key)\s?[=:]\s?[\"']?(?=[A-Za-z]*\d)[0-9A-Za-z]{12,}+"
IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)(?![.]?\d)"
ISO_DATE = r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DAY_FIRST = r"(?:0?[1-9]|[12]\d|3[01])\.(?:0?[1-9]|1[0-2])\.(?:19|20)\d\d(?![\d.]\d)"
MONTH_FIRST = r"(?:0?[1-9]|1[0-2])/(?:0?[1-9]|[12]\d|3[01])/(?:19|20)\d\d(?![\d/])"
SSN = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
CARD = r"\d(?:[ -]?\d){12,18}(?![0-9A-Za-z])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}(?!\d)|(?:\+|00(?=[1-9]\d{10,12}(?!\d)))\d{10,14}(?!\d)"
START = r"(?<![0-9A-Za-z._%+-])"
#: A card may also follow another number and a hyphen.
CARD_START = r"(?<![0-9A-Za-z._%+])(?<!\D-)(?<!^-)"
#: A group that a hyphen ties to the number before it begins no card, unless the card is in one piece.
PRINTED_START = rf"(?:{START}|{CARD_START}(?=\d{{13,19}}(?![0-9A-Za-z])))"
#: How cards are printed: in one piece, or in groups of 4-4-4-4(-3), 4-6-5, 4-6-4 or 4-3-3-3.
PRINTED = r"^(?:\d+|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5}|\d{4}([ -])\d{3}\3\d{3}\3\d{3})$"
ONE_SEPARATOR = r"^\d+(?:([ -])\d+(?:\1\d+)*)?$"
#: Stands for the cards of a text that has none.
NOTHING = "(?!)"
#: Texts without a match hold no personal data.
MAYBE = rf"{START}(?:{'|'.join([EMAIL, SECRET, IPV4, ISO_DATE, DAY_FIRST, MONTH_FIRST, SSN, PHONE])})|{CARD_START}{CARD}"

#: 1900-01-01 to 2099-12-31 has 73,049 days.
DAYS = (17, 4297)
#: Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999.
SSNS = (898 * 99, 9999)


def _prf(key: str, *parts: Column) -> Column:
    """A keyed hash as a number of 60 bits."""
    return F.conv(F.substring(_digest(key, *parts), 1, 15), 16, 10).cast("long")


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts), F.lit(key)), 256)


def feistel(value: Column, left: int | Column, right: int | Column, key: str, kind: str) -> Column:
    """Permute the numbers 0 to left * right - 1, in a way that ``key`` and ``kind`` choose."""
    long = lambda x: (x if isinstance(x, Column) else F.lit(x)).cast("long")
    a, b = long(left), long(right)
    start = F.struct(F.call_function("div", value, b).alias("x"), (value % b).alias("y"), a.alias("a"), b.alias("b"))
    step = lambda s, i: F.struct(
        s["y"].alias("x"), ((s["x"] + _prf(key, F.lit(kind), s["a"], s["b"], i, s["y"]) % s["a"]) % s["a"]).alias("y"), s["b"].alias("a"), s["a"].alias("b")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["x"] * b + s["y"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _written_as(value: Column, digits: Column) -> Column:
    """``digits`` in the punctuation of ``value``."""
    at = lambda i: F.substring(value, i, F.lit(1))
    place = lambda i: F.length(_digits(F.substring(value, F.lit(1), i)))
    return F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(at(i).rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(at(i))), ""
    )


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _card(value: Column, key: str) -> Column:
    """First digit kept, check digit worked out anew, the rest permuted."""
    digits = _digits(value)
    n = F.length(digits) - 2
    half = F.floor(n / 2).cast("int")
    inner = feistel(F.substring(digits, F.lit(2), n).cast("long"), _ten_to(half), _ten_to(n - half), key, "card")
    body = F.concat(F.substring(digits, 1, 1), F.lpad(inner.cast("string"), n, "0"))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(body, c.cast("string"))))[0]
    return _written_as(value, F.concat(body, check.cast("string")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _valid_cards(text: Column, start: str) -> Column:
    """From each number of a text on: the runs of whole numbers that pass the check of card numbers, short ones first."""
    runs = F.regexp_extract_all(text, F.lit(rf"{start}(?=({CARD}))"), F.lit(1))
    parts = lambda run: F.transform(
        F.array(*(F.regexp_extract(run, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in range(13, 20))), lambda x: F.struct(x.alias("card"), (x == run).alias("whole"))
    )
    return F.filter(F.flatten(F.transform(runs, parts)), lambda x: (x["card"] != "") & F.call_function("luhn_check", _digits(x["card"])))


def _cards(text: Column) -> Column:
    """A pattern of the card numbers in a text.

    A card can stand beside other numbers (its expiry date, a security code, a phone
    number), so every run of whole numbers is checked.  Cards as they are printed come
    first; other groupings are looked for in what those leave.
    """
    pattern = lambda cards: _let(
        F.array_join(F.array_distinct(cards), "|"), lambda x: F.when(x == "", NOTHING).otherwise(F.concat(F.lit("(?:"), x, F.lit(")(?![0-9A-Za-z])")))
    )
    printed = pattern(F.transform(F.filter(_valid_cards(text, PRINTED_START), lambda x: x["card"].rlike(PRINTED)), lambda x: x["card"]))

    def with_others(printed: Column) -> Column:
        rest = F.regexp_replace(text, F.concat(F.lit(CARD_START), printed), F.lit("#"))
        others = F.filter(_valid_cards(rest, CARD_START), lambda x: x["whole"] | x["card"].rlike(ONE_SEPARATOR))
        return F.concat(printed, F.lit("|"), pattern(F.reverse(F.transform(others, lambda x: x["card"]))))

    return F.when(text.rlike(CARD_START + CARD), _let(printed, with_others)).otherwise(NOTHING)


def _any(cards: Column) -> Column:
    """The pattern of all personal data in a text with these cards.

    Where two forms begin at one place, the earlier one is taken.  A phone number ends before a card.
    """
    before_phone = "|".join([EMAIL, SECRET, IPV4, ISO_DATE, DAY_FIRST, MONTH_FIRST, SSN])
    phone = PHONE.replace(r"|\d{2,4})(?:[ .-]", r"|(?!CARDS)\d{2,4})(?:[ .-](?!CARDS)")
    return F.replace(F.lit(rf"{START}(?:{before_phone})|{CARD_START}(?:CARDS)|{START}(?:{phone})"), F.lit("CARDS"), cards)


def _phone(value: Column, key: str) -> Column:
    """The last nine digits are permuted; a country code stays."""
    digits = _digits(value)
    kept = F.length(digits) - 9
    inner = feistel(F.substring(digits, kept + 1, F.lit(9)).cast("long"), 10**4, 10**5, key, "phone")
    new = F.concat(F.substring(digits, F.lit(1), kept), F.lpad(inner.cast("string"), 9, "0"))
    return F.when(F.length(digits).between(10, 15), _written_as(value, new)).otherwise(value)


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    place = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1
    new = feistel(place, *SSNS, key, "ssn")
    high = F.floor(new / (99 * 9999)).cast("long")
    return F.format_string("%03d-%02d-%04d", high + 1 + (high >= 665).cast("long"), F.floor(new / 9999).cast("long") % 99 + 1, new % 9999 + 1)


def _ipv4(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    place = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x.cast("long"))
    new = feistel(place, 65536, 65536, key, "ipv4")
    return F.concat_ws(".", *(F.shiftright(new, s).bitwiseAND(F.lit(255).cast("long")).cast("string") for s in (24, 16, 8, 0)))


def _date(pattern: str) -> Callable[[Column, str], Column]:
    def permuted(value: Column, key: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        new = F.date_add(F.lit("1900-01-01").cast("date"), feistel(F.datediff(day, F.lit("1900-01-01").cast("date")).cast("long"), *DAYS, key, "date").cast("int"))
        return F.coalesce(F.date_format(new, pattern), value)

    return permuted


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(_digest(key, F.lit("email"), F.lower(value)), 1, 16), F.lit("@example.com"))


def _secret(value: Column, key: str) -> Column:
    """What names the key stays; the key itself becomes as many hash digits."""
    named = F.regexp_extract(value, r"^(?:AKIA|.*?[=:]\s?[\"']?)", 0)
    rest = F.substring(value, F.length(named) + 1, F.length(value))
    digest = F.repeat(_digest(key, F.lit("secret"), rest), F.ceil(F.length(rest) / 64).cast("int"))
    return F.concat(named, F.substring(F.when(named == "AKIA", F.upper(digest)).otherwise(digest), F.lit(1), F.length(rest)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match; a value that fails validation stays as it is."""
    is_a = lambda form: value.rlike(f"^(?:{form})$")
    return (
        F.when(is_a(EMAIL), _email(value, key))
        .when(is_a(SECRET), _secret(value, key))
        .when(is_a(IPV4), _ipv4(value, key))
        .when(is_a(ISO_DATE), _date("yyyy-MM-dd")(value, key))
        .when(is_a(DAY_FIRST), _date("d.M.yyyy")(value, key))
        .when(is_a(MONTH_FIRST), _date("M/d/yyyy")(value, key))
        .when(is_a(SSN), _ssn(value, key))
        .when(is_a(CARD) & F.call_function("luhn_check", _digits(value)), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col``; rows and all other columns stay as they are.

    A NULL text stays NULL, an empty one empty.  Rows may repeat and need no id.
    """
    text = F.col(f"`{text_col}`")

    def rebuilt(pattern: Column) -> Column:
        found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
        new = F.transform(found, lambda v: pseudonym(v, key))
        return _let(between, lambda b: F.concat(b[0], F.array_join(F.zip_with(new, F.slice(b, 2, F.size(b) - 1), lambda x, y: F.concat(x, y)), "")))

    return docs.withColumn(text_col, F.when(text.rlike(MAYBE), _let(_any(_cards(text)), rebuilt)).otherwise(text))


def session_key() -> str:
    """The key of this deployment: environment variable PSEUDONYM_KEY on the driver.

    The fallback is public and good for trials only.
    """
    return os.environ.get("PSEUDONYM_KEY", "trial key, not secret")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and rewritten ``text`` of a folder's whole ``documents``."""
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet"), session_key()).select("doc_id", "text")
