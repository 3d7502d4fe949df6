"""Format-preserving pseudonyms for personal numbers, dates, addresses and keys in texts.

A value is permuted within its own format by a keyed Feistel network, so the
same value gets the same pseudonym in every document, two values never share
one, and nothing has to be stored or looked up.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import unused
from tillroll.plans.common import load

ROUNDS = 8
DIGITS = "0123456789"
#: Characters that are exchanged among themselves; all others keep their place.
TEXT_RINGS = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")

# Possessive runs and a look-behind keep each test linear in the length of a word.  A domain has at most
# 127 labels; they may be given back, since the last dot can be the end of a sentence.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){0,125}\.\p{L}{2,}+"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: Country code and a trunk zero in brackets.  A code has three digits unless one of the shorter codes begins it.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
_NEXT = r"(?:[ .()/-]{0,2}\d)"
PHONE = "(?:" + "|".join((
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    # International, grouped in any way or not at all.  Where a country's numbers have one length, a number that follows is not taken in.
    rf"(?<![\d+])(?=\+(?:1|7|44|9[0-2])){COUNTRY}{_NEXT}{{10}}",
    rf"(?<![\d+])(?=\+(?:27|3[134]|4[18]|61|351|380)){COUNTRY}{_NEXT}{{9}}",
    rf"(?<![\d+])(?=\+[2-9]){COUNTRY}{_NEXT}{{6,12}}",
    # Area code in brackets, but not years: "(1999) 2000-2001".
    r"(?<![\d+])\((?!(?:19|20)\d\d\))\d{2,5}\)[ .-]?(?!(?:19|20)\d\d[ .-](?:19|20)\d\d)\d{3,5}[ .-]?\d{4}",
    # National with a leading zero, in groups or in pairs.
    r"(?<![\p{L}\p{N}.,/_=+-])0\d{1,3}[ .-]\d{3,4}[ .-]\d{4}",
    r"(?<![\p{L}\p{N}.,/_=+-])(?<!\d[ ])0[1-9](?:[ .-]\d{2}){4}(?![ .-]\d)",
    # Ten digits in a row whose area and exchange codes can exist in North America.
    r"(?<![\p{L}\p{N}.,/_=+-])[2-9]\d{2}[2-9]\d{6}(?![\p{L}_]|[.,/-]\d)",
)) + r")(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-]|\.\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
HEX_KEY = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])"
#: Length of an account number (IBAN) by country code.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IBAN = r"(?<![\p{L}\p{N}])(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()
) + r")(?![\p{L}\p{N}])"
_GROUP = "[0-9a-fA-F]{1,4}"
#: The first group of public, private and link-local IPv6 addresses.
_NETWORK = "(?:[23][0-9a-fA-F]{3}|[fF][c-eC-E][0-9a-fA-F]{2})"
IPV6 = (
    rf"(?<![\p{{L}}\p{{N}}:.]){_NETWORK}(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,6}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)"
    r"(?![\p{L}\p{N}:]|\.\d)"
)
#: How the access keys of widely used services begin.
KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|xox[abeprs]-|[rs]k_(?:live|test)_)"
ACCESS_KEY = rf"(?<![\p{{L}}\p{{N}}_-]){KEY_PREFIX}[A-Za-z0-9_-]{{16,250}}(?![\p{{L}}\p{{N}}_-])"
#: Some keys hold no 0, 1, 8 or 9, so these digits are exchanged apart from the others.
KEY_RINGS = ("234567", "0189", *TEXT_RINGS[1:3])
ANY_VALUE = "|".join((EMAIL, IBAN, IPV6, ACCESS_KEY, HEX_KEY, DATE, IP, SOCIAL, PHONE, CARD))


def _keystream(key: str, kind: str, turn: Column, other: Column) -> Column:
    """128 hexadecimal digits that depend on the secret, the format, the round and the other half."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string")), 512)


def _number(stream: Column) -> Column:
    return F.conv(F.substring(stream, 1, 12), 16, 10).cast("long")


def permute_pair(a: Column, b: Column, size_a: Column | int, size_b: Column | int, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs ``(a, b)`` with ``0 <= a < size_a`` and ``0 <= b < size_b``; a struct ``(a, b)``."""

    def turn(s: Column, r: Column) -> Column:
        odd = r % 2 == 1
        stream = _number(_keystream(key, kind, r, F.when(odd, s["b"]).otherwise(s["a"])))
        return F.struct(
            F.when(odd, F.pmod(s["a"] + stream, size_a)).otherwise(s["a"]).alias("a"),
            F.when(odd, s["b"]).otherwise(F.pmod(s["b"] + stream, size_b)).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(1, ROUNDS + 1))), start, turn)


def permute_characters(value: Column, key: str, kind: str, rings: tuple[str, ...] = TEXT_RINGS) -> Column:
    """Keyed permutation of strings that moves each character within its ring and leaves all others alone."""

    def shifted(half: Column, stream: Column) -> Column:
        def move(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(stream, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            moved = c
            for ring in rings:
                at = F.instr(F.lit(ring), c)
                moved = F.when(at > 0, F.substr(F.lit(ring), (at - 1 + by) % len(ring) + 1, F.lit(1))).otherwise(moved)
            return moved

        return F.array_join(F.transform(F.split(half, ""), move), "")

    def turn(s: Column, r: Column) -> Column:
        odd = r % 2 == 1
        return F.struct(
            F.when(odd, shifted(s["a"], _keystream(key, kind, r, s["b"]))).otherwise(s["a"]).alias("a"),
            F.when(odd, s["b"]).otherwise(shifted(s["b"], _keystream(key, kind, r, s["a"]))).alias("b"),
        )

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    mixed = F.aggregate(F.array(*map(F.lit, range(1, ROUNDS + 1))), start, turn, lambda s: F.concat(s["a"], s["b"]))
    return mixed


def _luhn_sum(digits: Column, doubled_from: int) -> Column:
    """Luhn sum of a digit string; counted from its end, every second digit from ``doubled_from`` (0 or 1) is doubled."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == doubled_from, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")),
    )
    return F.aggregate(each, F.lit(0), lambda s, x: s + x)


def _card(value: Column, key: str) -> Column:
    """Card number with the same first digit and spacing and a valid check digit; NULL if the check digit is wrong."""
    digits = F.regexp_replace(value, r"\D", "")
    inner = permute_characters(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card", (DIGITS,))
    new = F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner)
    check = F.pmod(-_luhn_sum(new, 0), F.lit(10)).cast("string")
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _with_digits(value, F.concat(new, check)))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    so_far = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(digits, so_far(i), F.lit(1))).otherwise(c)), ""
    )


def _phone(value: Column, key: str) -> Column:
    """Another phone number with the same country code and layout.

    Area and exchange codes that start with 2 to 9 still do, as some countries
    ask; a 0 or 1 there stays, and after a leading 0 comes no other 0.
    """
    country = F.regexp_extract(value, f"^({COUNTRY})?", 1)
    rest = F.substr(value, F.length(country) + 1)
    digits = F.regexp_replace(rest, r"\D", "")
    # Letters stand for the digits that have rings of their own.
    codes = lambda c: F.translate(c, "0123456789", "xyABCDEFGH")
    second = F.substr(digits, F.lit(2), F.lit(1))
    marked = F.concat(
        codes(F.substr(digits, F.lit(1), F.lit(1))),
        F.when(digits.startswith("0"), F.translate(second, "0123456789", "zabcdefghi")).otherwise(second),
        F.substr(digits, F.lit(3), F.lit(1)),
        codes(F.substr(digits, F.lit(4), F.lit(1))),
        F.substr(digits, F.lit(5)),
    )
    new = permute_characters(marked, key, "phone", (DIGITS, "ABCDEFGH", "abcdefghi"))
    return F.concat(country, _with_digits(rest, F.translate(new, "xyABCDEFGHzabcdefghi", "01234567890123456789")))


def _social(value: Column, key: str) -> Column:
    """Another valid social-security number; NULL if a part is one that is never given out."""
    area, group, serial = (F.substring(value, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    # Areas run from 1 to 899 without 666, groups from 1 to 99 and serial numbers from 1 to 9999.
    new = permute_pair(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "social")
    text = F.aggregate(
        F.array(new), F.lit(""),
        lambda _, s: F.format_string(
            "%03d-%02d-%04d", s["a"] + F.when(s["a"] >= 665, 2).otherwise(1), F.floor(s["b"] / 9999) + 1, s["b"] % 9999 + 1
        ),
    )
    return F.when(~value.rlike("^(000|666|9)|-00-|-0000$"), text)


def _iban_rest(account: Column, country_and_check: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters moved to the end and letters as 10 to 35."""
    return F.aggregate(
        F.split(F.concat(account, country_and_check), ""), F.lit(0),
        lambda s, c: F.when(c.rlike("[0-9]"), (s * 10 + c.cast("int")) % 97).otherwise((s * 100 + F.ascii(c) - 55) % 97),
    )


def _iban(value: Column, key: str) -> Column:
    """Another account number of the same country and spacing with valid check digits; NULL if they are wrong."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, check, account = F.substring(plain, 1, 2), F.substring(plain, 3, 2), F.substr(plain, F.lit(5))
    new = permute_characters(account, key, "iban", (DIGITS, TEXT_RINGS[2]))
    new_check = F.lpad((98 - _iban_rest(new, F.concat(country, F.lit("00")))).cast("string"), 2, "0")
    spaced = F.aggregate(
        F.split(value, ""), F.struct(F.lit("").alias("text"), F.concat(country, new_check, new).alias("left")),
        lambda s, c: F.struct(
            F.concat(s["text"], F.when(c == " ", c).otherwise(F.substring(s["left"], 1, 1))).alias("text"),
            F.when(c == " ", s["left"]).otherwise(F.substr(s["left"], F.lit(2))).alias("left"),
        ),
        lambda s: s["text"],
    )
    return F.when(check.between("02", "98") & (_iban_rest(account, F.concat(country, check)) == 1), spaced)


def _ipv6(value: Column, key: str) -> Column:
    """Another IPv6 address with the same first group, written in full; NULL if it has too many groups.

    All ways to write an address give the same pseudonym.
    """
    digits = lambda part: F.array_join(F.transform(F.filter(F.split(part, ":"), lambda g: g != ""), lambda g: F.lpad(g, 4, "0")), "")
    lower = F.lower(value)
    short = F.contains(value, F.lit("::"))
    left = digits(F.substring_index(lower, "::", 1))
    right = F.when(short, digits(F.substring_index(lower, "::", -1))).otherwise("")
    full = F.concat(left, F.repeat(F.lit("0"), 32 - F.length(left) - F.length(right)), right)
    new = F.concat(F.substring(full, 1, 4), permute_characters(F.substr(full, F.lit(5)), key, "ipv6", ("0123456789abcdef",)))
    return F.when(F.length(full) == 32, F.regexp_replace(new, "(.{4})(?=.)", "$1:"))


def _ip(value: Column, key: str) -> Column:
    """Another IPv4 address; NULL if a part exceeds 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    new = permute_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key, "ip")
    text = F.aggregate(
        F.array(new), F.lit(""),
        lambda _, s: F.concat_ws(".", F.floor(s["a"] / 256).cast("string"), (s["a"] % 256).cast("string"), F.floor(s["b"] / 256).cast("string"), (s["b"] % 256).cast("string")),
    )
    return F.when(F.forall(parts, lambda p: p < 256), text)


def _date(value: Column, key: str) -> Column:
    """Another day of the same century in the same notation; NULL if the day does not exist.

    Notations with the day first are also read with the month first where only that gives a date.
    """
    notations = (r"yyyy-MM-dd", r"dd/MM/yyyy", r"MM/dd/yyyy", r"dd.MM.yyyy")

    def other_day(form: str) -> Column:
        day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
        century = F.floor(F.year(day) / 100)
        first = F.make_date((century * 100).cast("int"), F.lit(1), F.lit(1))
        # A century has 36,524 = 92 x 397 days, or 36,525 = 75 x 487.
        long = century % 4 == 0
        rows, columns = F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397)
        n = F.date_diff(day, first)
        new = permute_pair(F.floor(n / columns), n % columns, rows, columns, key, "date")
        return F.aggregate(F.array(new), F.lit(""), lambda _, s: F.date_format(F.date_add(first, (s["a"] * columns + s["b"]).cast("int")), form))

    return F.coalesce(*[other_day(form) for form in notations])


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one recognised value, or NULL if it is not valid in its format."""

    def is_(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    local = F.substring_index(value, "@", 1)
    email = F.concat(permute_characters(local, key, "email"), F.lit("@"), F.substring_index(value, "@", -1))
    lower, upper = ("0123456789abcdef",), ("0123456789ABCDEF",)
    hex_key = F.when(value.rlike("[a-f]"), permute_characters(value, key, "hex", lower)).otherwise(permute_characters(value, key, "hex", upper))
    prefix = F.regexp_extract(value, f"^{KEY_PREFIX}", 0)
    access_key = F.concat(prefix, permute_characters(F.substr(value, F.length(prefix) + 1), key, "access", KEY_RINGS))
    rules: list[tuple[Column, Column]] = [
        (value.contains("@"), email), (is_(IBAN), _iban(value, key)), (is_(IPV6), _ipv6(value, key)), (is_(ACCESS_KEY), access_key),
        (is_(HEX_KEY), hex_key), (is_(DATE), _date(value, key)), (is_(IP), _ip(value, key)),
        (is_(SOCIAL), _social(value, key)), (is_(PHONE), _phone(value, key)), (is_(CARD), _card(value, key)),
    ]
    return reduce(lambda rest, rule: F.when(rule[0], rule[1]).otherwise(rest), reversed(rules), F.lit(None).cast("string"))


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace every valid e-mail and IP address, phone, card, account and social-security number, date and access key in ``text``.

    Values that only look the part (a wrong check digit, a 31 February) stay,
    as does all other text; NULL stays NULL.  ``count`` names an optional
    column with the number of replaced values.  Rows are handled on their own:
    nothing is shuffled or looked up.
    """
    some = F.col(text).rlike(f"[0-9@]|{KEY_PREFIX}")
    found = F.when(some, F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0)))
    old = unused(docs, "found")
    new = unused(docs, "pseudonyms")
    changed = docs.withColumn(old, found).withColumn(new, F.transform(old, lambda v: F.coalesce(pseudonym(v, key), v)))
    joined = F.array_join(F.zip_with(F.split(text, ANY_VALUE, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    new_text = F.when(F.size(new) > 0, joined).otherwise(F.col(text))
    if count:
        differ = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda changed: changed))
        changed = changed.withColumn(count, F.greatest(differ, F.lit(0)))
    return changed.withColumn(text, new_text).drop(old, new)


def secret_key(spark: SparkSession) -> str:
    """The key of the permutation, from the setting ``spark.tillroll.pseudonym.key``; keep it secret and unchanged.

    Without that setting the session gets a random key, so its pseudonyms are
    linked among themselves but not with those of other sessions.
    """
    setting = "spark.tillroll.pseudonym.key"
    if not spark.conf.get(setting, ""):
        spark.conf.set(setting, secrets.token_hex(32))
    return spark.conf.get(setting)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms, and their number."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, secret_key(spark), count="replaced")
