"""Format-preserving pseudonyms for personal data in text.

Phone, card, bank-account (IBAN) and social-security numbers, IP addresses,
dates and the local parts of e-mail addresses are found by pattern and checked
for validity.  Each
value is then replaced by another valid value of the same format.  A keyed
Feistel network over the value's digits chooses it, so the replacement is a
permutation: equal values get equal pseudonyms in every document, different
values never share one, and whoever has the key can reverse it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.llm.expressions import let

ROUNDS = 10
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]{1,4}"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
#: Patterns of the values, each starting and ending where no longer number or name goes on.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![0-9A-Za-z(+.-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
    "ssn": r"(?<![0-9A-Za-z.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
    "ipv4": r"(?<![0-9A-Za-z.-])" + _OCTET + r"(?:\." + _OCTET + r"){3}(?![0-9A-Za-z]|[.-][0-9])",
    "date": r"(?<![0-9A-Za-z.-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?:(?=[Tt][0-9])|(?![0-9A-Za-z]|[.-][0-9]))",
    "slashed date": r"(?<![0-9A-Za-z./-])" + _DAY + "/" + _DAY + r"/(?:19|20)[0-9]{2}(?![0-9A-Za-z/]|[.-][0-9])",
    "plain phone": r"(?<![0-9A-Za-z(+./=#_-])(?:\+1)?[2-9][0-9]{2}[2-9][0-9]{6}(?![0-9A-Za-z_]|[.-][0-9])",
    "foreign phone": r"(?<![0-9A-Za-z+.-])\+[2-9](?:[ .-]?\(?[0-9]\)?){7,14}(?![0-9A-Za-z]|[.-][0-9])",
    "iban": r"(?<![0-9A-Za-z.-])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: ?[0-9][A-Z0-9]{0,2})?(?![0-9A-Za-z])",
    # Shortened addresses must begin like those in use, as "::" also stands in program code.
    "ipv6": f"(?<![0-9A-Za-z:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?:[23][0-9A-Fa-f]{{3}}|[Ff][C-Ec-e][0-9A-Fa-f]{{2}})(?::{_HEX}){{0,5}}::"
            f"(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![0-9A-Za-z:])",
}
ANY = "|".join(PATTERNS.values())
#: Other numbers may stand right before and after a card number, but a year before it isn't part of it.
_CARD_START = r"(?:(?<![0-9A-Za-z.-])|(?<=[0-9]-))"
_CARD_END = r"(?![0-9A-Za-z]|\.[0-9])"
_NO_YEAR = r"(?!(?:19|20)[0-9]{2}[ -](?:[0-9][ -]?){12}[0-9])"
#: What may be a card number: 13 to 19 digits grouped in any way, ...
DIGIT_RUN = _CARD_START + _NO_YEAR + r"((?:[0-9][ -]?){12,18}[0-9])" + _CARD_END
#: ... and from the start of every group of digits, one to five groups of which all but the last have four digits or more.
GROUPED = [_CARD_START + _NO_YEAR + r"(?=(" + r"[0-9]{4,19}+[ -]" * (n - 1) + r"[0-9]{1,19}+)" + _CARD_END + ")" for n in range(5, 0, -1)]
#: Dates from 1900-01-01 to 2099-12-31 are 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)
DIGITS = "0123456789"


def permute(values: Column, radices: Column, key: str, kind: str) -> Column:
    """Permute an array of numbers, each below its radix, by an alternating Feistel network.

    In every round one half is shifted by a keyed hash of the other half and
    of all radices, so the network is a bijection for each list of radices.
    Lists of up to 64 numbers use a separate part of the hash for every number.
    """
    half = F.ceil(F.size(values) / 2).cast("int")

    def shifted(side: Column, other: Column, limits: Column, turn: Column) -> Column:
        noise = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), F.array_join(radices.cast("array<string>"), ","),
                                   F.array_join(other.cast("array<string>"), ",")), 512)
        return F.transform(side, lambda v, i: ((v + F.conv(F.substring(noise, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int"))
                                               % F.get(limits, i)).cast("int"))

    left, right = F.slice(values, F.lit(1), half), F.slice(values, half + 1, F.size(values))
    left_limits, right_limits = F.slice(radices, F.lit(1), half), F.slice(radices, half + 1, F.size(radices))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")),
        lambda a, turn: F.when(turn % 2 == 1, F.struct(shifted(a["l"], a["r"], left_limits, turn).alias("l"), a["r"].alias("r")))
        .otherwise(F.struct(a["l"].alias("l"), shifted(a["r"], a["l"], right_limits, turn).alias("r"))),
        lambda a: F.concat(a["l"], a["r"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _numbers(digits: Column) -> Column:
    return F.split(digits, "").cast("array<int>")


def _joined(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), "")


def _put_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, punctuation as it was."""
    return let(digits, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(new, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), ""))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of the digits before a check digit."""
    return F.aggregate(F.transform(F.reverse(_numbers(digits)), lambda d, i: F.when(i % 2 == 1, d).otherwise(
        F.when(d > 4, 2 * d - 9).otherwise(2 * d))), F.lit(0), lambda a, d: a + d)


def is_card(digits: Column) -> Column:
    return (F.pmod(-_luhn_sum(F.substring(digits, F.lit(1), F.length(digits) - 1)), F.lit(10))
            == F.substring(digits, -1, 1).cast("int"))


def _patterns(text: Column) -> Column:
    """One pattern for all values in ``text``, with the valid card numbers in it spelled out, longer ones first.

    Digits of a date or another such value aren't part of a card number.
    """
    candidates = lambda rest: F.flatten(F.array(*[F.regexp_extract_all(rest, F.lit(p), F.lit(1)) for p in (DIGIT_RUN, *GROUPED)]))
    found = let(F.regexp_replace(text, ANY, "\n"), candidates)
    cards = F.array_distinct(F.filter(found, lambda c: let(_digits(c), lambda d: F.length(d).between(13, 19) & is_card(d))))
    return F.when(text.rlike("[0-9](?:[ -]?[0-9]){12}"), let(cards, lambda c: F.when(F.size(c) > 0, F.concat(
        F.lit(f"{ANY}|{_CARD_START}(?:"), F.array_join(c, "|"), F.lit(f"){_CARD_END}"))).otherwise(F.lit(ANY)))).otherwise(F.lit(ANY))


def _card(value: Column, key: str) -> Column:
    def new(digits: Column) -> Column:
        numbers = _numbers(F.substring(digits, F.lit(1), F.length(digits) - 1))
        payload = _joined(permute(numbers, F.transform(numbers, lambda _: F.lit(10)), key, "card"))
        return F.when(is_card(digits), let(payload, lambda p: F.concat(p, F.pmod(-_luhn_sum(p), F.lit(10)).cast("string")))).otherwise(digits)
    return _put_digits(value, let(_digits(value), new))


def _phone(value: Column, key: str) -> Column:
    # Area codes and exchanges in use start with 2 to 9; 0 and 1 change among themselves, so that numbers in use stay such.
    first = lambda i: i.isin(0, 3)
    radix = lambda d, i: F.when(~first(i), 10).when(d < 2, 2).otherwise(8)
    least = lambda d, i: F.when(first(i) & (d >= 2), 2).otherwise(0)

    def permuted(numbers: Column) -> Column:
        new = permute(F.transform(numbers, lambda d, i: d - least(d, i)), F.transform(numbers, radix), key, "phone")
        return _joined(let(new, lambda n: F.transform(numbers, lambda d, i: F.get(n, i) + least(d, i))))

    def new(digits: Column) -> Column:
        return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), let(_numbers(F.substring(digits, -10, 10)), permuted))
    return _put_digits(value, let(_digits(value), new))


def _ssn(value: Column, key: str) -> Column:
    # Areas are 001 to 899 without 666, groups 01 to 99, serial numbers 0001 to 9999.
    parts = F.split(value, "-").cast("array<int>")
    area = F.get(parts, F.lit(0))
    numbers = F.array(area - F.when(area > 666, 2).otherwise(1), F.get(parts, F.lit(1)) - 1, F.get(parts, F.lit(2)) - 1)
    return let(permute(numbers, F.array(F.lit(898), F.lit(99), F.lit(9999)), key, "ssn"), lambda n: F.concat_ws(
        "-", F.lpad((n[0] + F.when(n[0] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((n[1] + 1).cast("string"), 2, "0"), F.lpad((n[2] + 1).cast("string"), 4, "0")))


def _ipv4(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array(*[F.lit(256)] * 4), key, "ipv4").cast("array<string>"), ".")


def _ipv6(value: Column, key: str) -> Column:
    # Written out in full, so that an address gets one pseudonym however it was shortened.
    groups = lambda part: F.filter(F.split(part, ":"), lambda g: g != "")
    head, tail = groups(F.substring_index(value, "::", 1)), F.when(value.contains("::"), groups(F.substring_index(value, "::", -1))).otherwise(F.array())
    every = let(F.struct(head.alias("h"), tail.alias("t")), lambda p: F.concat(
        p["h"], F.array_repeat(F.lit("0"), 8 - F.size(p["h"]) - F.size(p["t"])), p["t"]))
    numbers = F.transform(every, lambda g: F.conv(g, 16, 10).cast("int"))
    return let(numbers, lambda n: F.when(F.size(n) == 8, F.array_join(F.transform(
        permute(n, F.array(*[F.lit(65536)] * 8), key, "ipv6"), lambda g: F.lower(F.hex(g))), ":")).otherwise(value))


def _moved(day: Column, key: str) -> Column:
    """Another day for a number of days since ``FIRST_DAY``."""
    major, minor = DAY_PARTS
    return let(permute(F.array(F.floor(day / minor).cast("int"), day % minor), F.array(F.lit(major), F.lit(minor)), key, "date"),
               lambda n: n[0] * minor + n[1])


def _day(date: Column) -> Column:
    return F.datediff(date.try_cast("date"), F.lit(FIRST_DAY).cast("date"))


def _date_of(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day)


def _date(value: Column, key: str) -> Column:
    return let(_day(value), lambda day: F.when(day.isNull(), value).otherwise(_date_of(_moved(day, key)).cast("string")))


def _slashed_date(value: Column, key: str) -> Column:
    """A date with the month first or, if that is no month, the day first.

    Such a day-first date moves on until it is one again, so that no
    month-first date can get the same pseudonym.
    """
    parts = F.split(value, "/")
    day_first = parts[0].cast("int") > 12
    iso = F.when(day_first, F.concat_ws("-", parts[2], parts[1], parts[0])).otherwise(F.concat_ws("-", parts[2], parts[0], parts[1]))
    late = lambda day: F.dayofmonth(_date_of(day)) > 12
    walked = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(64)), _moved(day, key), lambda d, _: F.when(late(d), d).otherwise(_moved(d, key)))
    new = lambda day: F.when(day_first, walked(day)).otherwise(_moved(day, key))
    padded = F.length(value) == 10
    written = lambda date: (F.when(day_first & padded, F.date_format(date, "dd/MM/yyyy")).when(day_first, F.date_format(date, "d/M/yyyy"))
                            .when(padded, F.date_format(date, "MM/dd/yyyy")).otherwise(F.date_format(date, "M/d/yyyy")))
    return let(_day(iso), lambda day: F.when(day.isNull(), value).otherwise(let(_date_of(new(day)), written)))


def _foreign_phone(value: Column, key: str) -> Column:
    # Country codes have up to three digits.
    def new(digits: Column) -> Column:
        numbers = _numbers(F.substring(digits, F.lit(4), F.length(digits)))
        return F.concat(F.substring(digits, 1, 3), _joined(permute(numbers, F.transform(numbers, lambda _: F.lit(10)), key, "foreign phone")))
    return _put_digits(value, let(_digits(value), new))


def _mod97(account: Column) -> Column:
    """Remainder by 97 of a text in which the letters A to Z stand for 10 to 35."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda a, c: F.when(c.rlike("[0-9]"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: str) -> Column:
    """Another valid account number of the same country with the same letters.

    What only looks like one may hold a card number.
    """
    account = F.regexp_replace(value, " ", "")
    country, rest = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account))

    def new(digits: Column) -> Column:
        numbers = _numbers(digits)
        return let(_joined(permute(numbers, F.transform(numbers, lambda _: F.lit(10)), key, "iban")), lambda d: F.concat(
            F.lpad((98 - _mod97(F.concat(_put_digits(rest, d), country, F.lit("00")))).cast("string"), 2, "0"), d))
    inner = F.substring(value, F.lit(5), F.length(value))
    return (F.when(_mod97(F.concat(rest, country, F.substring(account, 3, 2))) == 1, _put_digits(value, let(_digits(rest), new)))
            .when(F.length(_digits(inner)) >= 13, F.concat(F.substring(value, 1, 4), _card(inner, key))).otherwise(value))


def _email(value: Column, key: str) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    local = F.substring_index(value, "@", 1)
    # Letters and digits change within their kind; dots and other signs are alphabets of one.
    alphabet = lambda c: F.when(c.rlike("[0-9]"), DIGITS).when(c.rlike("[a-z]"), letters).when(c.rlike("[A-Z]"), letters.upper()).otherwise(c)
    new = let(F.split(local, ""), lambda chars: let(F.transform(chars, alphabet), lambda sets: F.array_join(F.zip_with(
        permute(F.zip_with(chars, sets, lambda c, s: F.position(c, s) - 1), F.transform(sets, F.length), key, "email"),
        sets, lambda v, s: F.substring(s, v + 1, F.lit(1))), "")))
    return F.concat(new, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found in a text; an invalid card number or date stays as it is."""
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(value, key))
            .when(value.contains("/"), _slashed_date(value, key))
            .when(value.contains(":"), _ipv6(value, key))
            .when(value.rlike("^[A-Z]{2}"), _iban(value, key))
            .when(value.rlike("^[+][2-9]"), _foreign_phone(value, key))
            .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), _ssn(value, key))
            .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), _ipv4(value, key))
            .when(F.length(_digits(value)) >= 13, _card(value, key))
            .otherwise(_phone(value, key)))


def secret_key() -> str:
    """The key in the environment variable ``PSEUDONYM_KEY``; without it, a new random one that nobody can look up."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms under ``key``.

    All other columns stay as they are, whatever their names, and so do texts
    without personal data.  Null and empty texts stay null and empty.
    """
    text = F.col("text")
    parts = lambda pattern: F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    replaced = let(let(_patterns(text), parts), lambda p: F.when(F.size(p["found"]) == 0, text).otherwise(
        F.array_join(F.zip_with(p["between"], p["found"], lambda a, v: F.concat(a, F.when(v.isNull(), "").otherwise(pseudonym(v, key)))), "")))
    # Every value holds a digit or an at sign.
    return docs.withColumn("text", F.when(text.rlike("[0-9@]"), replaced).otherwise(text))
