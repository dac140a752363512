"""Format-preserving pseudonyms for personal data and credentials in texts.

A value is recognised by its pattern and checked (check digits, number ranges,
calendar).  It is then read as one number below the count of all values of its
format, moved by a keyed permutation of those numbers, and written back in the
same format and length.  The permutation is a Feistel network, so under one key
equal values get equal pseudonyms in every document, different values stay
different, and only the holder of the key can turn them back.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b, shake_256
from ipaddress import IPv6Address
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kforge.session import ship_package

ROUNDS = 8
KEY_SETTING = "kforge.pseudonyms.key"
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

#: First and last character of each kind of letters and digits that are moved among themselves.
LETTERS = ("09", "az", "AZ", "ßö", "øÿ", "ÀÖ", "ØÞ", "αω", "ΑΡ", "ая", "АЯ", "一龥")
#: Characters that are moved as one number; longer values are moved piece by piece.
LONGEST_NUMBER = 1000

#: Names of each month in English, German, French and Spanish, and short forms.
MONTHS = (
    "January Januar janvier enero Jan", "February Februar février febrero Feb", "March März mars marzo Mar",
    "April avril abril Apr", "May Mai mayo", "June Juni juin junio Jun", "July Juli juillet julio Jul",
    "August août agosto Aug", "September septembre septiembre Sept Sep", "October Oktober octobre octubre Oct Okt",
    "November novembre noviembre Nov", "December Dezember décembre diciembre Dec Dez",
)


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """Keyed permutation of the numbers below ``size``; ``back`` undoes it."""
    left = isqrt(size - 1) + 1
    right = -(-size // left)
    width = (max(left, right).bit_length() + 7) // 8 + 8

    def mix(step: int, half: int) -> int:
        block = f"{size}:{step}:{half}".encode()
        if width > 64:
            return int.from_bytes(shake_256(key + block).digest(width), "big")
        return int.from_bytes(blake2b(block, key=key, digest_size=width).digest(), "big")

    while True:
        a, b = divmod(value, right)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            shift = mix(step, a if step % 2 else b) * (-1 if back else 1)
            if step % 2:
                b = (b + shift) % right
            else:
                a = (a + shift) % left
        value = a * right + b
        if value < size:
            return value


def _permute_fields(values: list[int], sizes: list[int], key: bytes, back: bool) -> list[int]:
    """Permute a tuple of numbers, each below its size, as one number."""
    number = 0
    for value, size in zip(values, sizes):
        number = number * size + value
    number = permute(number, prod(sizes), key, back)
    fields = []
    for size in reversed(sizes):
        number, field = divmod(number, size)
        fields.append(field)
    return fields[::-1]


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(
        sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return str(-total % 10)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def card_number(match: re.Match, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    size = 10 ** (len(digits) - 2)
    while True:
        moved = permute(int(digits[1:-1]), size, key, back)
        digits = f"{digits[0]}{moved:0{len(digits) - 2}}"
        digits += luhn_digit(digits)
        if len(set(digits)) > 1:
            return _refill(match[0], digits)


def phone_number(match: re.Match, key: bytes, back: bool) -> str:
    numbers = [int(match["area"]), int(match["exchange"]) - 200, int(match["line"])]
    area, exchange, line = _permute_fields(numbers, [1000, 800, 10_000], key, back)
    start = match.start("area") - match.start()
    return match[0][:start] + _refill(match[0][start:], f"{area:03}{exchange + 200}{line:04}")


def international_number(match: re.Match, key: bytes, back: bool) -> str:
    """Move the digits after the country code."""
    digits = re.sub(r"\D", "", match["number"])
    moved = permute(int(digits), 10 ** len(digits), key, back)
    start = match.start("number") - match.start()
    return match[0][:start] + _refill(match["number"], f"{moved:0{len(digits)}}")


def bank_check_digits(country: str, account: str) -> str:
    """The two digits that complete an IBAN."""
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def bank_account(match: re.Match, key: bytes, back: bool) -> str | None:
    country, check, account = match[0][:2], match[0][2:4], match[0][4:]
    if bank_check_digits(country, account.replace(" ", "")) != check:
        return None
    account = _moved_characters(account, key, back)
    return country + bank_check_digits(country, account.replace(" ", "")) + account


def social_security_number(match: re.Match, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, match[0].split("-"))
    areas = [n for n in range(1, 900) if n != 666]
    if area not in areas or not group or not serial:
        return None
    numbers = [areas.index(area), group - 1, serial - 1]
    area, group, serial = _permute_fields(numbers, [len(areas), 99, 9999], key, back)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def network_address(match: re.Match, key: bytes, back: bool) -> str | None:
    parts = match[0].split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    lows = [(0, 10, 100)[len(p) - 1] for p in parts]
    sizes = [(10, 90, 156)[len(p) - 1] for p in parts]
    moved = _permute_fields([int(p) - low for p, low in zip(parts, lows)], sizes, key, back)
    return ".".join(str(value + low) for value, low in zip(moved, lows))


def _moved_day(day: date, fits: Callable[[date], bool], key: bytes, back: bool) -> date:
    """Move a day among those that ``fits`` accepts; it must accept ``day`` itself."""
    while True:
        moved = permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, back)
        day = FIRST_DAY + timedelta(days=moved)
        if fits(day):
            return day


def calendar_date(match: re.Match, key: bytes, back: bool) -> str | None:
    """Move a date; one that can only be read with its month first stays such a date.

    A day or month of one digit keeps one digit.
    """
    if match["year"] is not None:
        readings = ["ymd"]
        fields = [{"y": match["year"], "m": match["month"], "d": match["day"]}]
    else:
        readings = ["dmy", "mdy"]
        fields = [dict(zip(order, match.group("first", "second", "year2"))) for order in readings]
    for order, field in zip(readings, fields):
        try:
            day = date(int(field["y"]), int(field["m"]), int(field["d"]))
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None

        def fits(moved: date) -> bool:
            short = len(str(moved.day)) <= len(field["d"]) and len(str(moved.month)) <= len(field["m"])
            return short and (order != "mdy" or moved.day > 12)

        day = _moved_day(day, fits, key, back)
        numbers = {"y": day.year, "m": day.month, "d": day.day}
        return _refill(match[0], "".join(f"{numbers[part]:0{len(field[part])}}" for part in order))
    return None


def named_date(match: re.Match, key: bytes, back: bool) -> str | None:
    """Move the day and year of a date with the name of its month, which stays."""
    name, written, year = (match[part] or match[f"{part}2"] for part in ("month", "day", "year"))
    month = next(i for i, names in enumerate(MONTHS, 1) if name.lower() in names.lower().split())
    try:
        day = date(int(year), month, int(written))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = _moved_day(day, lambda d: d.month == month and len(str(d.day)) <= len(written), key, back)
    return _refill(match[0], f"{day.day:0{len(written)}}{day.year}")


def _moved_characters(text: str, key: bytes, back: bool, kinds: tuple[str, ...] = LETTERS) -> str:
    """Move the characters of a text within their kinds, each given by its first and last character."""
    found = [(i, kind) for i, c in enumerate(text) for kind in kinds if kind[0] <= c <= kind[1]]
    out = list(text)
    for at in range(0, len(found), LONGEST_NUMBER):
        piece = found[at : at + LONGEST_NUMBER]
        numbers = [ord(text[i]) - ord(kind[0]) for i, kind in piece]
        sizes = [ord(kind[1]) - ord(kind[0]) + 1 for _, kind in piece]
        for (i, kind), value in zip(piece, _permute_fields(numbers, sizes, key, back)):
            out[i] = chr(ord(kind[0]) + value)
    return "".join(out)


def long_network_address(match: re.Match, key: bytes, back: bool) -> str | None:
    """Move the hexadecimal digits of an IPv6 address; figures stay figures and letters letters."""
    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    return _moved_characters(match[0], key, back, ("09", "af", "AF"))


def characters(match: re.Match, key: bytes, back: bool) -> str:
    """Move the letters and digits of the group ``secret`` within their kinds."""
    start, end = (at - match.start() for at in match.span("secret"))
    return match[0][:start] + _moved_characters(match["secret"], key, back) + match[0][end:]


#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
COUNTRY_CODE = (
    r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d"
)

MONTH = "|".join(" ".join(MONTHS).split())

Rule = tuple[str, re.Pattern, Callable[[re.Match, bytes, bool], "str | None"]]

#: Kind of value, its pattern, and the function that checks and replaces it.
RULES: tuple[Rule, ...] = (
    ("email", re.compile(r"(?<![\w.+-])(?P<secret>[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)*)"
                         r"\.[^\W\d_]{2,}(?![\w-])"), characters),
    ("credential", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<secret>[^-]+)"), characters),
    ("credential", re.compile(r"(?<![\w-])(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|sk-)"
                              r"(?=[A-Za-z_-]*\d)(?P<secret>[A-Za-z0-9_-]{16,})"), characters),
    ("credential", re.compile(r"\bAKIA(?P<secret>[A-Z0-9]{16})\b"), characters),
    ("credential", re.compile(r"\b(?i:password|passwd|secret|token|api_key)\s?[=:]\s?[\"']?"
                              r"(?P<secret>[A-Za-z0-9_\-]{8,})"), characters),
    ("iban", re.compile(rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{IBAN})(?![A-Za-z0-9])", re.ASCII), bank_account),
    ("date", re.compile(r"(?<![\d./-])(?:(?P<year>\d{4})([/-])(?P<month>\d\d?)\2(?P<day>\d\d?)"
                        r"|(?P<first>\d\d?)([./-])(?P<second>\d\d?)\6(?P<year2>\d{4}))(?![\d-]|[./]\d)",
                        re.ASCII), calendar_date),
    ("date", re.compile(rf"\b(?:(?P<month>{MONTH})\.? (?P<day>[0-9]{{1,2}})(?:st|nd|rd|th)?,? (?P<year>[0-9]{{4}})"
                        rf"|(?P<day2>[0-9]{{1,2}})(?:st|nd|rd|th|er|\.)? (?:of |de )?(?P<month2>{MONTH})\.?,? "
                        r"(?:del? )?(?P<year2>[0-9]{4}))\b", re.IGNORECASE), named_date),
    ("long address", re.compile(r"(?<![\w:.])(?=[a-fA-F:]*\d)(?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{0,4}(?![\w:])",
                                re.ASCII), long_network_address),
    ("address", re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", re.ASCII), network_address),
    ("ssn", re.compile(r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", re.ASCII), social_security_number),
    # The digits end before a card number in groups of four.
    ("phone", re.compile(rf"(?<![\w+])\+(?:{COUNTRY_CODE})(?:[ .-]?\(0\))?(?P<number>(?:[ ./-]?(?:\((?!\d\)))?"
                         r"(?!\d{4}([ -])\d{4}\2\d{4}\2\d{4})\d\)?){6,13})(?!\d)", re.ASCII), international_number),
    ("phone", re.compile(r"(?<![\d+])(?:\+?1[ .-]?)?\(?(?P<area>\d{3})\)?[ .-]?(?P<exchange>[2-9]\d\d)"
                         r"[ .-](?P<line>\d{4})(?![\d-])", re.ASCII), phone_number),
    ("phone", re.compile(r"(?<![\w+.,/-])(?<!\d )0[1-9](?P<number>(?:[ .-]\d\d){4})(?!\w|[ .,-]\d)", re.ASCII),
     international_number),
    ("phone", re.compile(r"(?<![\w+.,/-])(?<!\d )\(?0[1-9]\d{1,3}\)?[ /-](?P<number>\d{5,8}|\d{3,4}[ -]\d{3,5})"
                         r"(?!\w|[ .,-]\d)", re.ASCII), international_number),
    ("card", re.compile(r"(?<![\d-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})"
                        r"(?![\d-])", re.ASCII), card_number),
)
#: Kinds that can do without two digits in a row, and what a text with such a value holds.
MARK = {"email": "@", "credential": "", "long address": ":"}
DIGIT_RUN = re.compile(r"\d\d", re.ASCII)


def pseudonymise_text(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with every recognised value replaced, and the number of values.

    What a rule has replaced is hidden from the rules after it, so no value moves twice.
    """
    found: list[tuple[int, str]] = []
    numeric = DIGIT_RUN.search(text) is not None
    left = text
    for kind, pattern, replace in RULES:
        if MARK[kind] not in text if kind in MARK else not numeric:
            continue

        def put(match: re.Match) -> str:
            value = replace(match, key, back)
            if value is None:
                return match[0]
            found.append((match.start(), value))
            return "\0" * len(value)

        left = pattern.sub(put, left)
    parts, at = [], 0
    for start, value in sorted(found):
        parts += [text[at:start], value]
        at = start + len(value)
    return "".join([*parts, text[at:]]), len(found)


def pseudonym_key(spark) -> bytes:
    """The key that the session setting ``kforge.pseudonyms.key`` holds, or a new random one.

    Set it to keep pseudonyms equal between jobs, and keep it secret.
    """
    setting = spark.conf.get(KEY_SETTING, None)
    return blake2b(setting.encode()).digest() if setting else secrets.token_bytes(64)


def pseudonymise(docs: DataFrame, key: bytes, count_column: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; every other column and row stays as it is.

    Texts keep their length.  A null text stays null.  ``count_column`` names a
    column to add, with the number of values replaced in the row; it takes the place
    of a column that already has this name.
    """
    if count_column:
        docs = docs.select([name for name in docs.columns if name.lower() != count_column.lower()])
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [
                (None, 0) if text is None else pseudonymise_text(text, key)
                for text in batch.column(at).to_pylist()
            ]
            columns, names = list(batch.columns), list(batch.schema.names)
            columns[at] = pa.array([text for text, _ in done], pa.string())
            if count_column:
                columns.append(pa.array([n for _, n in done], pa.int64()))
                names.append(count_column)
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType(docs.schema.fields)
    if count_column:
        schema = T.StructType([*docs.schema.fields, T.StructField(count_column, T.LongType())])
    return docs.mapInArrow(replace, schema)
