"""Keyed pseudonyms for personal data that keep each value's format.

Every recognised value is a number in the range of its format: the digits of a phone
number, the day of a date, the address behind an IP. A keyed Feistel network permutes that
range, so equal values get equal pseudonyms in all documents, different values different
ones, and the result still reads as a value of its kind. Whoever holds the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.frames import with_results

ROUNDS = 10
FOUND = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
RESULT = pa.struct([("text", pa.string()), ("found", pa.list_(FOUND))])

#: Characters that stand for each other: digits, then letters without and with accents in both cases.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
ALPHABET_OF = {c: a for a in ALPHABETS for c in a}
#: Country codes of phone numbers that have one or two digits; all others have three.
SHORT_COUNTRY_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
HEX = {c: "0123456789abcdef" for c in "0123456789abcdef"} | {c: "0123456789ABCDEF" for c in "ABCDEF"}
FIRST_DAY = datetime.date(1900, 1, 1)
N_DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days
#: Countries by the length of their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(f"(?:{'|'.join(c.split())})\\d\\d(?: ?[0-9A-Z]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The keyed permutation of the numbers below ``size``, or its inverse.

    A Feistel network permutes the next even power of two; a result beyond the range is
    permuted again until it falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, n_bytes = (1 << half) - 1, half // 8 + 1
    tweak = f"{kind}:{size}:".encode()

    def turn(number: int, part: int) -> int:
        data = tweak + bytes([number]) + part.to_bytes(n_bytes, "big")
        return int.from_bytes(hashlib.shake_256(key + data).digest(n_bytes), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = (right ^ turn(number, left), left) if back else (right, left ^ turn(number, right))
        value = left << half | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``: the next one in a keyed order, so that no value stands for itself."""
    return permute((permute(value, size, key, kind) + 1) % size, size, key, kind, back=True)


@lru_cache(maxsize=100_000)
def _alphabet(c: str) -> str | None:
    """The characters that may stand for ``c``: of other scripts, the letters of its kind in its part of Unicode."""
    if c in ALPHABET_OF or not c.isalpha():
        return ALPHABET_OF.get(c)
    start, kind = ord(c) & ~127, unicodedata.category(c)
    return "".join(x for x in map(chr, range(start, start + 128)) if unicodedata.category(x) == kind and x not in ALPHABET_OF)


def _spelled(text: str, alphabet: Callable[[str], str | None], shift: Callable[[int, int], int]) -> str:
    """Permute all characters that have an alphabet as one number; others stay."""
    value, size = 0, 1
    for c in text:
        if own := alphabet(c):
            value, size = value * len(own) + own.index(c), size * len(own)
    value, out = shift(value, size) if size > 1 else 0, []
    for c in reversed(text):
        if own := alphabet(c):
            value, at = divmod(value, len(own))
            c = own[at]
        out.append(c)
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(x // 10 + x % 10 for x in doubled) % 10)


def _card(text: str, shift) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or _check_digit(digits[:-1]) != digits[-1]:
        return None
    new = _spelled(digits[:-1], _alphabet, shift)
    new = iter(new + _check_digit(new))
    return re.sub(r"\d", lambda _: next(new), text)


def _account(text: str, shift) -> str | None:
    """Keeps the country; the two digits after it check the rest."""

    def check(rest: str) -> str:
        number = "".join(str(int(c, 36)) for c in rest.replace(" ", "") + text[:2])
        return f"{98 - int(number + '00') % 97:02d}"

    if check(text[4:]) != text[2:4]:
        return None
    new = _spelled(text[4:], _alphabet, shift)
    return text[:2] + check(new) + new


def _phone_form(text: str) -> tuple[bool, bool]:
    """Whether a number without its prefix starts with 0, and whether it can be a North American one."""
    digits = re.sub(r"\D", "", text)
    return digits[0] == "0", bool(re.fullmatch(r"[2-9]\d\d[2-9]\d{6}", digits))


def _phone(text: str, shift) -> str | None:
    """Keeps the country code, or the 0 before an area code.

    The rest is permuted until it has the form of the old one, so a number is linked however it is written.
    """
    prefix = re.match(rf"(?:\+|00)(?:{SHORT_COUNTRY_CODES}|\d{{3}})(?:[ .-]?\(0\))?|\(?0(?=[1-9])|", text)[0]
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= (11 + 2 * (prefix == "001") if prefix in ("+1", "001") else 15):
        return None
    old = new = text[len(prefix) :]
    while True:
        new = _spelled(new, _alphabet, shift)
        if _phone_form(new) == _phone_form(old):
            return prefix + new


def _national_phone(text: str, shift) -> str | None:
    return _phone(text, shift) if 9 <= len(re.sub(r"\D", "", text)) <= 12 else None


def _address(text: str, shift) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, shift(int.from_bytes(bytes(parts), "big"), 2**32).to_bytes(4, "big")))


def _long_address(text: str, shift) -> str | None:
    try:
        return str(ipaddress.IPv6Address(shift(int(ipaddress.IPv6Address(text)), 2**128)))
    except ValueError:
        return None


def _social_security(text: str, shift) -> str | None:
    """A US social security number; area, group and serial number are never 0, nor is the area 666 or from 900 on."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    areas = [x for x in range(1, 900) if x != 666]
    value, serial = divmod(shift((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999), 9999)
    return f"{areas[value // 99]:03d}-{value % 99 + 1:02d}-{serial + 1:04d}"


def _day(order: str, numbers: list[int]) -> int | None:
    """The number of the day, if the numbers are a date in this order."""
    try:
        day = (datetime.date(**dict(zip(order.split(), numbers, strict=True))) - FIRST_DAY).days
    except ValueError:
        return None
    return day if 0 <= day < N_DAYS else None


def _date(*orders: str):
    """Dates in the first of the ``orders`` that gives a valid one; their pseudonyms are read in the same order."""

    def date(text: str, shift) -> str | None:
        parts = re.split(r"(\D)", text)
        numbers = [int(x) for x in parts[::2]]
        order = next((o for o in orders if _day(o, numbers) is not None), None)
        if order is None:
            return None
        earlier, day = orders[: orders.index(order)], _day(order, numbers)
        while True:
            day = shift(day, N_DAYS)
            new = FIRST_DAY + datetime.timedelta(day)
            numbers = [getattr(new, k) for k in order.split()]
            if all(_day(o, numbers) is None for o in earlier):
                break
        width = min(map(len, parts[::2]))
        parts[::2] = (f"{x:0{width}d}" for x in numbers)
        return "".join(parts)

    return date


def _mailbox(text: str, shift) -> str | None:
    name, at, host = text.partition("@")
    new = _spelled(name, _alphabet, shift)
    return None if new == name else new + at + host


def _secret(text: str, shift) -> str:
    return _spelled(text, HEX.get, shift)


#: Kind, pattern, and the function that gives a valid value's pseudonym. Earlier kinds win where two overlap.
KINDS = [
    ("email", r"(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mailbox),
    ("iban", rf"(?<![0-9A-Za-z])(?=[A-Z][A-Z]\d\d)(?:{IBAN})(?![0-9A-Za-z])", _account),
    ("secret", r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])", _secret),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    ("ip", r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?=[0-9A-Fa-f]*:[0-9A-Fa-f]*:)[0-9A-Fa-f:]{6,39}(?![\w:]|\.\d)", _long_address),
    ("ssn", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social_security),
    ("date", r"(?<![\d/.-])\d{4}(?:([-/.])\d\d\1\d\d|([-/])\d\d?\2\d\d?)(?![\d/-]|\.\d)", _date("year month day")),
    ("date", r"(?<![\d/.-])\d\d?([-/.])\d\d?\1\d{4}(?![\d/-]|\.\d)", _date("day month year", "month day year")),
    ("card", r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)", _card),
    ("phone", r"(?<![\d+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{2,12})(?:[ .-]?\d{2,5}){0,4}(?!\d)", _phone),
    ("phone", r"(?<![\d+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)", _phone),
    ("phone", r"(?<![\d+])(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)", _phone),
    ("phone", r"(?<![\d+])00[1-9]\d{0,2}(?: ?\(\d{1,4}\)|[ -]\d{2,12})(?:[ .-]?\d{2,5}){0,4}(?!\d)", _phone),
    (
        "phone",
        r"(?<![\d+])(?<!\d[.,])(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ ./-])"
        r"(?:\d\d(?:[ .-]\d\d){2,3}|\d{3}[ .-]\d\d[ .-]\d\d|\d{3,4}[ .-]\d{3,4}|\d{5,8})(?!\d)",
        _national_phone,
    ),
]
PATTERNS = [(kind, re.compile(pattern), to_pseudonym) for kind, pattern, to_pseudonym in KINDS]


def pseudonymise_text(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms for personal values, and each value's kind and place in the old text."""
    if not any(c in text for c in "0123456789@") and not re.search("[0-9a-fA-F]{32}", text):
        return text, []
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern, to_pseudonym in PATTERNS:
        shift = lambda value, size, kind=kind: moved(value, size, key, kind)
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            start, end = match.span()
            # Other numbers may follow a phone number, and its pattern takes them in.
            if kind == "phone":
                end = min((a for a, _, _, _ in found if start < a < end), default=end)
                end = start + len(text[start:end].rstrip(" .-/("))
            if any(end > a and start < b for a, b, _, _ in found):
                continue
            new = to_pseudonym(text[start:end], shift)
            while new is None and kind == "phone" and (shorter := re.match(r".*\d(?=\D+\d+$)", text[start:end])):
                end = start + shorter.end()
                new = to_pseudonym(text[start:end], shift)
            if new is not None:
                found.append((start, end, kind, new))
    found.sort()
    out, at = [], 0
    for start, end, _, new in found:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [(kind, a, b) for a, b, kind, _ in found]


def _pseudonymise(key: bytes):
    def pseudonymise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for text in texts:
                text = text.as_py()
                if text is None:
                    out.append({"text": None, "found": []})
                    continue
                new, found = pseudonymise_text(text, key)
                out.append({"text": new, "found": [{"kind": k, "start": a, "end": b} for k, a, b in found]})
            yield pa.array(out, RESULT)

    return pseudonymise


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal values in ``text`` by keyed pseudonyms of the same format.

    Recognised are mail addresses (their local part), card numbers and IBANs with valid check digits,
    phone numbers of 8 to 15 digits, IP addresses, US social security numbers, dates from 1900 to 2099 and
    hexadecimal secrets of 32 digits or more. Numbers that fail their check stay as they are; no
    value that is found stays the same.
    A phone number needs a country code, or groups set off by spaces, points, dashes or brackets that
    start with 0 or have 3, 3 and 4 digits. A date needs a year of four digits and a month in digits;
    day/month is tried before month/day.
    Returns the columns of ``docs`` with the new ``text``, plus ``found``: kind, start and end of
    each replaced value in the old text, which replaces a column of that name.

    A null text stays null with nothing found. Repeated rows get the same pseudonyms.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    udf = F.arrow_udf(_pseudonymise(key), "text string, found array<struct<kind string, start int, end int>>")
    rows = rows.withColumn("new", udf("doc.text"))
    return with_results(rows, "doc", docs.columns, {"text": F.col("new.text"), "found": F.col("new.found")})
