"""Format-preserving pseudonyms for personal data in texts.

A value is found by its format and checked (card and account numbers by their
check digits, addresses and dates by their ranges).  Its characters are read as
one number, a keyed Feistel network permutes the numbers of that format, and
the result is written back in the same format.  Equal values get equal
pseudonyms in all documents, different values get different ones, and whoever
has the key can turn them back.  How a value is written makes no difference:
phone and card numbers are linked by their digits, e-mail addresses whatever
their capital letters.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": r"(?<![0-9a-zA-Z])(?:[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{32})(?![0-9a-zA-Z])",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w/-]|\.\d)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "social": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+\d{9,14}(?!\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
#: Country calling codes of one and of two digits; all others have three.
SHORT_CODES = ("1", "7")
TWO_DIGIT_CODES = tuple("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                        "81 82 84 86 90 91 92 93 94 95 98".split())
#: How cards are usually grouped, besides in one group.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
#: Lengths of account numbers by country.
IBAN_LENGTHS = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FO FI GL NL", 19: "MK SI", 20: "AT BA EE KZ XK LT LU", 21: "HR LV LI CH",
    22: "BH BG CR GE DE IE ME RS GB VA", 23: "GI IQ IL AE", 24: "AD CZ MD PK RO SA SK ES SE TN VG",
    25: "PT LY ST", 26: "IS TR", 27: "FR GR IT MR MC SM", 28: "AL AZ BY CY DO EG SV GT HU LB PL",
    29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC"}.items() for country in countries.split()}
FOUND = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()), re.ASCII)


def feistel(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Permute the numbers from 0 below ``size``; ``back`` inverts it.

    The network works on two halves of the next even number of bits, and is
    applied again while its result lies outside the range.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    label = f"{kind}/{size}".encode()

    def mix(part: int, turn: int) -> int:
        data = part.to_bytes((half + 7) // 8, "big") + bytes([turn]) + label
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=64).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ mix(left, turn), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ mix(right, turn)
        value = left << half | right
        if value < size:
            return value


def _alphabet(char: str, hexadecimal: bool) -> str:
    if hexadecimal:
        return "0123456789abcdef"
    for letters in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if char in letters:
            return letters
    return char


def permute_text(text: str, key: bytes, kind: str, back: bool = False) -> str:
    """Permute a text among those with digits, small and capital letters in the same places."""
    alphabets = [_alphabet(c, kind == "secret") for c in text]
    value, size = 0, 1
    for char, letters in zip(text, alphabets):
        value = value * len(letters) + letters.index(char)
        size *= len(letters)
    if size == 1:
        return text
    shape = "".join(a[0] for a in alphabets)
    value, out = feistel(value, size, key, f"{kind}/{shape}", back), []
    for letters in reversed(alphabets):
        value, digit = divmod(value, len(letters))
        out.append(letters[digit])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus it a valid card number."""
    total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _refill(pattern: str, chars: str) -> str:
    """Write ``chars`` into the places of letters and digits of ``pattern``."""
    source = iter(chars)
    return "".join(next(source) if c.isalnum() else c for c in pattern)


def parts(kind: str, value: str) -> list[tuple[int, int]]:
    """Bounds of what may be the value within a match, likeliest first.

    A card or account number may have short neighbours that look like more of
    its groups, such as a security code or a currency.  So each run of groups
    with a valid length is a candidate, usual forms before others and long ones
    before short ones.
    """
    if kind not in ("card", "iban"):
        return [(0, len(value))]
    groups = [m.span() for m in re.finditer(r"[A-Z0-9]+", value)]
    out = []
    for i, (start, _) in enumerate(groups):
        if kind == "iban" and not re.match(r"[A-Z]{2}\d\d", value[start:]):
            continue
        sizes = []
        for a, end in groups[i:]:
            sizes.append(end - a)
            size = sum(sizes)
            if kind == "card" and 13 <= size <= 19:
                out.append((len(sizes) > 1 and tuple(sizes) not in CARD_GROUPS, -size, start, end))
            elif kind == "iban" and 15 <= size <= 34:
                out.append((IBAN_LENGTHS.get(value[start:start + 2]) != size, -size, start, end))
    return [(start, end) for _, _, start, end in sorted(out)]


def _checked(kind: str, value: str) -> bool:
    """Whether the check digits of a card or account number are right."""
    plain = "".join(c for c in value if c.isalnum())
    if kind == "card":
        return luhn_digit(plain[:-1]) == plain[-1] and len(set(plain)) > 1
    return _iban_rest(plain) == 1


def _is_whole(kind: str, value: str) -> bool:
    """Whether a number is read as a whole, and not as a likelier one within it."""
    return next((p for p in parts(kind, value) if _checked(kind, value[slice(*p)])), None) == (0, len(value))


def _permute_number(kind: str, value: str, key: bytes, back: bool) -> str:
    plain = "".join(c for c in value if c.isalnum())
    if kind == "card":
        body = permute_text(plain[:-1], key, kind, back)
        return _refill(value, body + luhn_digit(body))
    body = permute_text(plain[4:], key, kind, back)
    return _refill(value, f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + body):02d}{body}")


def _calling_code(digits: str) -> int:
    """The length of the country calling code that an international number starts with."""
    return 1 if digits.startswith(SHORT_CODES) else 2 if digits.startswith(TWO_DIGIT_CODES) else 3


def _permute_letters(text: str, key: bytes, kind: str, back: bool) -> str:
    """Permute a text without regard to capital letters, which stay in their places."""
    new = permute_text(text.lower(), key, kind, back)
    return "".join(n.upper() if c.isupper() else n for c, n in zip(text, new))


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or None if the value is not valid for its kind."""
    if kind in ("card", "iban"):
        if not _checked(kind, value):
            return None
        whole, new = _is_whole(kind, value), _permute_number(kind, value, key, back)
        while whole and not _is_whole(kind, new):      # what is read as a whole stays so, and can be turned back
            new = _permute_number(kind, new, key, back)
        return new
    if kind == "ip":
        parts = list(map(int, value.split(".")))
        if max(parts) > 255:
            return None
        number = feistel(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
        month_first = value[2] == value[5] == "/" and int(value[3:5]) > 12
        if month_first:
            form = "%m/%d/%Y"
        try:
            day = datetime.datetime.strptime(value, form).date().toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        while True:
            day = FIRST_DAY + feistel(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind, back)
            new = datetime.date.fromordinal(day)
            if not month_first or new.day > 12:      # the new date must show its order, too
                return new.strftime(form)
    if kind == "social" and (value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000"):
        return None
    if kind == "email":      # the name, and the domain up to its last dot
        name, _, domain = value.partition("@")
        domain, _, top = domain.rpartition(".")
        return f"{_permute_letters(name, key, kind, back)}@{_permute_letters(domain, key, 'domain', back)}.{top}"
    if kind == "phone":
        digits = "".join(c for c in value if c.isdigit())
        code = _calling_code(digits) if value[0] == "+" else 0      # the country stays
        return _refill(value, digits[:code] + permute_text(digits[code:], key, kind, back))
    return permute_text(value, key, kind, back)


def replace_all(text: str, change) -> tuple[str, dict[str, int]]:
    """Replace every valid value by ``change(kind, value)``; returns the text and counts by kind."""
    counts: dict[str, int] = {}
    out, done, at = [], 0, 0
    while match := FOUND.search(text, at):
        kind, value, first = match.lastgroup, match[0], match.start()
        at = match.end()
        for start, end in parts(kind, value):
            new = change(kind, value[start:end])
            if new is not None:
                out += [text[done:first + start], new]
                done = at = first + end
                counts[kind] = counts.get(kind, 0) + 1
                break
        else:
            gap = re.search("[ -]", value) if kind in ("card", "iban") else None
            if gap:      # a number may start with a later group and end after this match
                at = first + gap.end()
    return "".join([*out, text[done:]]), counts


def pseudonymised(text: Column, key: str, back: bool = False) -> Column:
    """A struct (text, n_replaced, kinds) for each whole text.

    ``kinds`` counts the replaced values by kind.  A NULL text stays NULL with
    no replacements; what has the format but fails its check is left alone.
    """
    if not key:
        raise ValueError("a key is needed")
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf("struct<text:string, n_replaced:bigint, kinds:map<string,bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        change = lru_cache(100_000)(lambda kind, value: pseudonym(kind, value, secret, back))
        new, kinds = [], []
        for text in texts:
            text = text.as_py()
            text, counts = (None, {}) if text is None else replace_all(text, change)
            new.append(text)
            kinds.append(sorted(counts.items()))
        return pa.StructArray.from_arrays(
            [pa.array(new, pa.string()), pa.array([sum(n for _, n in k) for k in kinds], pa.int64()),
             pa.array(kinds, pa.map_(pa.string(), pa.int64()))], ["text", "n_replaced", "kinds"])

    return run(text)
