"""Replace personal numbers, dates and names of accounts by pseudonyms of the same format."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tables import read_table

ROUNDS = 8
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of the numbers below `size`: a Feistel network, walked until it ends inside."""
    rows = math.isqrt(max(size - 1, 1)) + 1
    columns = -(-size // rows)
    while True:
        left, right = divmod(value, columns)
        for turn in range(ROUNDS):
            half = right if turn % 2 == 0 else left
            digest = hashlib.blake2b(f"{kind}|{size}|{turn}|{half}".encode(), key=key, digest_size=32).digest()
            if turn % 2 == 0:
                left = (left + int.from_bytes(digest, "big")) % rows
            else:
                right = (right + int.from_bytes(digest, "big")) % columns
        value = left * columns + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute digits among digits and letters among letters of their case; the rest stays in place."""
    sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), "") for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, kind) if size > 1 else 0, []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            value, at = divmod(value, len(s))
            c = s[at]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that belongs behind these digits."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _fill(pattern: str, digits: str) -> str:
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), pattern)


def _number(text: str, key: bytes) -> str | None:
    """A number of a card's length is valid with its check digit; others are personal if named so in front."""
    named = re.match(NAMED, text, re.I)
    if named:
        new = _number(text[named.end():], key) or _fill(
            text[named.end():], permute_text(re.sub(r"\D", "", text[named.end():]), key, "number"))
        return named[0] + new
    digits = re.sub(r"\D", "", text)
    if len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1]:
        body = permute_text(digits[:-1], key, "card")
        return _fill(text, body + luhn_digit(body))
    return None


def _phone(text: str, key: bytes) -> str | None:
    """The last nine digits are permuted, which a number has with and without its country's code."""
    digits = re.sub(r"\D", "", text)
    keep = len(digits) - 9
    if not 10 <= len(digits) <= 15:
        return None
    return _fill(text, digits[:keep] + permute_text(digits[keep:], key, "phone"))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split(r"([-/.])", text)
    if len(a) == 4:
        readings = [(a, b, c, f"%Y{mark}%m{mark}%d")]
    else:
        readings = [(c, b, a, f"%d{mark}%m{mark}%Y"), (c, a, b, f"%m{mark}%d{mark}%Y")]
    for year, month, day, look in readings:
        try:
            date = dt.date(int(year), int(month), int(day))
            break
        except ValueError:
            continue
    else:
        return None
    if not 0 <= date.toordinal() - FIRST_DAY < DAYS:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(date.toordinal() - FIRST_DAY, DAYS, key, "date"))
    while (new.day > 12) != (date.day > 12):  # the order of day and month stays as clear as it was
        new = dt.date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, DAYS, key, "date"))
    return new.strftime(look)


def _email(text: str, key: bytes) -> str | None:
    name, domain = text.rsplit("@", 1)
    return permute_text(name, key, "email") + "@" + domain


def _secret(text: str, key: bytes) -> str | None:
    head = re.match(r"AKIA|[A-Za-z_]+\s*[:=]\s*[\"']?|", text)[0]
    return head + permute_text(text[len(head):], key, "secret")


# Words that mark the number behind them as personal.
NAMED = r"(?:account|acct|card|customer|insurance|member|passport|social security|ssn|tax id)(?: (?:number|no|nr))?[ .:#]{1,3}"

# Kind of value, how it looks, and its pseudonym; None where validation fails. The first that fits wins.
KINDS: list[tuple[str, str, Callable[[str, bytes], str | None]]] = [
    ("email", r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("secret", r"\bAKIA[A-Z0-9]{16}\b|\b(?:password|passwd|token|secret|api_key)\s*[:=]\s*[\"']?[A-Za-z0-9+/_-]{8,}|\b(?=[A-Za-z]*\d)(?:[A-F0-9]{32,}|[a-f0-9]{32,})\b", _secret),
    ("date", rf"(?<![\w.])(?:{'|'.join(rf'\d{{4}}{m}\d\d{m}\d\d|\d\d{m}\d\d{m}\d{{4}}' for m in ('-', '/', r'\.'))})(?!\w)", _date),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})[ -]?\d{3,4}[ -]?\d{3,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)", _phone),
    ("number", rf"(?<!\w)(?i:{NAMED})?\d(?:[ -]?\d){{8,18}}(?!\w)", _number),
]
LOOKS = re.compile("|".join(f"(?P<{kind}>{look})" for kind, look, _ in KINDS))
MAKE = {kind: make for kind, _, make in KINDS}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with every validated value replaced, and how many were."""
    count = 0

    def replace(found: re.Match) -> str:
        nonlocal count
        new = MAKE[found.lastgroup](found[0], key)
        count += new is not None
        return found[0] if new is None else new

    return LOOKS.sub(replace, text), count


def with_pseudonyms(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal values in a text column and add their number as `replaced`.

    E-mail names, phone, card and account numbers, network addresses, dates and access keys are permuted
    with the key within their own format: a valid card number becomes another valid one, a date another
    date. Numbers that neither hold a valid check digit nor are named as personal stay. Equal values get equal pseudonyms in every document, however they are punctuated. Null texts
    stay null with 0 replaced. An existing column `replaced` is overwritten.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, replaced int")
    def change(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            new = [(None, 0) if t is None else pseudonymise(t, secret) for t in texts]
            yield pd.DataFrame(new, columns=["text", "replaced"])

    changed: Column = change(F.col(column))
    rows = docs.select(F.struct(*docs.columns).alias("row"), changed.alias("new"))
    kept = [F.col("new.text").alias(c) if c == column else F.col("row")[c].alias(c) for c in docs.columns if c != "replaced"]
    return rows.select(*kept, F.col("new.replaced").alias("replaced"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms, under `key` or the one in `spark.ridelens.pseudonymKey`.

    There is no key to fall back on: whoever knew it could turn every pseudonym back.
    """
    key = key or spark.conf.get("spark.ridelens.pseudonymKey", None)
    if not key:
        raise ValueError("set spark.ridelens.pseudonymKey to a secret of your own")
    return with_pseudonyms(read_table(spark, folder, "documents"), key)
