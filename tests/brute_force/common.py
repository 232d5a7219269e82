"""Scalar reference functions and table helpers in pure Python, using fractions for exact arithmetic."""

import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

WHITESPACE_CHARS = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"
MAGNITUDE_LIMIT = 10**15


class Tables:
    """Expose each Parquet table in a folder as a lazily loaded attribute holding a list of rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        path = Path(self.folder, f"{name}.parquet")
        if not path.exists():
            raise AttributeError(name)
        setattr(
            self,
            name,
            [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()],
        )
        return getattr(self, name)


def select_columns(rows, columns):
    return [tuple(getattr(row, name) for name in columns.split()) for row in rows]


def extend(row, **values):
    return SimpleNamespace(**{**vars(row), **values})


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def count(flags):
    return sum(1 for flag in flags if flag)


def normalize_whitespace(text):
    return re.sub(f"{WHITESPACE_PATTERN}+", " ", text or "").strip(" ")


def match_key(text):
    ascii_chars = [
        char.lower()
        for char in unicodedata.normalize("NFKD", text or "")
        if char.isascii()
    ]
    return " ".join(re.findall("[a-z0-9]+", "".join(ascii_chars)))


def round_half_up(value, places=2):
    if value is None:
        return None
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(scaled if value >= 0 else -scaled, 10**places)


def multiply_or_none(*factors):
    return None if None in factors else math.prod(map(Fraction, factors))


def parse_plain_number(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return Fraction(text) if abs(Fraction(text)) < MAGNITUDE_LIMIT else None


def parse_number_with_commas(text):
    return round_half_up(
        parse_plain_number(text.replace(",", "").strip(WHITESPACE_CHARS))
    )


def to_fraction(number):
    return (
        Fraction(repr(float(number)))
        if number is not None and abs(number) < MAGNITUDE_LIMIT
        else None
    )


def to_micros(delta):
    return delta // dt.timedelta(microseconds=1)


def month_start(timestamp):
    return timestamp.date().replace(day=1)
