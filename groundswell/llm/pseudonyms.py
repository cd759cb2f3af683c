"""Replace PII with keyed, format-preserving pseudonyms, so that equal values remain linkable.

Each format maps its valid values to integers, which are encrypted with a Feistel permutation. The patterns rely
only on properties that pseudonyms preserve, such as character classes, so the same spans match when restoring.
"""

import math
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from groundswell.llm.dates import (
    DATE_PATTERN,
    format_preserving_ranges,
    parse_date,
    date_or_none,
)
from groundswell.llm.feistel import FeistelPermutation
from groundswell.llm.tasks import (
    limit_arrow_batch_size,
    struct_array,
    make_text_udf,
    sanitize_text,
    expand_struct,
)

_MIN_KEY_LENGTH = 16

# Non-ASCII Latin, Greek, Cyrillic and Armenian letters allowed in email addresses.
_ALPHABET_RANGES = (
    ("À", "ÿ"),
    ("Ā", "ɏ"),
    ("Ḁ", "ỿ"),
    ("Ά", "ώ"),
    ("Ѐ", "џ"),
    ("Ѡ", "ӿ"),
    ("Ա", "ֆ"),
)
_LETTERS_BY_ALPHABET = [
    "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))
    for first, last in _ALPHABET_RANGES
]
_LETTER_CHARS = "A-Za-z" + "".join(_LETTERS_BY_ALPHABET)
_NAME_CHARS = f"0-9{_LETTER_CHARS}"
# Characters are permuted within these classes, preserving case. The few letters without a case pair are unchanged.
_NAME_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    *(
        "".join(
            c
            for c in letters
            if c.islower() and c.upper() in letters and c.upper().lower() == c
        )
        for letters in _LETTERS_BY_ALPHABET
    ),
)

_HEX_GROUP_PATTERN = "[0-9A-Fa-f]{1,4}"
_HEX_CHAR_CLASSES = (string.digits, "abcdef")

# Issuing country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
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
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# Supported PII formats, in order of precedence.
_PII_PATTERNS_BY_KIND = {
    "email": rf"[{_NAME_CHARS}][{_NAME_CHARS}._%+-]{{0,63}}@(?:[{_NAME_CHARS}-]{{1,63}}\.){{1,8}}[{_LETTER_CHARS}]{{2,24}}",
    "iban": rf"(?=[A-Z][A-Z]\d)(?:{_IBAN_PATTERN})",
    "ipv6_address": (
        rf"(?:{_HEX_GROUP_PATTERN}(?::{_HEX_GROUP_PATTERN}){{7}}|[0-9A-Fa-f]{{4}}(?::{_HEX_GROUP_PATTERN}){{0,5}}:(?::{_HEX_GROUP_PATTERN}){{1,6}})"
        r"(?!\.\d)"
    ),
    "ip_address": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "date": DATE_PATTERN,
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"(?<!\d\.)\d{13,19}(?!\.\d)|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3} ?\(\d{1,4}\)(?:[ .-]?\d){6,11}|\+\d(?:[ .-]?\d){7,14}|\d{3}-\d{4}"
    ),
}
_PII_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    + "|".join(
        f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS_BY_KIND.items()
    )
    + r")(?:(?![A-Za-z0-9])|(?=T\d\d:))",
    re.ASCII,
)
_PII_PREFILTER_PATTERN = "[0-9@]"

# Card numbers have 16 digits, except for two networks whose shorter numbers start with these prefixes.
_CARD_NUMBER_PATTERN = re.compile(r"\d{16}|3[47]\d{13}|3[068]\d{12}")
_CARD_PREFIX_DIGITS = 2
# Other long numbers and hyphenated 7-digit numbers count as PII only shortly after a context keyword.
_CONTEXT_PATTERNS = {
    "card": re.compile(
        r"\b(?:account|acct|card|cc|credit|debit|maestro|visa)", re.IGNORECASE
    ),
    "phone": re.compile(
        r"(?:\b(?:call|cell|contact|dial|fax|mobile|tel)|phone)\b", re.IGNORECASE
    ),
}
_CONTEXT_WINDOW_CHARS = 30
_LOCAL_PHONE_DIGITS = 7

_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_NATIONAL_PHONE_DIGITS = 10
_PII_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace the PII in ``text_col`` and add ``pii_spans``, an array of (``kind``, ``start``, ``end``).

    A pseudonym preserves the length and punctuation of the original value and always differs from it. For a
    given ``key``, the mapping is one-to-one and consistent across documents.

    - ``card`` (13 to 19 digits) and ``iban`` (country-specific length) keep a valid checksum. Values with an
      invalid checksum are also replaced, are reported as ``number``, and remain invalid. A card must have 16
      digits, belong to a network with shorter numbers, or follow a keyword such as "card", so ISBNs and decimals
      are left unchanged.
    - ``ip_address`` keeps octets up to 255, ``ssn`` keeps issuable parts, and ``date`` remains a valid date from
      1900 to 2099. Strings that fail these checks are left unchanged. Dates may use English month names, and a
      date maps to the same pseudonym in every format. Because every format must keep its field widths, only the
      year is fully permuted. The day is permuted within 1-9, 10-12 or 13-31, and the month only between March
      and April, June and July, or November and December; other months are unchanged.
    - ``phone`` has its last ten digits permuted, ``ipv6_address`` all digits, and ``email`` everything except the
      top-level domain. A phone number without an area code must follow a keyword such as "call"; otherwise it is
      treated as a numeric range. Email addresses may use Latin, Greek, Cyrillic or Armenian letters.

    Null and empty texts are returned unchanged with no spans, and long texts are not truncated. Rows are processed
    independently without a shuffle, so duplicates get the same output and empty input gives empty output. An
    existing ``pii_spans`` column is overwritten. The key is serialized with the tasks and sent to the executors.
    """
    return _replace_pii(docs, Pseudonymizer(key, 1), text_col)


def depseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Reverse ``pseudonymize``, given the same key."""
    return _replace_pii(docs, Pseudonymizer(key, -1), text_col)


@dataclass(frozen=True)
class Pseudonymizer:
    """Rewrites PII in text. Each method named after a PII kind returns a pseudonym, or None for an invalid value."""

    key: bytes = field(repr=False)
    steps: int

    def __post_init__(self) -> None:
        if len(self.key) < _MIN_KEY_LENGTH:
            raise ValueError(f"a key has at least {_MIN_KEY_LENGTH} bytes")

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        parts, spans, last_end = [], [], 0
        for match in _PII_PATTERN.finditer(text):
            kind, value = match.lastgroup, match[0]
            # Ignore keywords inside a previously replaced value, since they would be missing when restoring.
            context = text[
                max(last_end, match.start() - _CONTEXT_WINDOW_CHARS) : match.start()
            ]
            if _requires_context(kind, value) and not _CONTEXT_PATTERNS[kind].search(
                context
            ):
                continue
            if pseudonym := getattr(self, kind)(value):
                parts += [text[last_end : match.start()], pseudonym]
                spans.append(
                    (
                        "number" if _is_invalid_card_number(kind, value) else kind,
                        *match.span(),
                    )
                )
                last_end = match.end()
        return "".join([*parts, text[last_end:]]), spans

    def email(self, value: str) -> str:
        prefix, _, tld = value.rpartition(".")
        return f"{self._move_symbols('email', prefix, _NAME_CHAR_CLASSES)}.{tld}"

    def iban(self, value: str) -> str | None:
        account_digits = _extract_digits(value[4:])
        if not account_digits:
            return None
        permuted = value[:4] + _replace_digits(
            value[4:], self._move_digits("iban", account_digits)
        )
        return f"{permuted[:2]}{(_iban_check_digits(permuted) + int(value[2:4]) - _iban_check_digits(value)) % 100:02}{permuted[4:]}"

    def ipv6_address(self, value: str) -> str | None:
        # A match with no digits is more likely a qualified name in source code, such as "face::add".
        return (
            self._move_symbols("ipv6_address", value, _HEX_CHAR_CLASSES)
            if _extract_digits(value)
            else None
        )

    def ip_address(self, value: str) -> str | None:
        parts = value.split(".")
        octets = self._move(
            "ip_address",
            list(map(int, parts)),
            [_OCTETS_BY_WIDTH[len(part)] for part in parts],
        )
        return octets and ".".join(map(str, octets))

    def date(self, value: str) -> str | None:
        if not (parsed := parse_date(value)):
            return None
        _, months, days = domains = format_preserving_ranges(parsed.day)
        parts = parsed.day.timetuple()[:3]
        while True:
            parts = self._move(f"date from {months[0]}-{days[0]}", parts, domains)
            if new_date := date_or_none(*parts):
                return parsed.with_day(new_date)

    def ssn(self, value: str) -> str | None:
        parts = self._move("ssn", list(map(int, value.split("-"))), _SSN_PART_RANGES)
        return parts and "{:03}-{:02}-{:04}".format(*parts)

    def card(self, value: str) -> str:
        digits = _extract_digits(value)
        payload = digits[:_CARD_PREFIX_DIGITS] + self._move_digits(
            "card", digits[_CARD_PREFIX_DIGITS:-1]
        )
        return _replace_digits(
            value,
            payload
            + str((luhn_remainder(digits) - luhn_remainder(payload + "0")) % 10),
        )

    def phone(self, value: str) -> str:
        digits = _extract_digits(value)
        return _replace_digits(
            value,
            digits[:-_NATIONAL_PHONE_DIGITS]
            + self._move_digits("phone", digits[-_NATIONAL_PHONE_DIGITS:]),
        )

    def _move_symbols(self, tweak: str, value: str, char_classes: Sequence[str]) -> str:
        """Permute the letters and digits of ``value`` within their ``char_classes``, preserving case."""
        cased_classes = [*char_classes, *map(str.upper, char_classes)]
        domains = {
            index: domain
            for index, char in enumerate(value)
            for domain in cased_classes
            if char in domain
        }
        permuted = dict(
            zip(
                domains,
                self._move(
                    tweak, [value[index] for index in domains], list(domains.values())
                ),
            )
        )
        return "".join(permuted.get(index, char) for index, char in enumerate(value))

    def _move_digits(self, tweak: str, digits: str) -> str:
        return "".join(self._move(tweak, digits, [string.digits] * len(digits)))

    def _move(
        self, tweak: str, parts: Sequence, domains: Sequence[Sequence]
    ) -> list | None:
        """Permute ``parts`` as a mixed-radix number over ``domains``. Return None if a part is outside its domain."""
        if any(part not in domain for part, domain in zip(parts, domains)):
            return None
        number = 0
        for part, domain in zip(parts, domains):
            number = number * len(domain) + domain.index(part)
        number = FeistelPermutation(
            self.key, tweak, math.prod(map(len, domains))
        ).shift(number, self.steps)
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _replace_pii(
    docs: DataFrame, pseudonymizer: Pseudonymizer, text_col: str
) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.StructArray:
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN), texts, ""
        ).to_pylist()
        results = [pseudonymizer.rewrite(text) for text in candidate_texts]
        # Only send modified texts back from the Python worker.
        changed_texts = pa.array(
            [text if spans else None for text, spans in results], pa.string()
        )
        return struct_array(
            changed=changed_texts,
            spans=pa.array([spans for _, spans in results], pa.list_(_PII_SPAN_TYPE)),
        )

    limit_arrow_batch_size(docs.sparkSession)
    rewrite_udf = make_text_udf(
        rewrite_batch,
        "changed string, spans array<struct<kind: string, start: long, end: long>>",
    )
    return expand_struct(
        docs,
        rewrite_udf(sanitize_text(text_col)),
        lambda result: struct(
            coalesce(result["changed"], text_col).alias(text_col),
            result["spans"].alias("pii_spans"),
        ),
    )


def _requires_context(kind: str, value: str) -> bool:
    if kind == "card":
        return not _CARD_NUMBER_PATTERN.fullmatch(_extract_digits(value))
    return kind == "phone" and len(_extract_digits(value)) == _LOCAL_PHONE_DIGITS


def _is_invalid_card_number(kind: str, value: str) -> bool:
    if kind == "iban":
        return int(value[2:4]) != _iban_check_digits(value)
    return kind == "card" and luhn_remainder(_extract_digits(value)) != 0


def _iban_check_digits(value: str) -> int:
    rearranged = value[4:].replace(" ", "") + value[:2] + "00"
    return 98 - int("".join(str(int(char, 36)) for char in rearranged)) % 97


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    digits = iter(digits)
    return "".join(next(digits) if char.isdigit() else char for char in value)
