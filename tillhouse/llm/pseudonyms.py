"""Format-preserving pseudonymization of personally identifiable information (PII) in text.

A value is replaced only if it is valid for its PII type, and the replacement is a valid value in the same format.
For a given key, a value maps to the same pseudonym across documents and formats, with no lookup table.

=======  ==============================================================  ======================
Type     Matches                                                         Preserves
=======  ==============================================================  ======================
card     13 to 19 digits that pass the Luhn check                        first digit
iban     an account number that passes the mod-97 check                  country code
ssn      AAA-GG-SSSS in the ranges issued by the United States
ipv4     four octets up to 255                                           octet widths
phone    North American, or a plus sign and 8 to 15 digits               calling code prefix
date     a valid date in 1900-2099: 2024-03-31, 31.3.2024, 03/31/2024,   properties that its
         31 March 2024 or Mar 31, 2024                                   formats depend on
email    the ASCII letters and digits of the local part                  domain
=======  ==============================================================  ======================
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillhouse.llm.feistel import Permutation
from tillhouse.llm.texts import map_texts

FIRST_DAY = date(1900, 1, 1)
DAYS = (date(2100, 1, 1) - date(1900, 1, 1)).days
MONTHS = "January February March April May June July August September October November December".split()
MONTH_NUMBERS = {
    name: number
    for number, month in enumerate(MONTHS, 1)
    for name in (month, month[:3])
}
DATE_FIELD = re.compile("[0-9]+|[A-Za-z]+")
# Countries whose IBANs end in a full group of four, by length. Only the length separates these from a following word.
WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add ``pii_spans`` with each replacement's kind, start and length.

    Spans use zero-based code point offsets into the new text, and an existing ``pii_spans`` column is overwritten.
    Texts without PII are unchanged, and null texts stay null with no spans. If matches overlap, the first is used.
    No shuffle is needed: duplicate rows and null ids pass through, and empty input returns no rows. The result is
    reversible with ``key``.
    """
    return _rewrite_documents(documents, Permutation(key))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key."""
    return _rewrite_documents(documents, Permutation(key, step=-1))


def _rewrite_documents(documents: DataFrame, permutation: Permutation) -> DataFrame:
    if not permutation.key:
        raise ValueError("Pseudonyms need a key")

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        new_texts, spans = zip(
            *(_rewrite_text(text, permutation) for text in texts.to_pylist())
        )
        return pa.StructArray.from_arrays(
            [pa.array(new_texts, pa.string()), pa.array(spans, SPANS_TYPE)],
            ["text", "spans"],
        )

    # Send only texts that match the prefilter to the Python worker, and return only those that changed.
    candidate_text = when(col("text").rlike(PREFILTER_PATTERN.pattern), col("text"))
    result = map_texts(
        candidate_text,
        rewrite_batch,
        "text string, spans array<struct<kind string, start int, length int>>",
    )
    return documents.withColumns(
        {"text": coalesce(result["text"], "text"), "pii_spans": result["spans"]}
    )


def _rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text (None if unchanged) and its PII spans. Only lines matching the prefilter are scanned."""
    parts = []
    spans = []
    last_end = 0
    pos = 0
    length_delta = 0
    while prefilter_match := PREFILTER_PATTERN.search(text, pos):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) + 1 or len(text)
        while match := CANDIDATE_PATTERN.search(text, pos, line_end):
            pseudonym = PII_HANDLERS[match.lastgroup][1](match[0], permutation)
            if pseudonym is None:
                pos = match.start() + 1
            else:
                parts += text[last_end : match.start()], pseudonym
                spans.append(
                    (match.lastgroup, match.start() + length_delta, len(pseudonym))
                )
                length_delta += len(pseudonym) - len(match[0])
                last_end = pos = match.end()
        pos = line_end
    return "".join(parts) + text[last_end:] if spans else None, spans


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_format(value: str, characters: Iterable[str]) -> str:
    """Replace the ASCII letters and digits in ``value`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return re.sub("[0-9A-Za-z]", lambda _: next(replacements), value)


def _permute_characters(characters: str, permutation: Permutation, tweak: str) -> str:
    """Apply the permutation while preserving each character's class: digit, lowercase or uppercase."""
    alphabets = [
        alphabet
        for char in characters
        for alphabet in (digits, ascii_lowercase, ascii_uppercase)
        if char in alphabet
    ]
    return "".join(permutation.choices(characters, alphabets, tweak))


def _permute_card(value: str, permutation: Permutation) -> str | None:
    def append_check_digit(payload: str) -> str:
        total = sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(reversed(payload))
        )
        return f"{payload}{-total % 10}"

    number = _extract_digits(value)
    if append_check_digit(number[:-1]) != number:
        return None
    return _apply_format(
        value,
        append_check_digit(
            number[0]
            + _permute_characters(number[1:-1], permutation, f"card {number[0]}")
        ),
    )


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    def build_iban(account: str) -> str:
        remainder = (
            int("".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")) % 97
        )
        return f"{value[:2]}{98 - remainder:02}{account}"

    number = value.replace(" ", "")
    if len(number) < 15 or build_iban(number[4:]) != number:
        return None
    return _apply_format(
        value,
        build_iban(_permute_characters(number[4:], permutation, f"iban {value[:2]}")),
    )


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in valid_range for part, valid_range in zip(parts, SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.choices(parts, SSN_PARTS, "ssn"))


def _permute_ipv4(value: str, permutation: Permutation) -> str | None:
    octets, valid_ranges = zip(
        *((int(part), OCTETS_BY_WIDTH[len(part)]) for part in value.split("."))
    )
    if any(
        octet not in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, permutation.choices(octets, valid_ranges, "ipv4")))


def _permute_phone(value: str, permutation: Permutation) -> str:
    number = _extract_digits(value)
    prefix_len = len(number) - 10 if value[0] != "+" else 1 if number[0] in "17" else 2
    return _apply_format(
        value,
        number[:prefix_len]
        + _permute_characters(number[prefix_len:], permutation, "phone"),
    )


def _permute_date(value: str, permutation: Permutation) -> str | None:
    fields = DATE_FIELD.findall(value)
    numbers = [MONTH_NUMBERS.get(field) or int(field) for field in fields]
    # Parse ambiguous dates as month-first if they use slashes, and day-first otherwise.
    month_first = (
        fields[0].isalpha() or numbers[1] > 12 or "/" in value and numbers[0] <= 12
    )
    field_order = (
        "year month day"
        if numbers[0] > 99
        else "month day year" if month_first else "day month year"
    ).split()
    try:
        old_date = new_date = date(**dict(zip(field_order, numbers)))
    except ValueError:
        return None
    while new_date is old_date or _date_format_constraints(
        new_date
    ) != _date_format_constraints(old_date):
        new_date = FIRST_DAY + timedelta(
            permutation.number((new_date - FIRST_DAY).days, DAYS, "date")
        )
    month = MONTHS[new_date.month - 1]
    formatted_fields = (
        (
            str(getattr(new_date, name)).zfill(len(field))
            if field.isdigit()
            else month if field in MONTHS else month[:3]
        )
        for name, field in zip(field_order, fields)
    )
    return DATE_FIELD.sub(lambda _: next(formatted_fields), value)


def _date_format_constraints(value: date) -> tuple[bool, ...]:
    """Return the properties a pseudonym must preserve to fit every date format.

    These are the day and month widths, whether the day could be parsed as a month, and whether the month is May,
    whose full and abbreviated names are identical.
    """
    return value.day > 9, value.month > 9, value.day > 12, value.month == 5


def _permute_email(value: str, permutation: Permutation) -> str | None:
    local_part, _, domain = value.partition("@")
    characters = re.sub("[^0-9A-Za-z]", "", local_part)
    if not characters:
        return None
    return f"{_apply_format(local_part, _permute_characters(characters, permutation, f'email {domain.lower()}'))}@{domain}"


YEAR = r"(?:19|20)\d\d"
MONTH = rf"(?:{'|'.join(MONTH_NUMBERS)})\.?"
DATE_PATTERNS = (
    rf"{YEAR}[-/]\d\d?[-/]\d\d?",
    rf"\d\d?[-./]\d\d?[-./]{YEAR}",
    rf"\d\d?[ -]{MONTH}[ -]{YEAR}",
    rf"{MONTH} \d\d?,? {YEAR}",
)
IBAN_GROUP = "(?: ?[A-Z0-9]{4})"
IBAN_PATTERNS = (
    *(
        rf"(?:{countries.replace(' ', '|')})\d\d{IBAN_GROUP * (length // 4 - 1)}"
        for length, countries in WHOLE_GROUP_IBANS.items()
    ),
    r"[A-Z]{2}\d\d" + IBAN_GROUP + "{2,7}(?: ?[A-Z0-9]{1,3})?",
)
# Maps each PII type to its regex and a handler that validates a match and returns its pseudonym.
PII_HANDLERS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (
        r"(?u:[\w.%+-]){1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": ("|".join(IBAN_PATTERNS), _permute_iban),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "date": ("|".join(DATE_PATTERNS), _permute_date),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _permute_phone,
    ),
}
PREFILTER_PATTERN = re.compile("[0-9@]")
# A match must not be part of a longer word or decimal number, but a date may be followed by a time.
CANDIDATE_PATTERN = re.compile(
    r"(?<![0-9A-Za-z])(?<!\d\.)(?:{})(?!\.\d)(?:(?![0-9A-Za-z])|(?=T\d\d:))".format(
        "|".join(
            f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_HANDLERS.items()
        )
    ),
    re.ASCII,
)
