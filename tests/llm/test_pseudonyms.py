"""PII pseudonymization tests. All numbers, addresses and keys are synthetic or published test values."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import assert_columns_preserved, edge_case_rows, table
from tillhouse.llm.feistel import Permutation
from tillhouse.llm.pseudonyms import pseudonymize, depseudonymize

KEY = b"test key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "Sam.Sample7@example.com": "email",
}
NON_PII_TEXT = "4111111111111112, GB00WEST12345698765432, 666-05-1120, 192.0.2.256, 1.2.3.4.5, 1983-02-29, v2.0 @ 3.14"


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    pseudonym_by_value = {}
    rows = pseudonymize(
        table(spark, enumerate(f"é🙂\nsee {value}.\nbye" for value in PII_SAMPLES)), KEY
    ).collect()
    for (value, pii_type), row in zip(PII_SAMPLES.items(), rows):
        assert row.pii_spans == [(pii_type, 7, len(value))]
        pseudonym_by_value[value] = row.text.removeprefix("é🙂\nsee ").removesuffix(
            ".\nbye"
        )
    return pseudonym_by_value


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    outputs = [Permutation(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )
    assert [
        Permutation(KEY, -1).number(output, size, "test") for output in outputs
    ] == list(range(size))


def test_permutation_depends_on_key():
    assert Permutation(KEY).number(5, 10**12, "test") != Permutation(b"other").number(
        5, 10**12, "test"
    )


def test_pseudonyms_change_value_but_preserve_format_and_validity(pseudonyms):
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in pseudonyms.items()
    )
    card_digits = [int(digit) for digit in reversed(pseudonyms["4111111111111111"])]
    assert (
        sum(card_digits[::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonyms["DE89370400440532013000"]
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.17"])
    assert datetime.strptime(pseudonyms["29/02/1984"], "%d/%m/%Y").day > 12


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_date_maps_to_same_pseudonym_in_every_format(spark):
    def format_date_variants(day: date) -> list[str]:
        return [
            *(
                f"{day:{fmt}}"
                for fmt in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d-%b-%Y")
            ),
            *(f"{day:{fmt}}" for fmt in ("%d/%m/%Y", "%m-%d-%Y") if day.day > 12),
            f"{day:%B} {day.day}, {day.year}",
            f"{day.day} {day:%B %Y}",
            f"{day.month}/{day.day}/{day.year}",
        ]

    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    documents = table(
        spark, enumerate(" or ".join(format_date_variants(day)) for day in days)
    ).select("doc_id", "text")
    pseudonymized_df = pseudonymize(documents, KEY)
    for row in pseudonymized_df.collect():
        pseudonym_date = date.fromisoformat(row.text[:10])
        assert pseudonym_date != days[row.doc_id]
        assert [
            row.text[start : start + length] for _, start, length in row.pii_spans
        ] == format_date_variants(pseudonym_date)
    assert_same_rows(depseudonymize(pseudonymized_df, KEY).drop("pii_spans"), documents)


def test_iban_span_excludes_following_word(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    documents = table(spark, enumerate(f"IBAN {iban} BIC TEST" for iban in ibans))
    expected = ((doc_id, [("iban", 5, len(iban))]) for doc_id, iban in enumerate(ibans))
    assert_same_rows(
        pseudonymize(documents, KEY).select("doc_id", "pii_spans"), expected
    )


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    rows = [
        *edge_case_rows(),
        (1, NON_PII_TEXT),
        (2, "7" * 100_000),
        (3, "a." * 20_000 + "@"),
    ]
    documents = table(spark, rows)
    result_df = pseudonymize(documents, KEY)
    assert_same_rows(
        result_df.select("doc_id", "text", "pii_spans"), ((*row, []) for row in rows)
    )
    assert_columns_preserved(result_df.drop("pii_spans"), documents)
    assert pseudonymize(table(spark, []), KEY).isEmpty()


def test_depseudonymize_restores_original_text(spark, samples):
    sample_df = spark.read.parquet(
        str(samples / "sf0.01" / "documents.parquet")
    ).select("doc_id", "text")
    documents = sample_df.union(
        table(spark, [(-1, " and ".join([*PII_SAMPLES, NON_PII_TEXT]))]).select(
            "doc_id", "text"
        )
    )
    pseudonymized_df = pseudonymize(documents, KEY)
    unchanged_df = pseudonymized_df.select("doc_id", "text").intersect(documents)
    assert unchanged_df.filter("text LIKE '%@%' OR text LIKE '%) 555-%'").isEmpty()
    assert_same_rows(
        depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"), documents
    )
