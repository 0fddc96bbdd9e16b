"""Helpers for building small test corpora. All text is synthetic, generated from syllables or fixed vocabularies."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.grids import literal_table

WORDS_BY_LANGUAGE = {
    "en": "the of and to with that house water light through which would people thought night small where should",
    "de": "der die und nicht mit dass Haus Wasser Licht durch welche würde Leute dachte Nacht klein wo sollte",
    "nl": "de het en niet met dat huis water licht door welke zou mensen dacht nacht klein waar moest zijn",
    "es": "el la y no con que casa agua luz por cual sería gente pensó noche pequeño donde debería los",
    "pt": "o a e não com que casa água luz por qual seria gente pensou noite pequeno onde deveria os",
    "ru": "и не с что дом вода свет через который люди думал ночь маленький где должен",
}
# Possible input column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row key row_key digest precedence fingerprint score rate copies tokens shard slot size first count "
    "sequence_id length prediction host path _word _mask _salt a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "x",
    "12 34",
    "🙂 語",
    "long " * 70_000,
    "y" * 300_000,
]


def generate_text(seed: object, num_words: int = 60, lang: str = "en") -> str:
    """Generate deterministic text in ten-word sentences from the vocabulary for ``lang``."""
    rng = random.Random(f"{seed}/{lang}")
    words = rng.choices(WORDS_BY_LANGUAGE[lang].split(), k=num_words)
    return " ".join(
        f"{word}." if position % 10 == 0 else word
        for position, word in enumerate(words, 1)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame of at most three partitions from ``rows`` and append all ``CONFLICTING_COLUMNS``."""
    df = literal_table(spark, rows, schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, non-alphabetic and very long texts, a fully duplicated row, and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, "twice over"),
        (9100, "twice over"),
        (None, "no id"),
        (None, None),
    ]


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {
        value
        for row in result_df.drop("text").collect()
        for value in row[-len(CONFLICTING_COLUMNS) :]
    } <= {"theirs"}
