"""Small synthetic corpora and reference implementations shared across tests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = """row count label group tile weight anchor place kept score spans redacted topic n_tokens n_words
    probability sampled failure_bits length start lot rank norm id shard floor payload digest first size toxic
    word _salt a.b""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def generate_text(rng: Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "men",
        "ta",
        "ri",
        "sun",
        "ve",
        "or",
        "bé",
        "ung",
        "pa",
        "the",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``documents`` DataFrame with extra columns to test name collisions.

    Each row supplies values for the leading columns of ``DOCS_DDL``.
    """
    return with_clashing_columns(make_df(spark, DOCS_DDL, rows).repartition(3))
