"""Small corpora for the tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.operators.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """doc key size slice before score spans findings blob_id fingerprint identity length
    position row carried stratum level start a.b""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_TO_LOWER))


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables, so duplicate word 5-grams are very unlikely."""
    rng = random.Random(seed)
    syllables = "ba ne ti lo mu ré sa ki do ver".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_document_rows(
    texts: Iterable[str | None], start_id: int = 0, source: str = "web"
) -> list[tuple]:
    return [
        (n, text, "en", source, len(text or ""))
        for n, text in enumerate(texts, start_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and long texts, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ÄB Cd\u00a0e 😀 \x00 f",
        generate_text(901, 30_000),
    ]
    duplicate_rows = make_document_rows([generate_text(902, 70)], 9100)
    return [
        *make_document_rows([*texts, "x" * 20_000, "la " * 3000], 9000),
        *duplicate_rows,
        *duplicate_rows,
        *make_document_rows([generate_text(903, 70)], 9100),
        (None, generate_text(904, 70), None, None, None),
        (None, None, None, None, None),
        (-(2**63), generate_text(905, 75), None, "Ünï", -1),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Return a multi-partition DataFrame with extra columns that test for name collisions."""
    extras = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .select("*", *extras)
        .repartition(3)
    )


def write_corpus(
    spark: SparkSession,
    folder: Path,
    rows: Sequence[tuple],
    labels: Sequence[tuple] = (),
) -> str:
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)
