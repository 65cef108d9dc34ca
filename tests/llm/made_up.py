"""Test document helpers. All text is synthetic, and some is intentionally malformed."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierlake.sources.tables import create_small_dataframe

SYLLABLES = "ba ke li mo nu ra se ti vo za pe gu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "two  Words\n",
    "12 345 ... ?!",
    "İstanbul ΟΔΟΣ ß é ́e 日本語 🎞 𝒜𝒜 \x00\x1c\x85\xa0 x",
    "<|endoftext|> <|ENDOFTEXT|> <s> </s> ▁it's ~ a~b 'S",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "x" * 5_000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    count row key place spans score kept verdict digest class_id node start length ids offset
    n_tokens words template license directory file entropies toxic source_id half rows word bits
    docs findings leader pages candidates salt _salt _salted _key _rank
""".split()


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(word_count, seed, syllables))


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{word}x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(120_000, 901)], 2**40))
    duplicate_row = (-7, generate_text(70, 902))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2**63 - 1, "a b"),
        (2**63 - 1, "c d"),
        (None, duplicate_row[1]),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = dict.fromkeys([*CLASHING_COLUMNS, "a.b"], lit("extra"))
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def max_text_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def split(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()
