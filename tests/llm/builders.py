"""Test data builders for texts and corpus tables. All generated text is synthetic gibberish."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.corpus import TABLES
from tallyhouse.sources.inputs import create_literal_df

SYLLABLES = "ba de ki mo nu pa re si to vu za che gro sta pli fen".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "anchor band bucket class_id count digest draw found kept label leaks load n_rows n_tokens n_words notices "
    "original part pieces repeats row row_key score shard size sketch spans speaker target ticket tie _salt _slice"
).split()


def words(
    n_words: int, seed: object = 0, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words in which no 5-gram is likely to repeat."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(
    n_words: int, seed: object = 0, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(words(n_words, seed, syllables))


def table(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted trailing columns with nulls."""
    return create_literal_df(spark, rows, TABLES[table_name])


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the given texts, with sequential IDs starting at 0."""
    return table(
        spark,
        "documents",
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))


def write_corpus(spark: SparkSession, folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        table(spark, name, tables.get(name, [])).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


LONG_TEXT = generate_text(60_000, "long")

# Covers nulls in every column, empty, blank and very long texts, a tie between duplicate texts and a duplicate row.
EDGE_CASE_ROWS = [
    (None, generate_text(30, "no id"), "en", "web", 1),
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\r\n", "en", None, 4),
    (4, LONG_TEXT, "en", "books", None),
    (5, generate_text(40, "copied"), "en", "web", 1),
    (6, generate_text(40, "copied"), None, "web", 1),
    (7, generate_text(25, "repeated"), "en", "news", 1),
    (7, generate_text(25, "repeated"), "en", "news", 1),
]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]
