"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, physical_plan

TABLES = ("documents", "labels", "pages", "embeddings")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "  two  words \n\n",
    "tabs\tand\vother\fspaces\r\nand\x1cno\x85spaces\xa0at\u2003all\u3000 \u2028 x",
    "naïve café 日本語のテキスト привет 🙂🙃 e\u0301 ٣٤٥ Ⅻ",
    "it's we'll 'd 'S don't <|endoftext|> \x00 nul",
    "#1 *2 $3 %4 &5 |6 <7 >8",
]


@cache
def _vocabulary() -> list[str]:
    rng = random.Random(0)
    syllables = [
        a + b for a in "bdfghklmnprstvw" for b in ("a", "e", "i", "o", "u", "an", "er")
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(3000)]


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    weights = [1 / (rank + 5) for rank in range(len(_vocabulary()))]
    return " ".join(random.Random(seed).choices(_vocabulary(), weights, k=n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, each set to the literal ``extra``."""
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts, sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()


def read_rows(folder: str, table: str) -> list[dict]:
    """Read an input Parquet table as dicts, sorted by its first column."""
    rows = pq.read_table(Path(folder) / f"{table}.parquet")
    return rows.sort_by(rows.column_names[0]).to_pylist()


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in a data folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def has_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    return any(name in physical_plan(df) for name in ("Python", "Pandas", "Arrow"))
