"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Internal and output column names of the operators, which may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = "block digest group_size ids kept label n n_tokens node score size start tile".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï\u00a0cödé 漢字 🙂 e\u0301 \x00 İ it's  <|endoftext|> 12,5\n\n"),
    (7, random_text(1, 60)),
    (7, random_text(1, 60)),
    (-8, random_text(2, 120_000)),
    (None, random_text(3, 50)),
    (2**63 - 1, random_text(4, 50)),
]


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) plus columns whose names may collide."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def connect_duckdb_with_documents(docs: DataFrame):
    """Return a DuckDB connection with `docs` registered as the `documents` table."""
    connection = duckdb.connect(config={"threads": "2"})
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    return connection
