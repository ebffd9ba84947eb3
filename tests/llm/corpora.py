"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash hash digest count ranges remaining lines size rate seed draw source_key weight score score_statistics "
    "spans leaks held_out unit row_no n_rows is_copy component block a.b"
).split()

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]) rows, with all CONFLICTING_COLUMNS set to 7."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.select("*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of synthetic words. Texts from different seeds have negligible overlap."""
    rng = random.Random(seed)
    syllables = "ka lo mi re su ta ne vo di ber lan qué".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
