"""Synthetic test corpora and pure-Python reference helpers."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offercast.llm.queries import load_reference_sql
from tests.samples import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    document spans start end chunk chunks lines listed size taken target rule verdict host path page kept count group
    left right text_hash n_tokens n_words score rank vector row hits candidates features digest _range a.b
""".split()


def documents(rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of `doc_id` and `text`, optionally followed by `lang` and `source`."""
    return table(
        DOCUMENT_SCHEMA, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_shared_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM read_parquet('{data_dir}/{view}.parquet')"
            )
        return pa.table(connection.sql(load_reference_sql(name)))
