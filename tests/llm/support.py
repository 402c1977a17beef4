"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
from itertools import product

import duckdb
import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df
from tillhouse import plain_sql
from tillhouse.llm.corpus import SCHEMAS

VOCABULARY = [
    "".join(parts)
    for parts in product(
        "bdgklmnprsvz", "aeioué", "bdgklmnprsvz", ("a", "o", "ü", "en")
    )
]
PYTHON_PLAN_NODES = ("EvalPython", "InArrow", "InPandas")


def generate_text(seed, n_words):
    """Generate seeded random text. Different seeds are very unlikely to share a word sequence."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text, rng, n_edits):
    """Randomly replace, delete or insert words in ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a DataFrame from a mapping of document ID to text."""
    return create_df(spark, texts.items(), "doc_id bigint, text string")


def write_corpus(folder, **tables):
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_reference_sql(folder, query_name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return connection.execute(plain_sql.load_statement(query_name)).fetchall()


def collect_removed_runs(df):
    return {
        row.doc_id: list(map(tuple, row.removed))
        for row in df.select("doc_id", "removed").collect()
    }
