"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tastemap.llm import tables
from tastemap.sources.tables import from_rows, table_path

# Names that the operators use for internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "id",
    "record",
    "facts",
    "place",
    "part",
    "route",
    "routes",
    "node",
    "key",
    "count",
    "_route",
    "a.b",
]


def make_documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of documents, with sequential ids unless ``ids`` are given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return from_rows(spark, rows, "doc_id long, text string").repartition(3)


def make_vectors(spark, rows, element_type="double"):
    """Create a DataFrame of vectors from ``(id, embedding)`` pairs."""
    return from_rows(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def with_clashing_columns(rows):
    """Add ``CLASHING_COLUMNS`` to ``rows``, each holding its own name as a literal."""
    return rows.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def assert_clashing_columns_preserved(rows):
    """Assert that the columns added by :func:`with_clashing_columns` are unchanged in the collected rows."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ren tu sha po vin de or",
) -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a corpus directory."""
    connection = duckdb.connect()
    for table in tables.SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(data_dir, table)}')"
        )
    return pa.table(connection.sql(sql))


def get_physical_plan(rows) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
