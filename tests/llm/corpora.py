"""Small synthetic corpora of random words, and brute-force reference helpers."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from hoopmart.llm.queries import load_reference_sql

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "size",
    "words",
    "score",
    "rank",
    "key",
    "cut",
    "scan",
    "bytes",
    "row_id",
    "kept",
    "weight",
    "start",
    "part",
    "node",
    "c",
    "i",
    "gaps",
    "features",
    "toxic",
    "entry",
    "turns",
    "vector",
    "epoch",
    "n_candidates",
    "n_secrets",
    "n_hits",
    "point",
    "shard",
    "count",
)
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "without an id"),
    (9004, "twice"),
    (9004, "twice"),
]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def table(spark, rows, **columns: pa.DataType):
    """Create a three-partition DataFrame from the rows, with `CONFLICTING_COLUMNS` appended."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def with_broken_utf8(df):
    """Append an invalid UTF-8 byte to each text to simulate corrupt input."""
    return df.selectExpr("doc_id", "text || ' ' || CAST(X'FF' AS string) AS text")


def count_rows(df, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_sql(df, name: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = conn.sql(load_reference_sql(name))
        assert count_rows(df, *expected.columns) == Counter(expected.fetchall())


def assert_no_python_udfs(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
