"""Shared Spark utilities for the operators: table loading, row keys and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.storage.staging import Staging

ROW_KEY = ("row_id", "row_variant")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def row_key(id_column: str = "doc_id") -> list[str]:
    """Return non-null ``ROW_KEY`` expressions that distinguish texts even when ids are null or duplicated."""
    return [
        f"{expr} AS {name}"
        for name, expr in zip(ROW_KEY, _key_value_exprs(id_column, "text"))
    ]


def exclude_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents against ``keys`` on ``ROW_KEY``."""
    condition = " AND ".join(
        f"{expr} = unwanted.{name}"
        for name, expr in zip(ROW_KEY, _key_value_exprs("own.doc_id", "own.text"))
    )
    return documents.alias("own").join(
        keys.select(*ROW_KEY).alias("unwanted"), F.expr(condition), "left_anti"
    )


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(documents: DataFrame, text_expr: str) -> DataFrame:
    """Replace ``text`` with a SQL expression, updating ``n_chars`` (if present) where the length changes."""
    columns = {"text": F.expr(text_expr)}
    if "n_chars" in documents.columns:
        length = F.expr(
            f"IF(length({text_expr}) <=> length(text), n_chars, length({text_expr}))"
        )
        columns["n_chars"] = length.cast(documents.schema["n_chars"].dataType)
    return documents.withColumns(columns)


class Workspace(Staging):
    """Staging that cleans up a step's shuffle files as soon as its table is written.

    Spark otherwise keeps them until the next garbage collection, so a multi-step job would need disk for all of them.
    """

    def stage_measured(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().stage_measured(rows, **metric_exprs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def persist_result(rows: DataFrame) -> DataFrame:
    """Materialise a result in a staging table that, like a checkpoint, stays readable after the call returns."""
    return Workspace(rows.sparkSession).stage(rows)


def _key_value_exprs(id_column: str, text_column: str) -> tuple[str, str]:
    return f"coalesce({id_column}, xxhash64({text_column}))", f"hash({text_column})"
