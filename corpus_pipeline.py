"""Build a training mix: filter toxic, near-duplicate and contaminated documents, redact secrets, and mix sources.

Each stage takes the previous stage's output and reads any labels or benchmark from the dataset folder. Null text is
treated as empty, which every stage accepts, and long texts are never truncated. Duplicate rows are processed
identically, except that ``near_dedup`` keeps only one. Extra columns pass through, but the mixing stage overwrites an
existing ``epoch`` column. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATASET OUTPUT
"""

from __future__ import annotations

import argparse
import tempfile

from pyspark.sql import DataFrame, SparkSession

from hoopmart.llm.corpus import Workspace, persist_result, read_table
from hoopmart.llm.decontamination import drop_contaminated
from hoopmart.llm.minhash import drop_near_duplicates
from hoopmart.llm.mixing import assign_cyclic_weights, mix_sources
from hoopmart.llm.queries import IS_HELD_OUT
from hoopmart.llm.secret_examples import generate_seed_findings
from hoopmart.llm.secret_scan import train_secret_forest, with_redacted_text
from hoopmart.llm.toxicity import drop_toxic
from hoopmart.llm.toxicity_training import train_toxicity
from hoopmart.session import build_session
from hoopmart.storage.staging import use_local_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Keep all documents if none is labelled toxic."""
    train_labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return drop_toxic(docs, train_toxicity(docs, train_labels))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document's text without dropping any rows."""
    return with_redacted_text(docs, train_secret_forest(generate_seed_findings(spark)))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to cyclic weights of 1, 2, 3 and add an ``epoch`` column."""
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return persist_result(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    use_local_folder(tempfile.gettempdir())
    run(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
