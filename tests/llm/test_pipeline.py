from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from hoopmart.llm.corpus import persist_result
from tests.llm.corpora import EDGE_CASE_TEXTS, count_rows, documents, generate_words


def write_dataset(spark, output_dir, rows, labels, items) -> str:
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    # The toxic text, benchmark item and secret token are synthetic.
    rng = random.Random(1)
    vocabulary = generate_words(1, 300)
    item = " ".join(generate_words(2, 25))
    token = hashlib.sha1(b"made up").hexdigest()
    texts = {doc_id: " ".join(rng.choices(vocabulary, k=80)) for doc_id in range(120)}
    toxic_ids = set(range(20))
    texts |= {doc_id: f"{texts[doc_id]} nitwit nitwit" for doc_id in toxic_ids}
    texts |= {
        31: texts[30],
        32: f"{texts[30]} more",
        40: f"{texts[40]} {item}",
        50: f'{texts[50]} token = "{token}"',
    }
    # This near-duplicate survives deduplication because its toxic original is filtered out first.
    texts[60] = texts[0].replace(" nitwit", "")
    texts[70] = " ".join(rng.choices(vocabulary, k=100_000))
    rows = [
        *((doc_id, text, "ab"[doc_id % 2]) for doc_id, text in texts.items()),
        *EDGE_CASE_TEXTS,
    ]
    dataset_dir = write_dataset(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts],
        [(1, item)],
    )

    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{dataset_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        prev_df, docs_df = docs_df, persist_result(stage(spark, docs_df, dataset_dir))
        assert docs_df.dtypes == prev_df.dtypes
        removed_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in count_rows(prev_df, "doc_id")
                - count_rows(docs_df, "doc_id")
            }
        )
    assert removed_ids_by_stage == [toxic_ids, {31, 32, 9004}, {40}, set()]
    redacted_rows = count_rows(docs_df, "doc_id", "text") - count_rows(
        prev_df, "doc_id", "text"
    )
    assert redacted_rows.keys() == {(50, texts[50].replace(token, "<SECRET>"))}

    word_count_expr = r"sum(regexp_count(text, '\\S+'))"
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, dataset_dir)
    assert (
        abs(
            mixed_df.selectExpr(word_count_expr).first()[0]
            - docs_df.selectExpr(word_count_expr).first()[0]
        )
        <= 1
    )
    assert count_rows(mixed_df.filter("doc_id = 33"), "epoch").keys() == {
        (0,),
        (1,),
        (2,),
    }


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [], [])).count()
        == 0
    )
