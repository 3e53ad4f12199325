from pyspark.sql import functions as F

import corpus_pipeline
from layover.llm import queries
from layover.operators.frames import materialized
from tests.llm import corpus
from tests.support import read_rows, collect_sorted


def test_each_stage_drops_targeted_cases_and_keeps_clean_documents(spark, sample):
    rows = read_rows(sample, "documents")
    labels = read_rows(sample, "labels")
    clean_ids = {row["doc_id"] for row in labels if row["quality"]}
    benchmark_text = read_rows(sample, "benchmark")[0]["text"]
    first, second = [
        row
        for row in rows
        if row["doc_id"] in clean_ids and 2000 < len(row["text"]) < 4000
    ][:2]
    # Synthetic documents, keyed by the stage that should drop them.
    texts_by_stage = {
        "language_id": [None, "", "1234 5678", "梦の中で会いましょう。" * 20],
        "quality": ["the " * 300],
        "near_duplicates": [first["text"], first["text"] + " The end."],
        "decontamination": [second["text"][:700] + " " + benchmark_text],
    }
    cases = {
        10_000 + 10 * stage + n: text
        for stage, texts in enumerate(texts_by_stage.values())
        for n, text in enumerate(texts)
    }
    synthetic_docs = corpus.documents(spark, cases.items(), "lang", "source")
    docs = queries.table(spark, sample, "documents").unionByName(
        synthetic_docs, allowMissingColumns=True
    )

    input_ids = {row["doc_id"] for row in rows} | set(cases)
    for stage_index, (name, stage) in enumerate(corpus_pipeline.PIPELINE_STAGES[:-1]):
        docs = materialized(stage(spark, docs, sample))
        output_ids = {doc_id for (doc_id,) in collect_sorted(docs, "doc_id")}
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert (input_ids - output_ids) & set(cases) == {
            case for case in cases if (case - 10_000) // 10 == stage_index
        }, name
        assert name == "near_duplicates" or len(
            (input_ids - output_ids) & clean_ids
        ) < 0.04 * len(clean_ids)
        input_ids = output_ids


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, sample, tmp_path):
    for name, rows in {"odd": corpus.EDGE_CASE_ROWS, "empty": []}.items():
        docs = corpus.documents(spark, [(*row, "en") for row in rows], "lang", "source")
        docs.withColumn("n_chars", F.length("text")).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        for table in ("labels", "benchmark"):
            queries.table(spark, sample, table).filter(F.lit(False)).write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
    encoded = collect_sorted(
        corpus_pipeline.run(spark, f"{tmp_path}/odd"), "doc_id", "round_trip"
    )
    assert encoded == sorted(
        [(doc_id, True) for doc_id in (903, 904, 905, 906, 907, 907, None)], key=repr
    )
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").isEmpty()
