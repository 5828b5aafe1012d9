import hashlib
import random

import corpus_pipeline
from duewatch.llm.__main__ import main
from duewatch.runtime import materialize, create_small_df
from tests.llm.corpus import random_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, digest string"
)


def write_corpus(spark, data_dir, documents, benchmark_text):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None, "x")
        for doc_id, text in documents
    ]
    create_small_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_documents(spark, output):
    # Build a synthetic corpus that exercises every stage.
    rng = random.Random(1)
    text_a, text_b, text_c, footer, benchmark_text = (
        random_text(rng, n_words) for n_words in (200, 50, 50, 8, 15)
    )
    expected_docs = [
        (1, f"{text_a}\n{footer}"),
        (2, text_b),
        (None, text_c),
        (3, random_text(rng, 50_000)),
    ]
    rows = [expected_docs[0], *[(2, f"{text_b}\n{footer}!")] * 2, *expected_docs[2:]]
    rows += [
        (10, None),
        (11, ""),
        (12, "404"),
        (20, text_a),
        (30, f"{text_a} and a few words more"),
    ]
    write_corpus(
        spark,
        output,
        [*rows, (40, f"{random_text(rng, 80)} {benchmark_text.upper()}")],
        benchmark_text,
    )

    docs = source_df = spark.read.parquet(f"{output}/documents.parquet")
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = materialize(stage(spark, docs, output))
        ids_after_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert ids_after_stage == [
        [0, 1, 2, 2, 3, 20, 30, 40],
        [0, 1, 2, 2, 3, 30, 40],
        [0, 1, 2, 3, 40],
        [0, 1, 2, 3],
        [0, 1, 2, 3],
    ]
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_docs
    }
    assert dict(docs.select("doc_id", "decoded_sha256").collect()) == digests


def test_query_runs_from_cli(spark, output):
    write_corpus(spark, output, [(1, "Hello world")], "item")
    main(["byte_pair_round_trip", "--data", output, "--output", output])
    assert spark.read.parquet(f"{output}/byte_pair_round_trip").first()[:2] == (1, 2)


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, output):
    write_corpus(spark, output, [(1, None), (2, "42")], "item")
    result = corpus_pipeline.run(spark, output)
    assert result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    assert result.collect() == []
