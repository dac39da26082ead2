import sentencepiece

import corpus_pipeline
from swipewatch.llm import queries
from swipewatch.sources.scratch import materialize
from tests.llm.corpus import awkward, documents, lower, sorted_tuples
from tests.llm.test_simhash import reference_components, reference_simhash


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tokenizer_dir
):
    docs = queries.read_documents(spark, sample_dir)
    filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, docs, sample_dir
    )

    label_rows = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    passed_ids = {row.doc_id for row in filtered}
    assert sum(
        (row.doc_id in passed_ids) != row.quality for row in label_rows
    ) <= 0.02 * len(label_rows)

    latest_by_text = {lower(row.text): row for row in sorted(filtered)}
    assert sorted_tuples(exact_deduped) == sorted_tuples(latest_by_text.values())

    exact_deduped.sort()
    roots = set(
        reference_components([reference_simhash(row.text) for row in exact_deduped])
    )
    assert sorted_tuples(near_deduped) == sorted_tuples(exact_deduped[i] for i in roots)
    assert len(near_deduped) < len(exact_deduped) < len(filtered) < docs.count()

    assert set(mixed) < set(near_deduped)
    processor = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, processor.encode(row.text)) for row in mixed
    )
    assert sorted_tuples(
        corpus_pipeline.run(spark, sample_dir).collect()
    ) == sorted_tuples(encoded)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    spark.createDataFrame(
        [(6, 1), (7, None)], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs, rows = awkward(spark)
    docs = docs.withColumn("crawl.url", docs["source"])
    filtered, *_, encoded = run_stages(spark, docs, str(tmp_path))
    assert (
        len(filtered) == len(rows)
        and encoded
        and all(row.round_trip for row in encoded)
    )


def test_empty_input(spark, sample_dir):
    assert run_stages(spark, documents(spark, []), sample_dir) == [[]] * 5
