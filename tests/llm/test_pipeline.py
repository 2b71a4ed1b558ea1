"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    generate_words,
)
from tests.support import collect_sorted_rows


def write_corpus(spark, data_dir, docs, labels, items):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_removes_only_duplicate_contaminated_and_low_quality_documents(spark, tmp_path):
    clean_docs = {n: generate_words(n, 80) for n in range(40)} | {
        None: generate_words("nameless", 80)
    }
    item = generate_words("item", 20)
    bad_docs = {
        100: clean_docs[0],
        101: replace_words(clean_docs[1], [40]),
        102: [*generate_words("leak", 20_000), *item],
    }
    docs = [(n, " ".join(words), None) for n, words in (clean_docs | bad_docs).items()]
    docs += [
        docs[2],
        *((n, "$$$ ".join(generate_words(n, 80)), "spam") for n in range(200, 220)),
    ]
    docs += [(220, None, None), (221, "", None)]
    labels = [(n, int(n < 200)) for n in (*range(30), *range(205, 222))]
    data_dir = write_corpus(spark, tmp_path, docs, labels, [(1, " ".join(item))])

    corpus_pipeline.main(["--input", data_dir, "--output", f"{tmp_path}/shards"])
    result_df = spark.read.parquet(f"{tmp_path}/shards")
    assert result_df.columns == [*documents(spark, []).columns, "slot", "shard"]
    assert_clashing_columns_preserved(result_df)
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    )
    assert copy_counts.keys() == clean_docs.keys() and set(copy_counts.values()) == {
        1,
        2,
    }
    assert abs(copy_counts.total() - 1.5 * len(clean_docs)) < 1
    assert (
        len(set(collect_sorted_rows(result_df, "shard", "slot"))) == copy_counts.total()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
