"""Tests for benchmark decontamination."""

import re

import pytest

from macroseries.llm import decontamination
from macroseries.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_benchmark_items,
)
from macroseries.llm.queries import benchmark_overlaps
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    generate_words,
    read_sample_rows,
    shingles,
)
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(docs, items, width=5, threshold=0.8):
    def to_shingle_sets(rows):
        return [
            (key, shingles(re.findall(r"[^\W_]+", text.lower()), width))
            for key, text in rows
        ]

    item_sets = to_shingle_sets(items)
    return sorted(
        (
            doc_id,
            item_id,
            len(doc_set & item_set),
            len(doc_set & item_set) / len(item_set),
        )
        for doc_id, doc_set in to_shingle_sets(docs)
        for item_id, item_set in item_sets
        if len(doc_set & item_set) / len(item_set) >= threshold
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.5), (5, 1.0)])
def test_matches_brute_force_across_item_and_document_sizes(spark, width, threshold):
    items = {
        length: generate_words(f"item{length}", length)
        for length in (5, 9, 14, 29, 54, 120, 700)
    }
    passages = [
        [
            *generate_words(f"{length}/{padding}", padding),
            *replace_words(words, range(start, length, step)),
        ]
        for length, words in items.items()
        for padding in (0, 40, 3000)
        for start, step in ((length, 1), (0, 1000), (12, 26), (6, 22), (3, 6))
    ]
    docs = [(n, " ".join(words)) for n, words in enumerate(passages)]
    item_rows = [(length, " ".join(words)) for length, words in items.items()]
    matches_df = find_benchmark_items(
        documents(spark, docs),
        benchmark(spark, item_rows),
        OverlapConfig(width, threshold),
    )
    assert collect_sorted_rows(matches_df) == brute_force_overlaps(
        docs, item_rows, width, threshold
    )


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(spark):
    question = "Which of the naïve rivers flows past the old mill?"
    items = [
        *[(1, question)] * 2,
        (2, None),
        (3, ""),
        (4, "the"),
        (None, "three word item"),
    ]
    long_text = " ".join([*generate_words(1, 150_000), question])
    docs = [
        (1, None),
        (2, ""),
        (3, "the three word"),
        (4, long_text),
        (5, "clean"),
        (5, question),
    ]
    docs += [
        (None, "A three-word ITEM."),
        *[(6, question.upper().replace(" ", "\n"))] * 2,
    ]
    tables = documents(spark, docs), benchmark(spark, items)
    matches = collect_sorted_rows(find_benchmark_items(*tables), "doc_id", "item_id")
    assert matches == [(4, 1), (5, 1), (6, 1), (None, None)]
    clean_df = drop_contaminated(*tables)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [*docs[:3], (5, "clean")]
    assert clean_df.columns == tables[0].columns
    assert_clashing_columns_preserved(clean_df)


def test_boilerplate_generates_no_candidate_pairs_for_clean_documents(
    spark, monkeypatch
):
    phrase = "which of the following best describes the purpose of"
    items = [
        (n, " ".join([phrase, *generate_words(f"item{n}", 10 + n % 20)]))
        for n in range(2000)
    ]
    docs = [(n, " ".join([*generate_words(n, 50), phrase])) for n in range(1, 500)]
    docs.append((0, "\n".join(text for _, text in items)))
    original_verify = decontamination.verify_containment
    candidate_counts = []

    def count_and_verify(texts, pairs, *args):
        candidate_counts.append(pairs.distinct().count())
        return original_verify(texts, pairs, *args)

    monkeypatch.setattr(decontamination, "verify_containment", count_and_verify)
    matches_df = find_benchmark_items(documents(spark, docs), benchmark(spark, items))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (0, n) for n in range(2000)
    ]
    assert candidate_counts == [2000]


def test_finds_items_consisting_only_of_boilerplate(spark):
    words = generate_words("item", 24)
    items_df = benchmark(spark, [(n, " ".join(words)) for n in range(9)])
    docs_df = documents(spark, [(1, " ".join(words[4:])), (2, " ".join(words[5:]))])
    assert collect_sorted_rows(find_benchmark_items(docs_df, items_df)) == [
        (1, n, 16, 0.8) for n in range(9)
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five six")]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_benchmark_items(documents(spark, []), benchmark(spark, rows)).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_overlaps(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        read_sample_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    assert (
        expected
        and collect_sorted_rows(benchmark_overlaps(spark, sample_dir)) == expected
    )
