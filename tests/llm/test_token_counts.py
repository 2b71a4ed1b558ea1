"""Tests for token counting, checked against the reference tokenizer libraries."""

import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from macroseries.llm.pretokens import LengthTable, Vocabulary
from macroseries.llm.queries import TOKENIZER_FILE, token_counts
from macroseries.llm.token_counts import LookupSizes, FallbackCache, count_tokens
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return [
            len(ids)
            for ids in SentencePieceProcessor(
                model_file=get_tokenizer_path(name)
            ).encode(texts)
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def generate_edge_case_texts():
    """Generate random mixes of whitespace, punctuation, non-ASCII text and special tokens."""
    fragments = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u3000",
        "\u2003",
        "\x85",
        "▁",
    ]
    fragments += [
        "the",
        "The",
        "'s",
        "é",
        "à",
        "мир",
        "世界",
        "🙂",
        "12",
        ");",
        "<s>",
        "<|endoftext|>",
    ]
    fragments += ["fifteen_letters", "sixteen__letters", "e\u0301", "\x1c", "\0"]
    rng = Random(5)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)]


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer(spark, name):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "x" * 20_000,
        " ".join(generate_words(1, 30_000)),
    ]
    texts += generate_edge_case_texts()
    docs = documents(spark, enumerate(texts)).withColumnRenamed("source", "n_tokens")
    counts_df = count_tokens(
        docs, get_tokenizer_path(name), LookupSizes(200, 50, sample_docs=1000)
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(name, texts))
    )
    assert counts_df.columns == docs.columns
    assert_clashing_columns_preserved(counts_df)


def test_length_table_matches_only_stored_keys():
    lengths = {f"{n}".encode() * (1 + n % 3): n % 16 for n in range(3000)} | {
        b"a" * 15: 3
    }
    missing_keys = [b"a" * 16, b"a" * 14, b"0\0", b"x"]
    pretokens = Vocabulary(True, b"").split([*lengths, *missing_keys])
    assert LengthTable.of(lengths).look_up(pretokens).tolist() == [
        *lengths.values(),
        *[-1] * 4,
    ]
    assert set(LengthTable.of({}).look_up(pretokens)) == {-1}


def test_cache_encodes_each_miss_once_and_evicts_at_capacity():
    encoded = []
    cache = FallbackCache(
        lambda batch: encoded.extend(batch) or list(map(len, batch)), capacity=2
    )
    assert cache.look_up([b"a", b"bb", b"a"]) + cache.look_up([b"bb"]) == [1, 2, 1, 2]
    assert sorted(encoded) == [b"a", b"bb"]
    assert cache.look_up([b"ccc"]) + cache.look_up([b"a"]) == [3, 1]
    assert encoded[2:] == [b"ccc", b"a"]


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(TOKENIZER_FILE)).collect()
        == []
    )
    with pytest.raises(ValueError, match="tiktoken"):
        count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_counts_sample_data_without_shuffle(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    counts_df = token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in zip(
            ids, texts, reference_token_counts(TOKENIZER_FILE, texts)
        )
    ]
