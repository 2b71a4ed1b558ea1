"""Tests for license detection."""

import re

import pytest

from macroseries.llm.license_notices import COMMON_NOTICES
from macroseries.llm.licenses import Bands, MatchConfig, find_licenses
from macroseries.llm.queries import license_scan
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_words,
    read_sample_rows,
    shingles,
)
from tests.support import collect_sorted_rows


def make_text_with_notice(seed, notice, offset):
    return " ".join(
        [*generate_words(seed, offset), notice, *generate_words(-seed, seed % 3)]
    )


@pytest.mark.parametrize("jaccard", [0.125, 0.3, 0.5, 0.625])
def test_lsh_bands_bound_false_negative_rate(jaccard):
    bands = Bands.guaranteeing(jaccard, 1e-5)
    assert (1 - jaccard**bands.rows) ** bands.count <= 1e-5
    assert (bands.rows > 1) == (jaccard >= 0.5)


def test_detects_every_notice_at_every_offset_without_false_positives(spark):
    notices = [(name, text) for name, texts in COMMON_NOTICES.items() for text in texts]
    cases = [(name, text, offset) for name, text in notices for offset in range(9)]
    docs = [
        (n, make_text_with_notice(n, text, offset))
        for n, (_, text, offset) in enumerate(cases)
    ]
    matches = collect_sorted_rows(find_licenses(documents(spark, docs)))
    assert matches == [(n, name, 1.0) for n, (name, *_) in enumerate(cases)]


@pytest.mark.parametrize("index_bytes", [2**24, 2**14])
def test_matches_brute_force_on_edited_notices(spark, monkeypatch, index_bytes):
    monkeypatch.setattr("macroseries.llm.licenses.MAX_BROADCAST_BYTES", index_bytes)
    notices = {
        f"own-{length}": generate_words(f"notice{length}", length)
        for length in (22, 40, 90)
    }
    passages = [
        replace_words(words, range(start, len(words), step))
        for words in notices.values()
        for start in (0, 3, 7)
        for step in (9, 13, 15, 17, 30)
    ]
    docs = [
        (n, make_text_with_notice(n, " ".join(words), n))
        for n, words in enumerate(passages)
    ]
    containment_scores = [
        (
            n,
            name,
            len(shingles(words, 3) & shingles(text.split(), 3))
            / len(shingles(words, 3)),
        )
        for n, text in docs
        for name, words in notices.items()
    ]
    expected = [match for match in containment_scores if match[2] >= 0.8]
    assert 10 < len(expected) < len(docs)
    notice_texts = {name: [" ".join(words)] for name, words in notices.items()}
    assert (
        collect_sorted_rows(find_licenses(documents(spark, docs), notice_texts))
        == expected
    )


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(spark):
    header = "/*\n * Licensed under the APACHE\n * License,  Version 2.0 */ All rights reserved."
    long_text = make_text_with_notice(1, "Released under the MIT License.", 150_000)
    docs = [(1, None), (2, ""), (3, "rights reserved"), (None, "all rights reserved")]
    docs += [(4, header), (4, header), (5, long_text)]
    assert collect_sorted_rows(
        find_licenses(documents(spark, docs)), "doc_id", "license"
    ) == [
        (4, "Apache-2.0"),
        (4, "LicenseRef-All-Rights-Reserved"),
        (5, "MIT"),
        (None, "LicenseRef-All-Rights-Reserved"),
    ]


def test_handles_empty_input_and_rejects_invalid_notices(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no notices"):
        find_licenses(documents(spark, []), {})
    with pytest.raises(ValueError, match="4 words"):
        find_licenses(documents(spark, []), match=MatchConfig(shingle_words=4))


def test_matches_regex_search_on_sample_data(spark, sample_dir):
    license_phrases = {
        "Apache-2.0": "Apache License Version 2 0",
        "CC-BY-NC-4.0": "CC BY NC 4 0",
        "GPL-3.0": "GNU General Public License version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (doc_id, name)
        for doc_id, text in sorted(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
        for name, phrase in license_phrases.items()
        if re.search(r"\W+".join(phrase.split()) + r"\b", text, re.IGNORECASE)
    ]
    assert (
        expected
        and collect_sorted_rows(license_scan(spark, sample_dir), "doc_id", "license")
        == expected
    )
