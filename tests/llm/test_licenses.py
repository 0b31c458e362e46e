"""Test the license scan against exact containment scores for every template and text."""

import random
import re

import pytest

from kinrank.llm import queries
from kinrank.llm.license_templates import COMMON_LICENSES, Template
from kinrank.llm.licenses import (
    TemplateIndex,
    min_bands_for_recall,
    least_similarity,
    scan_licenses,
)
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

INDEX = TemplateIndex(COMMON_LICENSES, containment=0.8, recall=0.999)


def containment(template: str, text: str) -> float:
    template_ngrams, text_ngrams = (
        re.findall(r"[^\W_]+", content.lower()) for content in (template, text)
    )
    ngram_size = min(5, len(template_ngrams))
    template_ngrams, text_ngrams = (
        set(zip(*(tokens[n:] for n in range(ngram_size))))
        for tokens in (template_ngrams, text_ngrams)
    )
    return len(template_ngrams & text_ngrams) / len(template_ngrams)


@pytest.mark.parametrize("template_words", [3, 4, 5, 8, 500])
def test_band_count_is_minimal_for_target_recall(template_words):
    similarity = least_similarity(template_words)
    num_bands = min_bands_for_recall(similarity, 0.999)
    assert (
        (1 - similarity**2) ** num_bands
        <= 0.001
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_each_template_matches_itself_at_any_offset():
    cases = [(template, offset) for template in COMMON_LICENSES for offset in range(5)]
    texts = [
        f"{make_prose(n, offset)}\n{t.text} {make_prose(-n, 9)}"
        for n, (t, offset) in enumerate(cases)
    ]
    actual = [
        [match[:3] for match in matches]
        for matches in INDEX.scan([t.encode() for t in texts])
    ]
    assert actual == [[(template.license, 1, offset)] for template, offset in cases]


def test_edited_notice_matches_agree_with_exact_containment():
    rng = random.Random(1)
    templates = [
        Template(f"made-up-{n}", make_prose(1000 + n, 30 + 20 * n)) for n in range(6)
    ]
    texts = []
    for n in range(300):
        notice = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(len(notice))
            notice[start : start + rng.randint(0, 2)] = ["edit"] * rng.randint(0, 2)
        texts.append(
            f"{make_prose(n, n)} {' '.join(notice)} {make_prose(-n - 1, n % 7)}"
        )
    actual = TemplateIndex(templates, 0.8, 0.999).scan(
        [text.encode() for text in texts]
    )
    scores_per_text = [
        [(t.license, containment(t.text, text)) for t in templates] for text in texts
    ]
    expected = [
        [pair for pair in scores if pair[1] >= 0.8] for scores in scores_per_text
    ]
    assert 50 < sum(map(len, expected)) < 250
    assert [[match[:2] for match in matches] for matches in actual] == expected


def test_matches_do_not_span_documents():
    assert INDEX.scan([b"all rights", b"reserved", b"", b"all"]) == [[]] * 4


def test_rejects_templates_below_minimum_length():
    with pytest.raises(ValueError):
        TemplateIndex([Template("MIT", "MIT License")], 0.8, 0.999)


def test_handles_edge_case_rows(spark):
    two_license_text = (
        f"ALL RIGHTS\nRESERVED {make_prose(1, 400_000)} Released under the MIT license"
    )
    corpus = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (1, two_license_text)]),
        "matches",
        "licenses",
    )
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + [
        (1, ["LicenseRef-Proprietary", "MIT"])
    ]
    assert_same_rows(
        scan_licenses(corpus).select("doc_id", "licenses").collect(), expected
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_license_report_on_sample_corpus(spark):
    license_phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-Proprietary": "All rights reserved",
        "MIT": "MIT License",
    }
    folder = data_dir("sf0.01")
    expected = [
        (
            doc_id,
            [
                license_id
                for license_id, phrase in license_phrases.items()
                if containment(phrase, text)
            ],
        )
        for doc_id, text in fetch(folder, "SELECT doc_id, text FROM documents")
    ]
    report = queries.license_notices(spark, folder).select("doc_id", "licenses")
    assert_same_rows(report.collect(), expected)
