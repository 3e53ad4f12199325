import pytest

from layover.llm import license_templates, licenses, queries, statements
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_sorted


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_template_join_matches_brute_force(spark, percent):
    templates = [
        corpus.random_words(seed, size, 12)
        for seed, size in enumerate([2, 3, 6, 9, 14])
    ]
    texts = [
        corpus.random_words(100 + seed, seed, 12) + templates[seed % 5][seed % 3 :]
        for seed in range(90)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text), 14):
            block = set(list(zip(text, text[1:]))[start : start + 28])
            for template_id, bigrams in enumerate(
                set(zip(words, words[1:])) for words in templates
            ):
                if 100 * len(bigrams & block) >= percent * len(bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            "any",
                            len(bigrams & block) / len(bigrams),
                        )
                    )
    docs = corpus.documents(spark, enumerate(map(" ".join, texts)))
    result = licenses.scan_licenses(
        docs, [("any", " ".join(words)) for words in templates], {}, percent / 100
    )
    assert len(expected) > 30 and collect_sorted(
        result.selectExpr("doc_id", "inline(matches)")
    ) == sorted(expected, key=repr)


def test_detects_notices_and_phrases_among_edge_case_rows(spark):
    notice = "Permission is hereby granted, free of charge,\n * to ANY person obtaining a copy of this work and"
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, f"{corpus.LONG_TEXT} {notice} associated documentation files"),
        (2, "MIT-License; the mit_license, the Apache licence and the general public"),
        (3, "license. Rights are all reserved"),
    ]
    result = licenses.scan_licenses(corpus.documents(spark, rows))
    assert result.count() == len(rows)
    assert collect_sorted(
        result.selectExpr("doc_id", "explode(array_distinct(matches.label))")
    ) == [(1, "mit")]
    assert collect_sorted(result.selectExpr("doc_id", "n_words", "inline(places)")) == [
        (2, 12, 0, "mit"),
        (2, 12, 3, "mit"),
    ]
    assert licenses.scan_licenses(corpus.documents(spark, [])).isEmpty()


def test_reflowed_and_edited_notices_match_only_their_own_license(spark):
    rows, labels = [], list(license_templates.NOTICES)
    for doc_id, notice in enumerate(license_templates.NOTICES.values()):
        # Synthetic input: the notice formatted as a code comment, with every twentieth word replaced.
        words = [
            "changed" if position % 20 == 10 else word
            for position, word in enumerate(notice.split())
        ]
        rows.append(
            (
                doc_id,
                " ".join(corpus.random_words(doc_id, 170))
                + "\n * "
                + "\n * ".join(words),
            )
        )
    matches = (
        licenses.scan_licenses(corpus.documents(spark, rows))
        .selectExpr("doc_id", "inline(matches)")
        .collect()
    )
    assert {(row.doc_id, row.label) for row in matches} == set(enumerate(labels))
    assert {row.template for row in matches if row.template == row.doc_id} == set(
        range(len(labels))
    )


def test_short_license_names_require_consecutive_words(spark):
    rows = [
        (1, "they kept all rights; the mineral rights reserved to the crown"),
        (2, "// SPDX-License-Identifier: BSD-3-Clause"),
        (3, "All Rights Reserved. Pictures: CC-BY-SA-4.0, and all rights"),
        (4, "reserved"),
    ]
    result = licenses.scan_licenses(
        corpus.documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert result.filter("size(matches) + size(places) > 0").isEmpty()
    expected = [
        (2, 0, "bsd"),
        (2, 3, "bsd"),
        (3, 0, "all-rights-reserved"),
        (3, 4, "cc-by-sa"),
    ]
    assert collect_sorted(result.selectExpr("doc_id", "inline(names)")) == expected


def test_query_matches_reference_sql_and_adds_labels(spark, sample):
    result = queries.license_findings(spark, sample)
    expected = (
        corpus.connect_duckdb(sample).sql(statements.NAMED_LICENSES).to_arrow_table()
    )
    assert_rows_equal(result.drop("labels", "score"), expected)
    assert {("cc-by-nc",), ("all-rights-reserved",), ("mit",)} <= set(
        collect_sorted(result, "labels")
    )
