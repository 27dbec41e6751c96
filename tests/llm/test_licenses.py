import random
import re

import pytest

from dialhouse.llm.license_notices import LICENSE_NOTICES, MARKER_PHRASES
from dialhouse.llm.licenses import scan_licenses
from tests.llm.support import generate_text, with_conflicting_columns

LICENSE_NOTICE = (
    "made-up",
    "{alpha beta} gamma delta epsilon zeta eta theta iota kappa {lambda mu}",
)


def get_license_matches(make_table, texts, *args, **kwargs):
    docs_df = make_table("documents", enumerate(texts))
    return [
        row.matches
        for row in scan_licenses(docs_df, *args, **kwargs).orderBy("doc_id").collect()
    ]


def test_detects_every_embedded_notice_regardless_of_case_and_wrapping(make_table):
    notices = (
        re.sub("[{}]", "", template).upper().replace(" ", "\n * ")
        for _, template in LICENSE_NOTICES
    )
    matches_per_doc = get_license_matches(
        make_table,
        (
            f"{generate_text(30, 1)} {notice} {generate_text(30, 2)}"
            for notice in notices
        ),
    )
    for template_id, matches in enumerate(matches_per_doc, len(MARKER_PHRASES)):
        assert [match.score for match in matches if match.template == template_id] == [
            1.0
        ]


def test_notice_match_tolerates_small_edits_but_requires_key_phrases_and_word_order(
    make_table,
):
    texts = [
        "x alpha beta gamma delta by Jane Roe epsilon zeta eta theta iota kappa lambda mu",
        "alpha beta gamma delta epsilon eta theta iota kappa lambda mu",
        "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda not mu",
        "lambda mu kappa iota theta eta zeta epsilon delta gamma alpha beta",
        "alpha beta x x x x x x x x lambda mu",
    ]
    with_insertion, with_deletion, *rejected = get_license_matches(
        make_table, texts, [LICENSE_NOTICE]
    )
    assert [tuple(match) for match in with_insertion] == [(0, "made-up", 1, 1.0)]
    assert 0.8 <= with_deletion[0].score < 1 and rejected == [[], [], []]


def test_marker_phrases_are_found_at_exact_word_offsets(make_table):
    rng = random.Random(2)
    words = [
        "cc",
        "CC",
        "by",
        "all",
        "rights",
        "Reserved",
        "general public",
        "license",
        "é",
        "\u00a0",
        "7",
    ]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "-", "\n", "_", "\0", ""])
            for _ in range(length)
        )
        for length in [*range(60), 20_000]
    ]
    phrases = [template.strip("{}").lower().split() for _, template in MARKER_PHRASES]
    for text, matches in zip(
        texts, get_license_matches(make_table, texts, MARKER_PHRASES)
    ):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        assert [(match.word, match.template) for match in matches] == [
            (offset, template_id)
            for offset in range(len(tokens))
            for template_id, phrase in enumerate(phrases)
            if tokens[offset : offset + len(phrase)] == phrase
        ]


def test_preserves_edge_case_rows_and_never_matches_across_documents(make_table):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (3, "cc"),
        (3, "cc"),
        (4, "by"),
        (5, "by"),
        (6, "by"),
    ]
    rows.append((7, "word " * 700_000 + "cc by"))
    scanned_df = scan_licenses(
        with_conflicting_columns(make_table("documents", rows))
    ).orderBy("doc_id")
    assert [
        (row.n_words, [match.word for match in row.matches])
        for row in scanned_df.collect()
    ] == [(2, [0]), (0, []), (0, []), *[(1, [])] * 5, (700_002, [700_000])]


def test_rejects_notice_without_key_phrase(make_table):
    with pytest.raises(ValueError, match="no key phrase"):
        get_license_matches(make_table, [], [("made-up", "no braces")])
