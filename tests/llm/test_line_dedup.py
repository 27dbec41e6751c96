import random
from itertools import combinations

from dialhouse.llm import line_dedup
from dialhouse.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_multiset


def lines(count, seed):
    return [generate_text(6, f"{seed}/{i}") for i in range(count)]


def find_long_runs(doc_lines):
    """Map each span of over 50 words that starts and ends on a non-blank line to its per-line word counts."""
    word_counts = [len(line.split()) for line in doc_lines]
    runs = {
        (start, stop): word_counts[start:stop]
        for start, stop in combinations(range(len(doc_lines) + 1), 2)
    }
    return {
        span: counts
        for span, counts in runs.items()
        if counts[0] and counts[-1] and sum(counts) > 50
    }


def brute_force_dedup(rows):
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(rows):
        doc_lines, dropped_indices = text.encode().split(b"\n"), set()
        runs = find_long_runs(doc_lines).items()
        minimal_spans = [
            span
            for span, counts in runs
            if sum(counts) - max(counts[0], counts[-1]) <= 50
        ]
        for start, stop in sorted({*ChunkingConfig().split(doc_lines), *minimal_spans}):
            content = b"\n".join(doc_lines[start:stop])
            if content in seen:
                dropped_indices.update(range(start, stop))
            seen.add(content)
        deduped_texts[doc_id] = b"\n".join(
            line for i, line in enumerate(doc_lines) if i not in dropped_indices
        ).decode()
    return deduped_texts


def test_chunk_boundaries_resynchronize_after_prepended_lines():
    body = lines(300, "body")

    def get_chunks(prefix_lines):
        doc_lines = [line.encode() for line in prefix_lines + body]
        return {
            tuple(doc_lines[start:stop])
            for start, stop in ChunkingConfig().split(doc_lines)
        }

    assert len(get_chunks([])) > 80
    assert all(
        len(get_chunks([]) - get_chunks(lines(count, "before"))) <= 3
        for count in range(1, 12)
    )


def test_matches_sequential_dedup_keeping_first_occurrences(either_spark, make_table):
    rng = random.Random(4)
    blocks = [lines(rng.randint(1, 12), seed) for seed in range(12)] + [
        [generate_text(60, 1)],
        ["", " "],
        ["}"] * 4,
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                sum(rng.choices(blocks, k=4), lines(rng.randrange(3), f"own{doc_id}é"))
            ),
        )
        for doc_id in range(120)
    ]
    deduped_df = remove_repeated_chunks(make_table("documents", rows, either_spark))
    expected = brute_force_dedup(rows)
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected
    assert sum(map(len, expected.values())) < 0.6 * sum(len(text) for _, text in rows)


def test_removes_entire_multiline_passage_regardless_of_context(
    either_spark, make_table
):
    rng, rows, expected = random.Random(6), [], {}
    passage_word_counts = [
        [30, 30, 1],
        [1, 30, 30],
        [2, 60, 2],
        [25, 0, 26],
        [1, 50],
        [50, 1],
    ]
    passage_word_counts += [
        [rng.randint(50 // count + 1, 35) for _ in range(count)]
        for count in [2, 3, 4, 5, 6] * 8
    ]
    for passage_id, words_per_line in enumerate(passage_word_counts):
        passage = [
            generate_text(word_count, f"passage{passage_id}/{i}")
            for i, word_count in enumerate(words_per_line)
        ]
        for doc_id, retained_lines in ((passage_id, passage), (100 + passage_id, [])):
            before, after = (
                lines(rng.randrange(5), f"{side}{doc_id}")
                for side in ("before", "after")
            )
            rows.append((doc_id, "\n".join(before + passage + after)))
            expected[doc_id] = "\n".join(before + retained_lines + after)
    deduped_df = remove_repeated_chunks(make_table("documents", rows, either_spark))
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_keeps_distinct_chunks_on_hash_collision(make_table, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda content: 7)
    rows = [
        (1, generate_text(60, 1)),
        (2, generate_text(60, 2)),
        (3, generate_text(60, 2)),
    ]
    deduped_df = remove_repeated_chunks(make_table("documents", rows))
    assert collect_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [*rows[:2], (3, "")]
    )


def test_removes_repeated_paragraphs_but_short_lines_only_in_repeated_context(
    make_table,
):
    short_line = generate_text(50, 1)
    paragraph = generate_text(51, 2)
    footer = generate_text(5, 3)
    text = f"{short_line}\n{paragraph}\n{footer}"
    docs_df = make_table(
        "documents", [(1, text), (2, f"{footer}\n{paragraph}\n{short_line}"), (3, text)]
    )
    first, reordered, duplicate = (
        remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed, first.n_chars) == (text, [], None)
    assert (reordered.text, reordered.removed) == (f"{footer}\n{short_line}", [(1, 2)])
    assert (duplicate.text, duplicate.removed, duplicate.n_chars) == ("", [(0, 3)], 0)


def test_handles_edge_case_rows_and_preserves_other_columns(make_table):
    shared_text = generate_text(60, 1)
    other_text = generate_text(60, 2)
    long_text = "\n".join([generate_text(60, 3)] * 6000)
    rows = [
        (1, None),
        (2, ""),
        (None, shared_text),
        (3, shared_text),
        (4, other_text),
        (4, other_text),
        (4, "x"),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(make_table("documents", rows))
    deduped_df = remove_repeated_chunks(docs_df, spans_column=None, drop_emptied=True)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(
        (*row[:2], *row[5:]) for row in deduped_df.collect()
    ) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [*rows[:3], *rows[4:7], (5, generate_text(60, 3))]
    )
