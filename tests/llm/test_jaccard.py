import random
from itertools import combinations

import pytest

from dialhouse.llm import jaccard, shingles
from dialhouse.llm.jaccard import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset, collect_multiset


def shingle_set(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_links(texts, threshold=0.75, shingle_size=5):
    sets = [shingle_set(text, shingle_size) for text in texts]
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_groups(texts, threshold=0.75, shingle_size=5):
    groups = {doc_id: {doc_id} for doc_id in range(len(texts))}
    for a, b in brute_force_links(texts, threshold, shingle_size):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (i, len(shingle_set(text, shingle_size)), min(groups[i]))
        for i, text in enumerate(texts)
    )


def generate_near_duplicate_texts():
    """Generate texts of varying length, edited so similarities fall above and below the threshold."""
    rng, texts = random.Random(11), []
    for seed, length in enumerate([1, 4, 5, 8, 12, 30, 60, 60, 200, 1500]):
        for _ in range(4 if length > 200 else 30):
            words = generate_text(length, seed).split()
            words = words[: len(words) - rng.randrange(length // 3 + 1)]
            for _ in range(rng.randrange(length // 25 + 2)):
                words.insert(
                    rng.randint(0, len(words)), rng.choice(["x", "X", "É", "é\u00a0y"])
                )
            texts.append(
                rng.choice(" \n\t").join(words)
                + rng.choice(["", "", " " + generate_text(25, "footer")])
            )
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_across_shards(
    either_spark, make_table, monkeypatch
):
    monkeypatch.setattr(shingles, "_MAX_SHARD_BYTES", 10_000)
    texts = generate_near_duplicate_texts()
    groups_df = group_near_duplicates(
        make_table("documents", enumerate(texts), either_spark)
    )
    assert collect_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(texts)


def test_finds_links_missed_by_initial_tile_ring_pass(make_table):
    rng = random.Random(12)
    words = generate_text(16, 1).split()
    texts = [" ".join(rng.sample(words, rng.randint(6, 9))) for _ in range(150)]
    groups_df = group_near_duplicates(
        make_table("documents", enumerate(texts)),
        SimilarityConfig(0.7, 1, block_sets=3),
    )
    assert collect_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(texts, 0.7, 1)


def test_similar_pairs_and_membership_cover_all_links(make_table):
    texts = generate_near_duplicate_texts()
    links_df, members_df = find_similar_pairs(
        make_table("documents", enumerate(texts)), SimilarityConfig(block_sets=8)
    )
    set_id_by_doc = dict(members_df.select("doc_id", "set_id").collect())
    assert collect_multiset(links_df) == to_multiset(
        {
            (*sorted((set_id_by_doc[a], set_id_by_doc[b])), similarity)
            for (a, b), similarity in brute_force_links(texts).items()
            if texts[a] != texts[b]
        }
    )


def test_link_counts_include_exact_duplicates_but_not_empty_texts(make_table):
    texts = [
        "",
        "",
        "1 2 3 4 5 6 7",
        *["1 2 3 4 5 6 7 8"] * 3,
        "1 2 3 4 5 6 7 8 9",
        "alone",
    ]
    link_counts_df = count_links(make_table("documents", enumerate(texts)))
    assert collect_multiset(link_counts_df) == to_multiset(
        enumerate([0, 0, 3, 4, 4, 4, 3, 0])
    )


def test_tile_count_is_linear_for_large_near_duplicate_group(make_table, monkeypatch):
    original_compare = jaccard._compare
    tile_assignment_counts = []

    def compare_spy(members_df, *args):
        tile_assignment_counts.append(
            members_df.selectExpr("coalesce(sum(size(tiles)), 0)").first()[0]
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    docs_df = make_table(
        "documents", ((i, f"{generate_text(60, 1)} {i}") for i in range(3000))
    )
    groups_df = group_near_duplicates(docs_df, SimilarityConfig(block_sets=16))
    assert (
        collect_multiset(groups_df, "component_id") == {(0,): 3000}
        and sum(tile_assignment_counts) < 3 * 3000
    )


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(make_table):
    long_text = generate_text(300_000, 1)
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "other"),
        (None, "alone"),
        (6, long_text),
    ]
    retained_rows += [(8, "1 2 3 4 5 6 7"), (10, "a b c d e f"), (11, "a b c d e f g")]
    duplicate_rows = [
        (4, "a b"),
        (5, "A\tB"),
        (None, "a b"),
        (7, long_text + " end"),
        (9, "1 2 3 4 5 6 7 8"),
    ]
    docs_df = with_conflicting_columns(
        make_table("documents", retained_rows + duplicate_rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and collect_multiset(
        deduped_df, "doc_id", "text"
    ) == to_multiset(retained_rows)


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0)
