"""Near-duplicate detection, checked against a brute-force all-pairs comparison on synthetic text."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import near_dedup, queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import SimilarityTest, signature_matrix, sketch_texts
from tallyhouse.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import values


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(texts, threshold_pct):
    def get_shingles(text):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left, right):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right), 1
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), root, n == root) for n, root in component_ids.items()
    )


def make_signature_pairs(num_shared, num_unique, num_pairs):
    """Build signatures for text pairs with `num_shared` common words and `num_unique` per side."""

    def make_signatures(side):
        words = [
            *map(str, range(num_shared)),
            *(f"{side}{n}" for n in range(num_unique)),
        ]
        texts = [
            " ".join(f"{pair}-{word}" for word in words).encode()
            for pair in range(num_pairs)
        ]
        return signature_matrix(sketch_texts(texts, 1).field("signature"))

    return make_signatures("left"), make_signatures("right")


def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    similarity_test = SimilarityTest(0.85, 1e-5, 1)
    similar = make_signature_pairs(170, 15, 2000)
    dissimilar = make_signature_pairs(100, 50, 500)
    match_rates = (similar[0] == similar[1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.85, abs=0.005)
    assert match_rates.std() == pytest.approx((0.85 * 0.15 / 256) ** 0.5, rel=0.1)
    assert (similarity_test.first_shared_band(*similar) >= 0).all() and len(
        similarity_test.survivors(*similar)
    ) == 2000
    assert len(similarity_test.survivors(*dissimilar)) == 0


def test_pruning_cutoff_matches_posterior():
    similarity_test = SimilarityTest(0.8, 0.08, 5)
    rates = np.linspace(0, 1, 200_001)

    def posterior(matches):
        likelihood = rates**matches * (1 - rates) ** (32 - matches)
        return likelihood[rates >= 0.8 + 0.2 / 256].sum() / likelihood.sum()

    assert (
        posterior(similarity_test.least_matches[0] - 1)
        < 0.01
        <= posterior(similarity_test.least_matches[0])
    )


@pytest.mark.parametrize("group_size", [20, 1000])
def test_connected_components_handles_chains_hubs_and_cycles(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr("tallyhouse.llm.components.LINKS_PER_GROUP", group_size)
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(100, 400)), (500, 500)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)]
    expected = reference_connected_components(range(1000), edges)
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert values(result_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_tiling_sparse_groups_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_WEIGHT", 3000)
    rng = random.Random(3)
    base_text = generate_text(1, 300)
    variants = [
        replace_words(base_text, *rng.sample(range(300), 5), mark=n) for n in range(40)
    ]
    near_copies = [
        replace_words(text, *rng.sample(range(300), 4), mark="twin")
        for text in variants
    ]
    chain = [
        replace_words(generate_text(2, 300), *range(0, 21 * step, 7))
        for step in range(10)
    ]
    texts = dict(enumerate(rng.sample(variants + near_copies + chain, 90)))
    result_df = near_duplicates(make_documents_df(spark, texts.items()), 0.85)
    assert values(result_df) == brute_force_dedup(texts, 85)


def test_large_group_needs_few_comparisons_per_member(spark, monkeypatch):
    row_counts = []
    original_unsettled_tiles = near_dedup._unsettled_tiles

    def spy(members, *args):
        tiles_df = original_unsettled_tiles(members, *args)
        row_counts.extend(
            [members.select("node", "pivot").distinct().count(), tiles_df.count()]
        )
        return tiles_df

    monkeypatch.setattr(near_dedup, "_unsettled_tiles", spy)
    texts = [replace_words(generate_text(1), n % 200, mark=n) for n in range(1500)] + [
        generate_text(1)
    ] * 1500
    result_df = near_duplicates(make_documents_df(spark, texts))
    assert values(result_df.groupBy("component_id").count()) == [(0, 3000)]
    num_pivot_pairs, num_tile_members = row_counts
    assert num_pivot_pairs < 10 * 1500 and num_tile_members == 0


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    words = generate_text(2, 24).split()
    cases = [
        ((1, None), (0, 1, True)),
        ((2, " \n"), (0, 2, True)),
        ((3, "Few WORDS"), (1, 3, True)),
        ((3, "Few WORDS"), (1, 3, True)),
        ((4, "few\twords "), (1, 3, False)),
        ((5, "É"), (1, 5, True)),
        ((6, "é"), (1, 6, True)),
        ((7, long_text), (149_996, 7, True)),
        ((8, replace_words(long_text, 149_000)), (149_996, 7, False)),
        ((9, " ".join(words)), (20, 9, True)),
        ((10, " ".join(words[:20])), (16, 9, False)),
        ((11, " ".join(words[5:])), (15, 11, True)),
        ((None, "few words"), (1, None, True)),
    ]
    docs_df = make_documents_df(spark, [row for row, _ in cases], clashing=True)
    assert values(near_duplicates(docs_df)) == [
        (row[0], *expected) for row, expected in cases
    ]
    expected_rows = dict.fromkeys(
        (*row, *CONFLICTING_COLUMNS) for row, (_, _, keep) in cases if keep
    )
    assert values(drop_near_duplicates(docs_df)) == list(expected_rows)


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    rows = [
        (3, generate_text(1)),
        (7, replace_words(generate_text(1), 50)),
        (7, generate_text(2)),
        (9, replace_words(generate_text(2), 50)),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = values(near_duplicates(docs_df), "doc_id", "component_id")
    assert actual == [(3, 3), (7, 3), (7, 7), (9, 7)]
    assert values(drop_near_duplicates(docs_df)) == [rows[0], rows[2]]


def test_duplicate_ids_do_not_cause_join_fanout(spark, monkeypatch):
    candidate_counts = []
    original_pivot_links = near_dedup._pivot_links

    def spy(members, candidates, similarity_test):
        candidate_counts.append(candidates.count())
        return original_pivot_links(members, candidates, similarity_test)

    monkeypatch.setattr(near_dedup, "_pivot_links", spy)
    rows = [(n, generate_text(n)) for n in range(30)] + [
        (99, replace_words(generate_text(n), 9)) for n in range(30)
    ]
    result_df = near_duplicates(make_documents_df(spark, rows)).where("doc_id = 99")
    assert values(result_df, "component_id") == [
        (n,) for n in range(30)
    ] and candidate_counts == [60]


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, corpus_dir, corpus_texts):
    assert values(
        queries.near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_dedup(corpus_texts, 85)
