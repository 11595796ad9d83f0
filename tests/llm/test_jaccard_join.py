import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from holdall.llm import jaccard_join, queries
from holdall.llm.arrays import salted_hash
from holdall.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from holdall.llm.partenum import PartEnum
from tests.comparing import assert_results_equal, collect_sorted_tuples
from tests.llm.corpora import (
    add_edge_case_columns,
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    tokenize,
)


def get_shingles(text: str | None) -> set:
    words = [word.encode().lower() for word in tokenize(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def are_similar(left: set, right: set, percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def cluster_brute_force(rows: list[tuple]) -> Counter:
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and are_similar(shingle_sets[i], shingle_sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] |= {doc_id} - {None}
    return Counter(
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate edit chains near the Jaccard threshold, truncated copies and boilerplate-heavy texts."""
    rng, texts = random.Random(seed), []
    for n_words in (3, 7, 12, 20, 36, 68, 130, 260, 700):
        variants = [generate_words(rng, n_words)]
        for _ in range(25):
            parent = rng.choice(variants)
            variants.append(
                replace_random_words(rng, parent, rng.randint(0, 1 + n_words // 25))
            )
        texts += [
            *variants,
            *(variants[0][: rng.randint(n_words // 2, n_words)] for _ in range(4)),
        ]
    boilerplate = generate_words(rng, 60)
    texts += [boilerplate + generate_words(rng, rng.randint(5, 30)) for _ in range(40)]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(),
        PartEnum(spare_parts=1),
        PartEnum(percent=100),
        PartEnum(percent=40, cells=5, tolerated=2, spare_parts=1),
        PartEnum(percent=90, cells=1, tolerated=0, spare_parts=1),
    ],
)
def test_similar_sets_always_share_a_prefix_signature(scheme):
    rng, sets = random.Random(6), []
    for size in [*range(1, 140), 255, 256, 257, 1024, 1025] * 3:
        base = [rng.getrandbits(60) for _ in range(size)]
        max_difference = size - -(-size * scheme.percent // 100)
        n_dropped = rng.choice([0, max_difference, rng.randint(0, max_difference)])
        sets += [base[n_dropped:], base[: size - (max_difference - n_dropped)]]

    signatures = scheme.sign(
        salted_hash(np.concatenate(sets), 0),
        np.array([len(elements) for elements in sets]),
    )
    _, inverse_indices, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    exact_frequencies = counts[inverse_indices].reshape(signatures.values.shape)
    for frequencies in (
        exact_frequencies,
        exact_frequencies + (signatures.values % 3).astype(int),
    ):
        prefixes = defaultdict(set)
        for set_index, signature in zip(*scheme.prefixes(signatures, frequencies)):
            prefixes[set_index].add(signature)
        for i in range(0, len(sets), 2):
            assert are_similar(set(sets[i]), set(sets[i + 1]), scheme.percent)
            assert prefixes[i] & prefixes[i + 1]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 20_000, "tile_sets": 3}])
def test_groups_match_brute_force(spark, options):
    normalization_rows = [
        (2000, "Only CASE and  space\ndiffer É"),
        (2001, "only case and space differ É"),
    ]
    rows = [
        *generate_near_duplicates(len(options)),
        *make_edge_case_rows(),
        *normalization_rows,
        (2002, normalization_rows[1][1].lower()),
    ]
    groups_df = near_duplicate_groups(
        add_edge_case_columns(corpus(spark, rows)), **options
    )
    assert Counter(collect_sorted_tuples(groups_df)) == cluster_brute_force(rows)


def test_large_duplicate_groups_scale_linearly(spark, monkeypatch):
    rng, tile_row_counts = random.Random(7), []
    original_verified = jaccard_join._ComponentFinder._verified

    def record_tile_row_count(finder, tiles_df):
        tile_row_counts.append(tiles_df.count())
        return original_verified(finder, tiles_df)

    monkeypatch.setattr(
        jaccard_join._ComponentFinder, "_verified", record_tile_row_count
    )
    base_words = generate_words(rng, 200)
    long_doc_words = generate_words(rng, 100_000)
    texts = [replace_random_words(rng, base_words, 1) for _ in range(1500)] + [
        generate_words(rng, 50)
    ] * 1500
    texts += [long_doc_words, replace_random_words(rng, long_doc_words, 1000)]
    groups_df = near_duplicate_groups(
        corpus(spark, enumerate(map(" ".join, texts))), tile_sets=20
    )

    assert Counter(collect_sorted_tuples(groups_df, "component_id")) == {
        (0,): 1500,
        (1500,): 1500,
        (3000,): 2,
    }
    assert sum(tile_row_counts) <= 2 * 1502


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(8)
    words = generate_words(rng, 100)
    original = " ".join(words)
    near_duplicate = " ".join(replace_random_words(rng, words, 1))
    expected_rows = [
        (2, near_duplicate),
        (2, "another text under that id"),
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    duplicate_rows = [
        (None, original),
        (3, original),
        (4, original),
        (2, near_duplicate),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        add_edge_case_columns(corpus(spark, expected_rows + duplicate_rows))
    )
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        add_edge_case_columns(corpus(spark, expected_rows))
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).isEmpty()


def test_sample_results_match_reference_sql(spark, sample_dir, corpus_sql):
    assert_results_equal(
        queries.near_duplicates(spark, sample_dir),
        corpus_sql(queries.NEAR_DUPLICATES_SQL),
    )
