import math
import random
from collections import Counter

import pytest

from holdall.llm import queries, simhash
from holdall.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    flag_contaminated,
)
from tests.comparing import collect_records, collect_sorted_tuples
from tests.llm.corpora import (
    PYTHON_OPERATOR_PATTERN,
    add_edge_case_columns,
    corpus,
    replace_random_words,
    make_edge_case_rows,
    get_executed_plan,
    generate_words,
)


def compute_reference_simhash(hashes: list[int]) -> int:
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in majority_bits)


def benchmark(spark, rows):
    return corpus(spark, rows, id_name="item_id")


def find_contamination_brute_force(
    texts: list[list[str]], items: list[list[str]]
) -> list[tuple]:
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingles_by_item = [get_shingles(item) for item in items]
    matches = []
    item_counts = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )
    get_weight = {
        x: math.ceil(1000 * math.log1p(len(items) / n)) for x, n in item_counts.items()
    }.get
    for doc_id, words in enumerate(texts):
        doc_shingles = get_shingles(words)
        for item_id, item_shingles in enumerate(shingles_by_item):
            if item_shingles & doc_shingles:
                passages = (
                    words[i : i + len(items[item_id])] for i in range(len(words))
                )
                max_overlap = max(
                    sum(map(get_weight, item_shingles & get_shingles(passage)))
                    for passage in passages
                )
                matches.append(
                    (doc_id, item_id, max_overlap / sum(map(get_weight, item_shingles)))
                )
    return [match for match in matches if match[2] >= 0.75]


def generate_altered_copies(rng: random.Random, words: list[str]) -> list[list[str]]:
    """Shortened and edited copies inside other text, all made up for the test."""
    n_kept = math.ceil(0.82 * len(words))
    midpoint = len(words) // 2
    copies = [
        words[:n_kept],
        words[-n_kept:],
        *(replace_random_words(rng, words, n) for n in (1, 2, 4)),
    ]
    copies += [
        words[:midpoint] + words[midpoint + 1 :],
        words[2:midpoint] + generate_words(rng, 4) + words[midpoint:-2],
    ]
    return [
        generate_words(rng, rng.randrange(40))
        + copy
        + generate_words(rng, rng.randrange(9))
        for copy in copies
    ]


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(10)
    hashes = [-1] * 200 + [rng.getrandbits(64) - 2**63 for _ in range(4100)]
    hashes_df = spark.createDataFrame(
        [(hashes,), ([],), ([1, 2],)], "hashes array<long>"
    )
    assert collect_sorted_tuples(
        simhash.fingerprint_strided_windows(hashes_df, simhash.WINDOW_SHAPES)
    ) == [
        (
            shape.size,
            start,
            compute_reference_simhash(hashes[start : start + shape.size]),
        )
        for shape in simhash.WINDOW_SHAPES
        for start in range(0, len(hashes) - shape.size + 1, 2**shape.level)
    ]
    item_df = spark.createDataFrame(
        [(hashes[190:230], 24)], "hashes array<long>, size int"
    )
    expected = [
        (24, start, compute_reference_simhash(hashes[190 + start : 214 + start]))
        for start in range(17)
    ]
    assert collect_sorted_tuples(simhash.fingerprint_all_windows(item_df)) == expected


@pytest.mark.parametrize(
    ("radius", "broadcast_limit"), [(0, 10**6), (3, 0), (7, 10**6), (9, 0)]
)
def test_hamming_join_finds_all_pairs_within_radius(
    spark, monkeypatch, radius, broadcast_limit
):
    monkeypatch.setattr("holdall.llm.corpus.MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(radius)
    indexed = [(rng.choice([8, 12]), rng.getrandbits(64)) for _ in range(40)]
    probes = [
        (
            rng.choice([8, 12]),
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)),
        )
        for _, value in indexed * 3
        for n_flips in range(radius + 3)
    ]

    def create_fingerprint_df(rows):
        signed_rows = [(size, value - 2**63) for size, value in rows]
        return spark.createDataFrame(signed_rows, "size int, fingerprint long")

    matches_df = simhash.hamming_join(
        create_fingerprint_df(probes), create_fingerprint_df(indexed), radius
    )
    assert set(
        collect_sorted_tuples(
            matches_df.selectExpr("fingerprint", "match.fingerprint AS other")
        )
    ) == {
        (probe - 2**63, value - 2**63)
        for probe_size, probe in probes
        for indexed_size, value in indexed
        if probe_size == indexed_size and (probe ^ value).bit_count() <= radius
    }


def test_detects_exact_copies_at_any_length_and_offset(spark):
    rng = random.Random(11)
    items = {
        n: generate_words(rng, n)
        for n in (5, 6, 7, 9, 14, 15, 18, 19, 30, 31, 39, 63, 79, 127, 400)
    }
    cases = [(n, offset) for n in items for offset in [*range(33), 4090]]
    rows = [
        (
            doc_id,
            " ".join(
                generate_words(rng, offset) + items[n] + generate_words(rng, doc_id % 3)
            ),
        )
        for doc_id, (n, offset) in enumerate(cases)
    ]
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    flagged_df = flag_contaminated(
        corpus(spark, rows), benchmark_df, ContaminationRules(radius=0)
    )
    expected = [
        (doc_id, True, 1, n, 1.0, offset) for doc_id, (n, offset) in enumerate(cases)
    ]
    assert collect_sorted_tuples(flagged_df) == expected


def test_candidates_are_verified_by_weighted_shingles(spark):
    rng = random.Random(12)
    standalone_item = generate_words(rng, 44)
    instruction = generate_words(rng, 40)
    tasks = [instruction + generate_words(rng, 10) for _ in range(6)]
    texts = [
        standalone_item[:-4] + generate_words(rng, 30),
        rng.sample(standalone_item[:22], 22) + rng.sample(standalone_item[22:], 22),
        instruction + generate_words(rng, 10),
        tasks[2][:-1],
    ]
    benchmark_df = benchmark(spark, enumerate(map(" ".join, [standalone_item, *tasks])))
    flagged_df = flag_contaminated(
        corpus(spark, enumerate(map(" ".join, texts))), benchmark_df
    )

    common_weight, rare_weight = (
        math.ceil(1000 * math.log1p(7 / n_items)) for n_items in (6, 1)
    )
    assert collect_sorted_tuples(flagged_df, "doc_id", "item_id", "similarity") == [
        (0, 0, pytest.approx(36 / 40)),
        (1, None, None),
        (2, None, None),
        (
            3,
            3,
            pytest.approx(
                (36 * common_weight + 9 * rare_weight)
                / (36 * common_weight + 10 * rare_weight)
            ),
        ),
    ]


def test_detects_most_copies_with_one_replaced_word(spark):
    rng = random.Random(13)
    items = [generate_words(rng, rng.randint(25, 70)) for _ in range(200)]
    rows = []
    for doc_id, words in enumerate(items):
        pos = rng.randrange(len(words))
        copy = [
            *generate_words(rng, doc_id),
            *words[:pos],
            "replaced",
            *words[pos + 1 :],
            *generate_words(rng, 20),
        ]
        rows.append((doc_id, " ".join(copy)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert (
        flag_contaminated(corpus(spark, rows), benchmark_df)
        .filter("contaminated")
        .count()
        >= 180
    )


def test_flags_for_truncated_and_edited_copies_match_brute_force(spark):
    rng = random.Random(18)
    items = [generate_words(rng, rng.randint(14, 130)) for _ in range(100)]
    texts = [copy for words in items for copy in generate_altered_copies(rng, words)]
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    flagged_df = flag_contaminated(
        corpus(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    expected = find_contamination_brute_force(texts, items)
    assert 500 < len(expected) < len(texts)
    assert (
        collect_sorted_tuples(
            flagged_df.filter("contaminated"), "doc_id", "item_id", "similarity"
        )
        == expected
    )


def test_handles_edge_case_rows_ties_and_empty_inputs(spark):
    item = "Wie groß ist die Straße, die nach Süden führt?"
    contaminated_rows = [
        (1, item.upper()),
        (1, item.upper()),
        (None, " | ".join(item.split())),
    ]
    docs_df = add_edge_case_columns(
        corpus(
            spark,
            [
                *make_edge_case_rows(),
                (1, "a clean text under that id"),
                *contaminated_rows,
            ],
        )
    )
    benchmark_df = benchmark(
        spark, [(8, item), (7, item), (7, item), (None, None), (9, ""), (10, "one")]
    )

    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert flagged_df.count() == docs_df.count()
    actual = collect_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert actual == [(None, 2, 7), (1, 2, 7), (1, 2, 7)]
    clean_df = docs_df.filter("text IS NULL OR text NOT ILIKE 'wie%'")
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(clean_df)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark(spark, []))
    ) == collect_sorted_tuples(docs_df)
    assert flag_contaminated(corpus(spark, []), benchmark_df).isEmpty()


def test_detects_sample_contamination_without_python_udfs(
    spark, sample_dir, corpus_sql, written_plans
):
    flagged_df = queries.benchmark_contamination(spark, sample_dir)
    expected = corpus_sql(
        "SELECT DISTINCT doc_id FROM documents d, benchmark b "
        "WHERE contains(lower(d.text), lower(b.text))"
    )
    assert len(collect_records(expected)) > 10
    assert collect_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id"
    ) == collect_sorted_tuples(expected)
    assert not any(
        map(
            PYTHON_OPERATOR_PATTERN.search,
            [*written_plans, get_executed_plan(flagged_df)],
        )
    )
