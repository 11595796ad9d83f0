import random
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdall.llm import edit_distance, edit_join, queries
from holdall.llm.edit_distance import (
    bounded_edit_distance,
    edit_distance_upper_bound,
    is_within_edit_distance,
)
from holdall.llm.edit_join import build_cross_block_tiles, find_near_duplicate_lines
from holdall.llm.line_dedup import COUNT_COLUMNS, LineDedupRules, deduplicate_lines
from holdall.session import overriding
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    PYTHON_OPERATOR_PATTERN,
    add_edge_case_columns,
    corpus,
    replace_random_words,
    get_executed_plan,
    generate_words,
)


def add_typos(rng: random.Random, line: str, n_edits: int, alphabet: str) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def deduplicate_brute_force(texts: list[str], rules: LineDedupRules) -> list[tuple]:
    lines = [line for text in texts for line in text.split("\n")]
    distinct_lines = pa.table(
        {"line": sorted({x for x in lines if len(x) >= rules.min_near_chars})}
    )
    with duckdb.connect() as connection:
        relative_limit_sql = (
            f"greatest(length(a.line), length(b.line)) * {rules.edit_percent} // 100"
        )
        limit_sql = f"greatest({rules.max_edits}, {relative_limit_sql})"
        pairs_sql = (
            f"FROM lines a, lines b WHERE levenshtein(a.line, b.line) <= {limit_sql}"
        )
        similar_pairs = set(
            connection.register("lines", distinct_lines).sql(pairs_sql).fetchall()
        )
    results, seen = [], set()
    for doc_id, text in enumerate(texts):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if len(line) < rules.min_chars or not line.strip():
                kept_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any((line, seen_line) in similar_pairs for seen_line in seen):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        results.append(
            (doc_id, "\n".join(kept_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "ab😀é"
    originals = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 90])))
        for _ in range(3000)
    ]
    rows = [
        (0, original, add_typos(rng, original, rng.randint(0, 9), alphabet))
        for original in originals
    ]
    distances_df = corpus(spark, rows, "other").select(
        bounded_edit_distance(F.col("text"), F.col("other"), max_edits).alias("banded"),
        F.levenshtein("text", "other").alias("plain"),
    )
    distances = set(collect_sorted_tuples(distances_df))
    assert {exact for _, exact in distances} >= set(range(max_edits + 2))
    assert all(
        banded == (exact if exact <= max_edits else None) for banded, exact in distances
    )


@pytest.mark.parametrize(
    ("rules", "letters"),
    [
        (LineDedupRules(), "abcdefghijklmnop "),
        (LineDedupRules(3, 2, 4), "abc"),
        (LineDedupRules(1, 1, 2), "ab "),
    ],
)
def test_deduplication_matches_brute_force(spark, rules, letters):
    rng = random.Random(rules.max_edits)
    originals = [
        "".join(rng.choices(letters, k=n)) for n in (0, 3, 9, 10, 29, 30, 31, 47, 120)
    ]
    originals += ["".join(rng.choices(letters, k=60))] * 20

    def generate_line() -> str:
        return add_typos(
            rng, rng.choice(originals), rng.choice([0, 1, 2, 3, 3, 4, 5]), letters
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(250)
    ]
    deduped_df = deduplicate_lines(corpus(spark, enumerate(texts)), rules)
    assert collect_sorted_tuples(deduped_df) == deduplicate_brute_force(texts, rules)


def test_is_within_edit_distance_matches_levenshtein_for_any_band_width(spark):
    rng, alphabet = random.Random(16), "ab😀é"
    originals = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 90, 600])))
        for _ in range(1500)
    ]
    rows = [
        (rng.randint(2, 30), x, add_typos(rng, x, rng.randint(0, 60), alphabet))
        for x in originals
    ]
    text = F.col("text")
    other = F.col("other")
    limit = F.col("doc_id").cast("int")
    results_df = corpus(spark, rows, "other").select(
        is_within_edit_distance(text, other, limit, 2).alias("banded"),
        (F.levenshtein(text, other) <= limit).alias("plain"),
    )
    assert set(collect_sorted_tuples(results_df)) == {(False, False), (True, True)}


def test_within_band_matches_levenshtein_at_threshold(spark):
    rng, rows = random.Random(25), []
    # Generate synthetic text pairs that differ by typos or a shift.
    for alphabet, length in [
        *product(["ab", "abcdé語 ", "ab😀😁"], [0, 5, 90, 600, 1500])
    ] * 6:
        original, n = "".join(rng.choices(alphabet, k=length)), rng.randint(1, 60)
        variants = [
            add_typos(rng, original, n, alphabet),
            original[n:] + "#" * n,
            "#" * n + original + "#",
        ]
        rows += [
            (excess_edits, *rng.sample([original, x], 2))
            for x, excess_edits in product(variants, [0, 1])
        ]
    text = F.col("text")
    other = F.col("other")
    limit = F.col("limit")
    results_df = (
        corpus(spark, rows, "other")
        .withColumn("distance", F.levenshtein(text, other))
        .withColumn("limit", F.expr("greatest(distance - int(doc_id), 2)"))
        .select(
            edit_distance.within_band(text, other, limit, 2).alias("banded"),
            (F.col("distance") <= limit).alias("plain"),
        )
    )
    assert set(collect_sorted_tuples(results_df)) == {(False, False), (True, True)}


def test_short_line_is_probed_only_at_word_starts(spark):
    lines_df = corpus(
        spark, [(0, "Travellers should reclaim their luggage downstairs")]
    )
    segmented_df = edit_join.with_segments(lines_df.toDF("line_id", "line"), 2, 5)
    probes_df = edit_join._build_probes(segmented_df, edit_join._EditTolerance(2, 5))
    # The last word is too short to be a segment.
    assert collect_sorted_tuples(probes_df, "start") == [
        (0,),
        (11,),
        (18,),
        (26,),
        (32,),
    ]


def test_segmentation_codegen_is_identical_across_batches(spark, monkeypatch, capsys):
    lines_df = corpus(
        spark, [(0, "Travellers should reclaim their luggage downstairs")]
    )
    segmented_df = edit_join.spool(
        edit_join.with_segments(lines_df.toDF("line_id", "line"), 2, 5), "cut_lines"
    )
    monkeypatch.setattr(edit_join, "spool", lambda df, purpose: df.explain("codegen"))

    def get_segmentation_code(min_band: int, max_band: int) -> set[str]:
        batch = edit_join._BandBatch(min_band, max_band, 0)
        with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
            edit_join._find_segment_hits(
                segmented_df, edit_join._EditTolerance(2, 5), batch, 16
            )
        stages = capsys.readouterr().out.split("== Subtree")
        generated_code = (
            stage.partition("Generated code:")[2].strip() for stage in stages
        )
        return {code for code in generated_code if "Encode.encode" in code}

    short_line_code = get_segmentation_code(15, 20)
    long_line_code = get_segmentation_code(21, 30)
    assert len(short_line_code) == 2
    assert len(short_line_code | long_line_code) == 2


def test_edit_threshold_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr("holdall.llm.edit_join._TURN_BYTES", 200_000, raising=False)
    rng, texts, expected = random.Random(17), [], []
    # Generate synthetic lines with evenly spaced edits so that few segments remain intact.
    for length in [*range(30, 140, 3), 305, 651, 2000]:
        for separator, is_insertion, excess_edits in product(
            [" ", "", "___ "], [0, 1], [0, 1]
        ):
            line = separator.join(generate_words(rng, length))[:length]
            n_edits = max(2, length // (20 - is_insertion)) + excess_edits
            edit_positions = {length * n // n_edits + 4 for n in range(n_edits)}
            edited_line = "".join(
                "#" + x * is_insertion if pos in edit_positions else x
                for pos, x in enumerate(line)
            )
            texts.append("\n".join(rng.sample([line, edited_line], 2)))
            expected.append(1 - excess_edits)
    deduped_df = deduplicate_lines(corpus(spark, enumerate(texts)))
    assert collect_sorted_tuples(deduped_df, "doc_id", "n_near_removed") == list(
        enumerate(expected)
    )


def test_prunes_candidates_with_shared_segments_at_distant_positions(
    spark, monkeypatch
):
    fetched_lines = set()
    original_named_in = edit_join._named_in

    def record_fetched_lines(lines_df, candidates_df):
        referenced_df = original_named_in(lines_df, candidates_df)
        fetched_lines.update(
            line for (line,) in collect_sorted_tuples(referenced_df, "line")
        )
        return referenced_df

    monkeypatch.setattr(edit_join, "_named_in", record_fetched_lines)
    rng = random.Random(18)
    # Generate synthetic lines with their halves in both orders, plus one copy with a typo.
    halves = [[" ".join(generate_words(rng, 40)) for _ in range(2)] for _ in range(50)]
    texts = [" ".join(order) for pair in halves for order in (pair, pair[::-1])]
    deduped_df = deduplicate_lines(corpus(spark, enumerate([*texts, f"#{texts[0]}"])))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate([*texts, ""])
    )
    assert fetched_lines == {texts[0], f"#{texts[0]}"}


def test_prunes_candidates_with_shared_prefix_but_different_character_counts(
    spark, monkeypatch
):
    compared_pairs = []
    original_confirmed = edit_join._confirmed

    def record_compared_pairs(pairs_df, *args):
        compared_pairs.extend(collect_sorted_tuples(pairs_df))
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(edit_join, "_confirmed", record_compared_pairs)
    rng = random.Random(24)
    # Generate synthetic lines with two suffixes per prefix, plus one copy with a typo.
    prefixes = [" ".join(generate_words(rng, 40)) for _ in range(50)]
    texts = [
        f"{prefix} {suffix * 10}" for prefix in prefixes for suffix in ("abc ", "xyz ")
    ]
    deduped_df = deduplicate_lines(corpus(spark, enumerate([*texts, f"#{texts[0]}"])))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate([*texts, ""])
    )
    assert len(compared_pairs) == 1


def test_contiguous_edits_and_repetitive_lines_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "_TURN_BYTES", 40_000)
    rng, texts = random.Random(19), []
    # Generate synthetic lines, inserting or deleting a substring to shift the remaining characters.
    for alphabet, length in product(
        ["a ", "abcdefg ", "abcdefghijklm "], range(30, 230, 4)
    ):
        line = "".join(
            rng.choices(alphabet, k=rng.choice([5, length, length])) * length
        )[:length]
        pos = rng.choice([0, length // 2, length])
        n = max(2, length // 20) + rng.randint(0, 1)
        shifted = rng.choice(
            [line[:pos] + "#" * n + line[pos:], line[:pos] + line[pos + n :]]
        )
        texts.append(
            "\n".join(rng.sample([line, shifted, add_typos(rng, line, n, alphabet)], 3))
        )
    # DuckDB measures edit distance in bytes, so only the Spark input gets multibyte characters.
    docs_df = corpus(spark, enumerate(texts)).withColumn(
        "text", F.translate("text", "lm", "😀é")
    )
    deduped_df = deduplicate_lines(docs_df).withColumn(
        "text", F.translate("text", "😀é", "lm")
    )
    assert collect_sorted_tuples(deduped_df) == deduplicate_brute_force(
        texts, LineDedupRules()
    )


def test_upper_bound_never_underestimates_edit_distance(spark):
    rng, rows = random.Random(20), []
    for alphabet, length in [
        *product(["a", "ab", "abcdefg 😀é"], [0, 1, 40, 41, 400, 1200])
    ] * 20:
        original = "".join(rng.choices(alphabet, k=length))
        rows.append(
            (
                rng.randint(0, 60),
                original,
                add_typos(rng, original, rng.randint(0, 60), alphabet),
            )
        )
    text = F.col("text")
    other = F.col("other")
    limit = F.col("doc_id").cast("int")
    distance = F.levenshtein(text, other)
    bound = edit_distance_upper_bound(text, other, limit)
    results = (
        corpus(spark, rows, "other")
        .select(distance, bound, limit, text.contains("g"))
        .collect()
    )
    assert all(
        bound is None or distance <= bound <= limit
        for distance, bound, limit, _ in results
    )
    similar_pair_bounds = [
        bound
        for distance, bound, limit, has_large_alphabet in results
        if has_large_alphabet and distance <= limit
    ]
    assert similar_pair_bounds.count(None) < 0.1 * len(similar_pair_bounds)


@pytest.mark.parametrize("crowd", [10, 10_000])
def test_splitting_buckets_into_blocks_preserves_all_matches(spark, crowd):
    numbers = random.Random(crowd).sample(range(5_000_000), 600)
    rows = list(
        enumerate(f"This page of the catalogue has the number {n}" for n in numbers)
    )
    with duckdb.connect() as connection:
        connection.register("lines", pa.table(dict(zip(("rank", "line"), zip(*rows)))))
        expected = connection.sql(
            "SELECT DISTINCT a.rank FROM lines a, lines b "
            "WHERE b.rank < a.rank AND levenshtein(a.line, b.line) <= 2 ORDER BY 1"
        ).fetchall()
    lines_df = (
        corpus(spark, rows).toDF("rank", "line").withColumn("line_id", F.col("rank"))
    )
    assert 50 < len(expected) < 550
    assert (
        collect_sorted_tuples(
            find_near_duplicate_lines(lines_df, 2, crowd, block_lines=40)
        )
        == expected
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    rng, texts = random.Random(23), []
    # Generate synthetic lines with replaced words, shifts and repetition, some without spaces.
    for words in [
        generate_words(rng, 12),
        generate_words(rng, 25),
        generate_words(rng, 40),
        generate_words(rng, 2) * 12,
    ]:
        for separator in [" "] * 45 + [""] * 15:
            line = separator.join(replace_random_words(rng, words, rng.randint(0, 2)))[
                rng.randint(0, 4) :
            ]
            texts.append(add_typos(rng, line, rng.randint(0, 3), "ab "))
    texts = list(dict.fromkeys(texts))
    expected = [
        (rank,)
        for rank, *_, n_near in deduplicate_brute_force(texts, LineDedupRules())
        if n_near
    ]
    lines_df = corpus(spark, enumerate(texts)).selectExpr(
        "doc_id line_id", "doc_id rank", "text line"
    )
    assert 50 < len(expected) < 200
    assert (
        collect_sorted_tuples(
            find_near_duplicate_lines(lines_df, 2, 0, block_lines=10, edit_percent=5)
        )
        == expected
    )


def test_tile_size_is_bounded_for_large_buckets(spark):
    blocked_df = spark.range(3000).selectExpr(
        "id line_id", "7L key", "30L blocks", "id % 30 block"
    )
    later_df, earlier_df = build_cross_block_tiles(
        blocked_df, spark.range(2000).toDF("line_id"), block_lines=100
    )
    assert (later_df.count(), earlier_df.count()) == (1000 * 29, 3000 * 10)
    for df in (later_df, earlier_df):
        assert df.groupBy("key").count().agg(F.max("count")).first()[0] < 150


def test_handles_edge_case_rows(spark):
    line = "This line is long enough to be matched néarly."
    long_line = " ".join(generate_words(random.Random(9), 30_000))
    cases = [
        (None, line, line, 1, 0, 0),
        (1, None, None, 0, 0, 0),
        (2, "", "", 1, 0, 0),
        (
            3,
            f"Short.\n\n{line}\n{' ' * 40}\nShort.",
            f"Short.\n\n{' ' * 40}\nShort.",
            5,
            1,
            0,
        ),
        (4, line.replace("é", "e😀"), "", 1, 0, 1),
        *[(5, "a repeated row\na repeated row", "a repeated row", 2, 1, 0)] * 2,
        (5, "other text, same id", "other text, same id", 1, 0, 0),
        (6, long_line, long_line, 1, 0, 0),
        (7, f"!{long_line}!", "", 1, 0, 1),
        (8, f"???{long_line}", "", 1, 0, 1),
        (9, "?" * 10_000 + long_line, "?" * 10_000 + long_line, 1, 0, 0),
    ]
    docs_df = add_edge_case_columns(corpus(spark, [case[:2] for case in cases]))
    deduped_df = deduplicate_lines(docs_df.withColumn("n_lines", F.lit("replaced")))
    assert deduped_df.columns == [*docs_df.columns, *COUNT_COLUMNS]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", *COUNT_COLUMNS) == [
        (case[0], *case[2:]) for case in cases
    ]
    assert collect_sorted_tuples(
        deduped_df, *docs_df.columns[2:]
    ) == collect_sorted_tuples(docs_df, *docs_df.columns[2:])
    assert deduplicate_lines(corpus(spark, [])).isEmpty()


def test_deduplicates_sample_without_python_udfs(spark, sample_dir, written_plans):
    deduped_df = queries.deduplicated_lines(spark, sample_dir)
    lines = [
        x
        for (text,) in collect_sorted_tuples(deduped_df, "text")
        for x in text.split("\n")
        if len(x) >= 10
    ]
    assert len(lines) == len(set(lines)) > 1000
    assert min(deduped_df.agg(*map(F.sum, COUNT_COLUMNS)).first()) > 0
    assert not any(
        map(
            PYTHON_OPERATOR_PATTERN.search,
            [*written_plans, get_executed_plan(deduped_df)],
        )
    )
