import math
import random
import textwrap
from collections import Counter
from importlib.metadata import files as installed_files
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdall.llm.corpus import read_corpus
from holdall.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from holdall.llm.licenses import UNRECOGNISED, scan_licenses
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    add_edge_case_columns,
    corpus,
    get_executed_plan,
    generate_words,
)

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def files(spark, entries):
    return corpus(
        spark, [(n, text, path) for n, (path, text) in enumerate(entries)], "path"
    )


def wrap_in_c_comment(text: str) -> str:
    # The copyright holder is fictional.
    lines = [
        "Copyright 2031 Example Widgets",
        "All rights reserved.",
        "",
        *textwrap.wrap(text, 70),
    ]
    return "\n".join(f" * {line}" for line in lines) + "\n */\nint main() { return 0; }"


def test_cosine_similarity_matches_reference_implementation(spark):
    rng = random.Random(14)
    terms = generate_words(rng, 12)
    templates = [(name, " ".join(rng.choices(terms[:9], k=8))) for name in "ABCD"]
    texts = [" ".join(rng.choices(terms, k=rng.randint(1, 12))) for _ in range(300)]
    doc_frequencies = Counter(
        term for _, text in templates for term in set(text.split())
    )

    def compute_normalized_tfidf(text):
        counts = Counter(text.split())
        weights = {
            t: n**0.5 * (1 + math.log(4 / max(doc_frequencies[t], 1)))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def compute_expected_cosine(text):
        doc_vector = compute_normalized_tfidf(text)
        template_vectors = [
            compute_normalized_tfidf(template) for _, template in templates
        ]
        cosine = max(
            sum(w * doc_vector.get(term, 0) for term, w in vector.items())
            for vector in template_vectors
        )
        return pytest.approx(cosine, abs=1e-5) if cosine >= 0.6 else None

    scanned_df = scan_licenses(
        files(spark, [("f", text) for text in texts]), templates, 0.6
    )
    expected = [
        (doc_id, compute_expected_cosine(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(scanned_df, "doc_id", "cosine") == expected
    assert 20 < sum(cosine is not None for _, cosine in expected) < 280


def test_identifies_each_license_in_wrapped_header(spark):
    headers = [
        (spdx, wrap_in_c_comment(text)) for spdx, text in LONGEST_TEMPLATES.items()
    ]
    scanned_df = scan_licenses(files(spark, headers))
    assert collect_sorted_tuples(scanned_df, "path", "license") == [
        (spdx, spdx) for spdx in sorted(LONGEST_TEMPLATES)
    ]


def test_real_license_files_and_headers_match_with_or_without_blank_lines(spark):
    licenses_dir = Path("/usr/share/common-licenses")
    if not licenses_dir.is_dir():
        pytest.skip("This system has no folder of licence texts.")
    names = ["Apache-2.0", "CC0-1.0", "GPL-2", "GPL-3", "LGPL-2.1", "LGPL-3", "MPL-2.0"]
    full_texts = {
        x if "." in x else f"{x}.0": (licenses_dir / x).read_text() for x in names
    }
    full_texts["MIT"] = next(
        x for x in installed_files("pytest") if x.name == "LICENSE"
    ).read_text()
    texts = list(full_texts.items())
    for spdx, start_marker, end_marker in [
        ("Apache-2.0", "Licensed under the Apache", "limitations under the License."),
        ("GPL-2.0", "This program is free software", "USA."),
        ("GPL-3.0", "This program is free software", "licenses/>."),
        ("LGPL-2.1", "This library is free software", "USA"),
    ]:
        texts.append(
            (
                spdx,
                start_marker
                + full_texts[spdx].split(start_marker)[-1].split(end_marker)[0]
                + end_marker,
            )
        )
    compact_texts = [
        (spdx, "\n".join(filter(str.strip, text.split("\n")))) for spdx, text in texts
    ]
    scanned_df = scan_licenses(
        files(spark, [("LICENSE", text) for _, text in texts + compact_texts])
    )
    assert collect_sorted_tuples(scanned_df, "doc_id", "own_license") == list(
        enumerate(x for x, _ in texts + compact_texts)
    )


def test_file_uses_own_license_or_inherits_from_nearest_directory(spark):
    long_text = " ".join(generate_words(random.Random(15), 200_000))
    file_tree = {
        "LICENSE": (LONGEST_TEMPLATES["MIT"], "MIT", "LICENSE"),
        "a/b/c/deep.c": ("int x;", "MIT", "LICENSE"),
        "a/license_check.py": ("pass", "MIT", "LICENSE"),
        "lib/COPYING.txt": (LONGEST_TEMPLATES["GPL-2.0"], "GPL-2.0", "lib/COPYING.txt"),
        "lib/x/y.c": (None, "GPL-2.0", "lib/COPYING.txt"),
        "lib/own.md": (
            f"{long_text}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "lib/own.md",
        ),
        "library/z.c": ("", "MIT", "LICENSE"),
        "vendor/LICENSE": ("Ask us first.", UNRECOGNISED, "vendor/LICENSE"),
        "vendor/v.c": ("int v;", UNRECOGNISED, "vendor/LICENSE"),
        "two/LICENSE-B": (
            LONGEST_TEMPLATES["Apache-2.0"],
            "Apache-2.0",
            "two/LICENSE-B",
        ),
        "two/LICENSE-A": (LONGEST_TEMPLATES["ISC"], "ISC", "two/LICENSE-A"),
        "two/LICENSE": (None, UNRECOGNISED, "two/LICENSE"),
        "two/t.c": ("int t;", "Apache-2.0", "two/LICENSE-B"),
    }
    scanned_df = scan_licenses(
        files(spark, [(path, text) for path, (text, *_) in file_tree.items()])
    )
    expected = sorted((path, *result) for path, (_, *result) in file_tree.items())
    assert (
        collect_sorted_tuples(scanned_df, "path", "license", "license_path") == expected
    )


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    entries = (
        [("LICENSE", notice)] * 2
        + [(None, notice)]
        + [(None, text) for text in EDGE_CASE_TEXTS]
    )
    scanned_df = scan_licenses(add_edge_case_columns(files(spark, entries)))
    expected = enumerate(["MIT"] * 3 + [None] * len(EDGE_CASE_TEXTS))
    assert collect_sorted_tuples(scanned_df, "doc_id", "license") == list(expected)
    assert scan_licenses(files(spark, [])).isEmpty()


def test_scans_sample_without_python_udfs(spark, sample_dir, written_plans):
    docs_df = read_corpus(spark, sample_dir).withColumn(
        "path", F.concat_ws("/", "source", "doc_id")
    )
    scanned_df = scan_licenses(docs_df)
    mention = F.regexp_extract(
        "text", "Apache|CC BY-NC|GNU|MIT License|rights reserved", 0
    )
    actual_df = (
        scanned_df.join(docs_df, "doc_id")
        .select(mention.alias("mention"), "license")
        .distinct()
    )
    assert collect_sorted_tuples(actual_df) == [
        ("", None),
        ("Apache", "Apache-2.0"),
        ("CC BY-NC", "CC-BY-NC-4.0"),
        ("GNU", "GPL-3.0"),
        ("MIT License", "MIT"),
        ("rights reserved", RIGHTS_RESERVED),
    ]
    assert not any(
        map(
            PYTHON_OPERATOR_PATTERN.search,
            [*written_plans, get_executed_plan(scanned_df)],
        )
    )
