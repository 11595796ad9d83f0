"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Passages are matched to license templates by TF-IDF cosine similarity. Only DataFrame operations
and built-in functions are used, so no Python runs on executors.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.llm.corpus import let, spool
from holdall.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from holdall.operators.keyed import skew_safe_join

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/.]*)?(\.(txt|md|rst|lesser))?$"
)

# A term is a version number or an alphanumeric run. Matches the same way in Python and Java.
_TERM_PATTERN = r"[0-9]+(?:\.[0-9]+)+|[a-z0-9\u00c0-\u1fff\u3040-\ud7ff]+"
# A line with no terms, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"


class _TemplateVectors:
    """TF-IDF vectors for license templates, with terms weighted by `sqrt(count) * idf`.

    Document frequency is the number of licenses that use a term, so a file's result does not
    depend on other files. Out-of-vocabulary (OOV) terms are given a document frequency of 1.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._counts = [
            (spdx, Counter(re.findall(_TERM_PATTERN, text.lower())))
            for spdx, text in templates
        ]
        term_license_pairs = {
            (term, spdx) for spdx, counts in self._counts for term in counts
        }
        if not term_license_pairs:
            raise ValueError("The templates hold no terms.")
        n_licenses = len({spdx for _, spdx in term_license_pairs})
        doc_freqs = Counter(term for term, _ in term_license_pairs)
        self._idf = {
            term: 1 + math.log(n_licenses / n) for term, n in doc_freqs.items()
        }
        self._rarest = 1 + math.log(n_licenses)

    def known(self, terms: Column) -> Column:
        return F.filter(terms, lambda term: term.isin(sorted(self._idf)))

    def squared_norms(
        self, known_terms: Column, n_terms: Column
    ) -> tuple[Column, Column]:
        """Return the squared norms of a passage's in-vocabulary terms and its OOV terms."""
        terms_by_idf = defaultdict(list)
        for term, idf in sorted(self._idf.items()):
            terms_by_idf[idf].append(term)

        def add_squared_idf(acc: Column, term: Column) -> Column:
            return acc + F.coalesce(
                *(F.when(term.isin(terms), w * w) for w, terms in terms_by_idf.items())
            )

        return (
            F.aggregate(known_terms, F.lit(0.0), add_squared_idf),
            (n_terms - F.size(known_terms)) * self._rarest**2,
        )

    def postings(self, spark: SparkSession) -> DataFrame:
        """Return one row per `template` and `term`, with its L2-normalized weight times its IDF."""
        rows = []
        for index, (spdx, counts) in enumerate(self._counts):
            norm = math.sqrt(
                sum(n * self._idf[term] ** 2 for term, n in counts.items())
            )
            for term, n in counts.items():
                weight = math.sqrt(n) * self._idf[term] ** 2 / norm
                rows.append(
                    {"template": index, "license": spdx, "term": term, "weight": weight}
                )
        schema = "array<struct<template: int, license: string, term: string, weight: double>>"
        return spark.range(1).select(
            F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
        )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Detect the license for each row of `files` (`doc_id`, slash-separated `path`, `text`).

    - `own_license`, `cosine`: the best match among the (license, text) `templates` for any line,
      paragraph or the full text. A header may appear anywhere. The passage with the highest match
      weight is used, and any license grant takes precedence over a bare "All rights reserved".
    - `license`: the file's own license, or else that of the nearest directory with a license file.
    - `license_path`: the file that `license` comes from.

    An unmatched license file, even a null or empty one, is `NOASSERTION` and overrides those in
    parent directories. Ties are broken by license name, then path. A file with a null path
    inherits no license. Duplicate rows get the same result, and other columns are ignored.
    """
    file_key = F.struct("path", F.xxhash64("text").alias("text_hash")).alias("file")
    keyed = files.select("doc_id", file_key, "text")
    notices = spool(
        _find_best_notices(keyed, _TemplateVectors(templates), min_cosine),
        "license_notices",
    )
    scanned = skew_safe_join(keyed.drop("text"), notices, "file").select(
        "doc_id", "file.path", "notice.*"
    )
    scanned = spool(scanned, "scanned_files")

    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN)
    own_license = F.coalesce("license", F.when(is_license_file, UNRECOGNISED))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    scanned = scanned.withColumns({"license": own_license, "folder": folder})
    inherited = _find_inherited_licenses(
        scanned.select("folder"), scanned.filter(is_license_file)
    )
    has_own_license = F.col("license").isNotNull()
    return skew_safe_join(scanned, inherited, "folder").select(
        "doc_id",
        "path",
        F.coalesce("license", "above.license").alias("license"),
        F.when(has_own_license, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
        F.col("license").alias("own_license"),
        "cosine",
    )


def _find_best_notices(
    files: DataFrame, templates: _TemplateVectors, min_cosine: float
) -> DataFrame:
    """Return the best `notice` per `file`. Duplicate passages (most headers) are scored once."""
    passages = spool(
        _find_candidate_passages(files, templates, min_cosine), "license_passages"
    )
    distinct_passages = passages.select("passage", "known", "norm").dropDuplicates(
        ["passage"]
    )
    passage_terms = distinct_passages.select(
        "passage", "norm", F.explode("known").alias("term")
    )
    cosine = F.sum(F.sqrt("count") * F.col("weight")) / F.col("norm")
    matches = (
        passage_terms.groupBy("passage", "norm", "term")
        .count()
        # Safe to broadcast: the postings come from templates that already fit in driver memory.
        .join(F.broadcast(templates.postings(files.sparkSession)), "term")
        .groupBy("passage", "norm", "template", "license")
        .agg(F.round(cosine, 6).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(
            F.min_by(
                F.struct("license", "cosine"), F.struct(-F.col("cosine"), "license")
            )
        )
        .toDF("passage", "notice")
    )
    license = F.col("notice.license")
    weight = F.col("notice.cosine") * F.col("norm")
    best_notice = F.min_by(
        "notice", F.struct(license == RIGHTS_RESERVED, -weight, license)
    )
    matched_passages = skew_safe_join(
        passages.drop("known"), matches, "passage", "inner"
    )
    return matched_passages.groupBy("file").agg(best_notice.alias("notice"))


def _find_candidate_passages(
    files: DataFrame, templates: _TemplateVectors, min_cosine: float
) -> DataFrame:
    """Return the passages that could reach `min_cosine`.

    Cosine similarity is bounded by the in-vocabulary fraction of the norm. OOV terms have the
    maximum weight, so a pre-filter on term counts alone prunes nearly all ordinary prose.
    """

    def tokenize_line(line: Column) -> Column:
        return let(
            F.regexp_extract_all(line, F.lit(_TERM_PATTERN), 0),
            lambda terms: F.struct(
                templates.known(terms).alias("known"), F.size(terms).alias("n")
            ),
        )

    def merge_lines(lines: Column) -> Column:
        n_terms = F.aggregate(lines["n"], F.lit(0), lambda acc, n: acc + n)
        return F.struct(F.flatten(lines["known"]).alias("known"), n_terms.alias("n"))

    def build_candidates(paragraphs: Column) -> Column:
        lines = F.flatten(paragraphs)
        passages = F.concat(
            lines, F.transform(paragraphs, merge_lines), F.array(merge_lines(lines))
        )
        return F.filter(
            passages,
            lambda passage: F.size(passage["known"]) > min_known_ratio * passage["n"],
        )

    min_known_ratio = (min_cosine - 1e-6) ** 2
    paragraphs = F.transform(
        F.split(F.lower("text"), _PARAGRAPH_BREAK_PATTERN),
        lambda paragraph: F.transform(F.split(paragraph, "\n"), tokenize_line),
    )
    known_sq_norm, oov_sq_norm = templates.squared_norms(F.col("known"), F.col("n"))
    total_sq_norm = F.col("inside") + oov_sq_norm
    return (
        files.select("file", F.inline(let(paragraphs, build_candidates)))
        .withColumn("inside", known_sq_norm)
        .filter(F.col("inside") >= min_known_ratio * total_sq_norm)
        .select(
            "file",
            F.md5(F.concat_ws(" ", "n", "known")).alias("passage"),
            "known",
            F.sqrt(total_sq_norm).alias("norm"),
        )
    )


def _find_inherited_licenses(folders: DataFrame, license_files: DataFrame) -> DataFrame:
    """Join on ancestor paths to find each `folder`'s nearest license file, if any, as `above`."""
    sort_key = F.struct(F.col("cosine").isNull(), -F.col("cosine"), "license", "path")
    folder_licenses = license_files.groupBy(F.col("folder").alias("ancestor")).agg(
        F.min_by(F.struct("license", "path"), sort_key).alias("above")
    )
    path_parts = F.split("folder", "/")
    ancestors = folders.distinct().select(
        "folder",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.array_size(path_parts)),
                lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/"),
            )
        ).alias("depth", "ancestor"),
    )
    ancestor_licenses = skew_safe_join(ancestors, folder_licenses, "ancestor", "inner")
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("above", "depth").alias("above")
    )
