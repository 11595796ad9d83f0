"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

Only DataFrame operations and built-in functions are used, so no Python runs on executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.llm.corpus import doc_key, spool
from holdall.llm.edit_join import with_segments, find_near_duplicate_lines
from holdall.session import overriding
from holdall.sources.folders import frees_scratch

COUNT_COLUMNS = ("n_lines", "n_exact_removed", "n_near_removed")
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds that determine which lines count as duplicates.

    Short lines can match by chance, so blank lines and those under `min_chars` are always kept, and
    those under `min_near_chars` are removed only as exact duplicates. Longer lines match if their
    Levenshtein distance is at most `max_edits` or `edit_percent` percent of the longer line's
    length, whichever is greater.
    """

    max_edits: int = 2
    min_chars: int = 10
    min_near_chars: int = 30
    edit_percent: int = 5

    def __post_init__(self):
        if self.min_near_chars <= self.max_edits:
            raise ValueError(
                "min_near_chars must exceed max_edits, so that no segment is empty."
            )
        if not 0 <= self.edit_percent < 50:
            raise ValueError("edit_percent must be at least 0 and under 50.")

    def applies_to(self, line: Column) -> Column:
        return (F.substring(line, self.min_chars, 1) != "") & line.rlike(r"\S")


def deduplicate_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Remove duplicate lines from the `text` of each row and append the `COUNT_COLUMNS`.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then position. A line is
    removed if it matches any earlier line, even one that is itself removed. Null text stays null
    and has no lines; text with every line removed becomes empty. Rows with the same id and text
    count as one document and get the same result, while different texts that share an id are
    ordered by hash. Other columns are preserved, except that existing count columns are replaced.
    """
    lines = F.col("lines")
    first_indices = F.coalesce("firsts", F.array())
    keyed_docs = docs.drop(*COUNT_COLUMNS).select(doc_key(), F.struct("*").alias("row"))
    exempt_indices = F.transform(
        lines, lambda line, index: F.when(~rules.applies_to(line), index)
    )
    annotated_docs = (
        keyed_docs.join(_first_occurrences(docs, rules), "doc", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "kept",
            F.sort_array(F.concat(first_indices, F.array_compact(exempt_indices))),
        )
    )
    deduped_text = F.array_join(F.transform("kept", lambda index: lines[index]), "\n")
    n_near = F.zeroifnull("n_near")
    counts = [
        F.array_size(lines),
        F.array_size(lines) - F.array_size("kept") - n_near,
        n_near,
    ]
    return annotated_docs.select(
        F.col("row").withField("text", deduped_text).alias("row"),
        *(
            F.zeroifnull(count).cast("long").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts)
        ),
    ).select("row.*", *COUNT_COLUMNS)


@frees_scratch
def _first_occurrences(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return each `doc`'s indices of lines with no earlier match, and its near-duplicate count.

    Exact duplicates are reduced to their first occurrence map-side, before the shuffle. Lines are
    stored by length in small Parquet pages, so that length filters can skip irrelevant pages.
    """
    doc_lines = docs.select(doc_key(), F.split("text", "\n").alias("lines"))
    indexed_lines = F.transform(
        "lines", lambda line, i: F.struct("doc", i.alias("n"), line)
    )
    occurrences = doc_lines.select(
        F.inline(indexed_lines).alias("doc", "number", "line")
    )
    length_key = F.shiftleft(F.length("line").cast("long"), 32) + F.crc32("line")
    distinct_lines = (
        occurrences.filter(rules.applies_to(F.col("line")))
        .groupBy(length_key, "line")
        .agg(F.min(F.struct("doc", "number")).alias("rank"))
        .select(F.monotonically_increasing_id().alias("line_id"), "rank", "line")
    )
    with overriding(docs.sparkSession, _SMALL_PAGE_OPTIONS):
        lines = spool(
            with_segments(distinct_lines, rules.max_edits, rules.edit_percent),
            "distinct_lines",
        )
    long_lines = lines.filter(F.col("length") >= rules.min_near_chars)
    near_duplicates = find_near_duplicate_lines(
        long_lines, rules.max_edits, edit_percent=rules.edit_percent
    )
    return (
        lines.join(near_duplicates.withColumn("near", F.lit(True)), "line_id", "left")
        .groupBy(F.col("rank.doc").alias("doc"))
        .agg(
            F.collect_list(F.when(F.col("near").isNull(), F.col("rank.number"))).alias(
                "firsts"
            ),
            F.count("near").alias("n_near"),
        )
    )
