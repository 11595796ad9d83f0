"""Finding benchmark items inside documents, with built-in functions only.

Items and documents are fingerprinted at every word, in windows that fit inside a shingle. So each
shingle that a passage shares with an item shows as a pair of equal windows, however the rest was
cut or edited. Where enough windows are close, passages as long as the item are compared exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.llm.corpus import broadcast_if_small, doc_key, filter_by_key, let, spool
from holdall.llm.simhash import (
    WINDOW_SHAPES,
    fingerprint_all_windows,
    hamming_join,
    fingerprint_strided_windows,
)
from holdall.operators.keyed import skew_safe_join
from holdall.sources.folders import frees_scratch

_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class ContaminationRules:
    """When a passage counts as a copy of an item.

    Words are runs of letters and digits, so case, punctuation and spacing make no difference. A
    passage as long as the item must hold `min_similarity` of the weight of the item's distinct
    shingles of `shingle_words` words. A shingle weighs less the more items hold it, so that an
    instruction common to many is weak evidence. An item shorter than a shingle matches nothing.
    Windows within `radius` bits count as close. Every copy is found at any radius.
    """

    radius: int = 3
    shingle_words: int = 5
    min_similarity: float = 0.75

    def __post_init__(self):
        if self.shingle_words <= WINDOW_SHAPES[0].reach or self.radius < 0:
            raise ValueError(
                f"Need shingle_words > {WINDOW_SHAPES[0].reach} and radius >= 0."
            )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """For each row of `docs`: `doc_id`, `contaminated`, `n_items`, and its closest item's figures.

    Those are `item_id`, `similarity` and `first_word`, null for a clean document; ties go to the
    least item id. A null or blank text is clean. Rows are judged by their own texts, whether or not
    their ids are null or repeated. Other columns are ignored.
    """
    closest = F.min_by(
        F.struct("item_id", "similarity", "first_word"),
        F.struct(-F.col("similarity"), "item_id", "first_word"),
    )
    leaks = find_leaks(docs, benchmark, rules).groupBy("doc")
    found = leaks.agg(F.count("*").alias("n_items"), closest.alias("closest"))
    return skew_safe_join(docs.select(doc_key()), found, "doc").select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """The rows that `flag_contaminated` finds clean, with all their columns."""
    return filter_by_key(docs, find_leaks(docs, benchmark, rules), "left_anti")


@frees_scratch
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """One row per `doc` key and item that it holds: `item_id`, `similarity` and `first_word`.

    `first_word` counts the words before the most similar passage, or the earliest of several.
    `benchmark` holds `item_id` and `text`. Its repeated rows count once, and it may be empty.
    """
    items = _build_weighted_items(benchmark, rules.shingle_words)
    texts = docs.filter(F.col("text").isNotNull()).select(doc_key(), "text")
    candidates = spool(_find_candidate_passages(texts, items, rules), "candidates")
    suspects = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )

    start, n_words = F.col("start"), F.col("n_words")
    passage = F.slice(
        "hashes", F.greatest(start, F.lit(0)) + 1, n_words + F.least(start, F.lit(0))
    )
    passages = (
        suspects.select("doc", _word_hashes())
        .join(broadcast_if_small(candidates), "doc")
        .select(
            "doc",
            "item",
            F.greatest(start, F.lit(0)).alias("start"),
            passage.alias("passage"),
        )
    )
    compared = passages.join(items.select("item", "weights"), "item").select(
        "doc",
        "item",
        "start",
        _weighted_containment(rules.shingle_words).alias("similarity"),
    )
    earliest_best = F.min_by("start", F.struct(-F.col("similarity"), "start"))
    return (
        compared.groupBy("doc", "item")
        .agg(F.max("similarity").alias("similarity"), earliest_best.alias("first_word"))
        .filter(F.col("similarity") >= rules.min_similarity)
        .select("doc", "item.item_id", "similarity", "first_word")
    )


def _words() -> Column:
    # Upper case, unlike lower, also gives "ß" and "SS" one spelling.
    return F.array_remove(F.split(F.upper("text"), r"[^\p{L}\p{M}\p{N}]+"), "")


def _word_hashes() -> Column:
    return F.transform(_words(), lambda word: F.xxhash64(word)).alias("hashes")


def _simhash_features() -> Column:
    """The hashes that words vote with. A short word is hashed together with the next one.

    On their own, the few commonest words would vote as blocs and make all long windows look alike.
    """

    def vote(word: Column, following: Column) -> Column:
        return F.xxhash64(
            word, F.when(F.octet_length(word) <= _SHORT_WORD_BYTES, following)
        )

    votes = let(
        _words(),
        lambda words: F.zip_with(words, F.slice(words, 2, F.size(words)), vote),
    )
    return votes.alias("votes")


def _shingles(hashes: str, size: int) -> Column:
    """The distinct shingles of an array of word hashes. A shorter array gives one of its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda at: F.xxhash64(F.slice(hashes, at, size)))
    )


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Each `item` key with its words' `votes`, and its shingles grouped by their `weights`.

    A weight is an inverse item frequency in thousandths. Integers add up alike in any order.
    """
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    hashed = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item, _word_hashes(), _simhash_features())
    )
    items = spool(hashed.filter(F.size("hashes") >= shingle_words), "items")
    held = items.select(
        "item", F.explode(_shingles("hashes", shingle_words)).alias("shingle")
    )
    weight = F.ceil(1000 * F.log1p(items.count() / F.count("*"))).alias("weight")
    weights = (
        skew_safe_join(held, held.groupBy("shingle").agg(weight), "shingle")
        .groupBy("item", "weight")
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(F.collect_list(F.struct("weight", "shingles")).alias("weights"))
    )
    return spool(items.drop("hashes").join(weights, "item"), "weighted_items")


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Where in a `doc` a passage of `n_words` may `start` that is similar enough to an `item`.

    A passage loses nothing by moving up to its first shared shingle, so a best one starts at a
    close window. The places at which the item's first word would stand are tried as well.
    """
    # The vote of a shingle's last word may depend on what follows it.
    shape = [
        shape
        for shape in WINDOW_SHAPES
        if shape.level == 0 and shape.size < rules.shingle_words
    ][-1]
    sure = F.slice("votes", 1, F.size("votes") - 1).alias("hashes")
    indexed = fingerprint_all_windows(
        items.select("item", sure, F.lit(shape.size).alias("size"))
    )
    windows = fingerprint_strided_windows(
        texts.select("doc", _simhash_features().alias("hashes")), [shape]
    )
    close = (
        hamming_join(windows, indexed, rules.radius)
        .groupBy("doc", F.col("match.item").alias("item"))
        .agg(
            F.sort_array(F.collect_set("position")).alias("places"),
            F.collect_set(F.col("position") - F.col("match.position")).alias("aligned"),
        )
    )
    needs = items.select(
        "item",
        F.size("votes").alias("n_words"),
        _min_shingle_count(rules.min_similarity),
    )

    def leads_enough(place: Column, number: Column) -> Column:
        return F.get("places", number + F.col("fewest") - 1) < place + F.col("n_words")

    return (
        skew_safe_join(close, needs, "item", "inner")
        .withColumn("leading", F.filter("places", leads_enough))
        .filter(F.size("leading") > 0)
        .withColumn("start", F.explode(F.array_union("leading", "aligned")))
        .select("doc", "item", "n_words", "start")
    )


def _min_shingle_count(share: float) -> Column:
    """No fewer shingles can hold that share of an item's `weights`, even if all weigh the most."""
    total = F.aggregate(
        "weights",
        F.lit(0.0),
        lambda sum_, group: sum_ + group.weight * F.size(group.shingles),
    )
    fewest = F.floor(share * total / F.array_max("weights.weight"))
    return F.greatest(fewest, F.lit(1)).cast("int").alias("fewest")


def _weighted_containment(shingle_words: int) -> Column:
    """The share of an item's `weights` that a `passage` holds."""

    def total(count) -> Column:
        weighed = F.transform(
            "weights", lambda group: group["weight"] * count(group["shingles"])
        )
        return F.aggregate(
            weighed, F.lit(0).cast("long"), lambda left, right: left + right
        )

    found = _shingles("passage", shingle_words)
    return total(lambda own: F.size(F.array_intersect(own, found))) / total(F.size)
