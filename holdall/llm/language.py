"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from concatenated text excerpts. A text
is compressed with each dictionary, and the language with the smallest output is the prediction.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.llm.words import Words, apply_text_udf
from holdall.operators.keyed import top_n_per_key

UNDETERMINED = "und"

# Use lazy matching because the faster strategies miss too many dictionary matches.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 19,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 3,
    "min_match": 5,
}
# Compress in chunks, since a long text soon matches itself better than any dictionary.
_CHUNK_BYTES = 4096
# Zstandard stores barely compressible chunks raw. Compressible padding keeps small savings visible.
_PADDING = bytes(32)


def fit_dictionaries(
    docs: DataFrame,
    excerpts: int = 500,
    excerpt_chars: int = 256,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null `lang` whose texts contain letters, most frequent first.

    Samples up to `excerpts` documents per language by hash and takes `excerpt_chars` characters
    from the middle of each. Raises ValueError if there are more than `max_languages` languages.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    counts_df = valid_docs.groupBy("lang").agg(
        F.count_distinct(sample_key).alias("texts")
    )
    counts = dict(counts_df.orderBy(F.desc("texts"), "lang").take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    if not counts:
        return {}
    # Pre-filter with a per-language sampling fraction so that few rows are shuffled.
    fractions = [2 * excerpts / count for count in counts.values()]
    thresholds = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))
    excess_chars = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    excerpt = F.substring("text", (excess_chars / 2).cast("int") + 1, excerpt_chars)
    candidates = valid_docs.filter(sample_key < thresholds[F.col("lang")]).select(
        "lang", sample_key, excerpt
    )
    candidates = candidates.toDF("lang", "draw", "excerpt").distinct()
    samples = dict(
        top_n_per_key(candidates, ["lang"], ["draw"], excerpts)
        .groupBy("lang")
        .agg(F.array_join(F.array_sort(F.collect_set("excerpt")), " "))
        .collect()
    )
    contents = _normalize_texts(
        pa.array([samples.get(lang) for lang in counts], pa.string())
    )
    return {lang: content for lang, content in zip(counts, contents) if content}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each row of `docs` from its full text, without a shuffle.

    - `closest`: the language with the smallest compressed size. Ties follow `dictionaries` order.
    - `margin`: the fraction of bytes saved over the runner-up, from 0 to 1. With only one language,
      the baseline is compression without a dictionary.
    - `language`: `closest`, or `und` if the margin is below `min_margin`.

    If the text is null or has no letters, or `dictionaries` is empty, both language columns are
    `und` and the margin is 0. Null and duplicate ids are preserved; other columns are ignored.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction = apply_text_udf(
        lambda texts: _predict_language(texts, dictionaries_bc.value),
        "closest string, margin double",
    )
    language = F.when(F.col("margin") >= min_margin, F.col("closest")).otherwise(
        UNDETERMINED
    )
    predictions_df = docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )
    return predictions_df.withColumn("language", language)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and strip digits and punctuation, which are common to all languages."""
    words = Words(texts)
    letters = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"\PL+", "")
    word_lists = pa.ListArray.from_arrays(words.offsets, letters.take(words.codes))
    return (
        pc.ascii_trim_whitespace(pc.binary_join(word_lists, " "))
        .cast("binary")
        .to_pylist()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[int]:
    starts = range(0, len(text), _CHUNK_BYTES)
    chunks = [
        b" ".join([_PADDING, text[i : i + _CHUNK_BYTES], _PADDING]) for i in starts
    ]
    return [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]


def _predict_language(
    texts: pa.Array, dictionaries: Mapping[str, bytes]
) -> pa.StructArray:
    closest = np.full(len(texts), UNDETERMINED, object)
    margin = np.zeros(len(texts))
    languages = list(dictionaries)
    contents = [*dictionaries.values(), b""][: max(len(languages), 2)]
    compressors = [_build_compressor(content) for content in contents]
    for row, text in enumerate(_normalize_texts(texts)):
        if text and languages:
            sizes = _compressed_sizes(text, compressors)
            best = sizes.index(min(sizes[: len(languages)]))
            closest[row], margin[row] = languages[best], max(
                1 - sizes.pop(best) / min(sizes), 0
            )
    return pa.record_batch({"closest": closest, "margin": margin}).to_struct_array()
