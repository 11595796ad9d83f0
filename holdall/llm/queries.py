"""Queries that apply the operators to a stored corpus, each a function of `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.llm.corpus import held_out, read_corpus, text_bytes
from holdall.llm.decontamination import flag_contaminated
from holdall.llm.jaccard_join import near_duplicate_groups
from holdall.llm.language import UNDETERMINED, fit_dictionaries, identify_language
from holdall.llm.licenses import scan_licenses
from holdall.llm.line_dedup import deduplicate_lines
from holdall.llm.packing import HarmonicPacking, pack_documents
from holdall.llm.quality import fit_log_ratios, score_quality
from holdall.llm.sharding import write_shards
from holdall.llm.token_store import TokenStore, write_token_store
from holdall.llm.tokens import ID_TYPE, DocumentEncoder, get_vocabulary_path
from holdall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from holdall.sources.folders import create_temp_dir

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
PACKED_END_ID = 2
STORED_END_ID = 1
SHARDS = 40
RECORD_HEADER_BYTES = 16

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality outside the 20% holdout set."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    positive_labels = labels.filter((F.col("quality") == 1) & ~held_out())
    return score_quality(docs, fit_log_ratios(docs, positive_labels))


# The metrics and heuristic rules of `document_quality`; SQL cannot reproduce the fitted score.
QUALITY_MEASURES_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words
               FROM documents),
windows AS (SELECT doc_id, at_word, count(*) OVER (PARTITION BY doc_id, window_words) AS copies
            FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS at_word,
                         unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS window_words
                  FROM texts)),
repeats AS (SELECT doc_id, count(DISTINCT at_word + step) AS n
            FROM windows, range(3) steps(step) WHERE copies > 1 GROUP BY doc_id),
lined AS (SELECT *, [line FOR line IN string_split(text, chr(10))
                     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, each with its token ids and pieces."""
    return build_training_sequences(read_corpus(spark, data_dir), vocabulary)


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the location of each piece."""
    return piece_placements(packed_sequences(spark, data_dir, vocabulary))


def build_training_sequences(
    docs: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    encoder = DocumentEncoder(
        vocabulary or get_vocabulary_path(VOCABULARY), PACKED_END_ID
    )
    return pack_documents(docs, encoder, HarmonicPacking(SEQUENCE_TOKENS))


def piece_placements(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per piece, with a checksum of its slice of the sequence's token ids."""
    first_byte = F.col("offset") * ID_TYPE.itemsize + 1
    ids = F.substring("ids", first_byte, F.col("length") * ID_TYPE.itemsize)
    return sequences.select(
        "sequence_id", "size_class", "ids", F.inline("pieces")
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        *([ids.alias("ids")] if with_ids else []),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using dictionaries fitted without the 20% holdout set."""
    docs = read_corpus(spark, data_dir)
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the 20% holdout set."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_corpus(spark, data_dir), labels)


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's own or inherited license. The corpus must have a `path` column."""
    return scan_licenses(read_corpus(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose edit distance to an earlier line is at most 2 or 5% of their length."""
    return deduplicate_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                     FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
             FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
          GROUP BY doc_id),
shared AS (SELECT a.doc_id, b.doc_id AS other, count(*) AS n
           FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached AS (SELECT doc_id, doc_id AS other FROM documents
            UNION SELECT reached.doc_id, links.other
            FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize all documents into a token store and read each one back through the index."""
    docs = read_corpus(spark, data_dir)
    encoder = DocumentEncoder(
        vocabulary or get_vocabulary_path(VOCABULARY), STORED_END_ID
    )
    store = write_token_store(
        docs, encoder, output or create_temp_dir(spark, "token_store")
    )
    fetched = TokenStore.open(store.folder).lookup(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts and list the written records."""
    folder = output or f"{create_temp_dir(spark, 'shuffle')}/shards"
    return write_shards(read_corpus(spark, data_dir), folder, SHARDS, seed).select(
        "doc_id",
        (text_bytes() + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
