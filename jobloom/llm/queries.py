"""Run the corpus operators with their production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    length,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from jobloom.llm.byte_bpe import ByteBpe
from jobloom.llm.corpus import id_column, read_corpus
from jobloom.llm.decontamination import flag_contaminated
from jobloom.llm.divergence import audit_sources
from jobloom.llm.licences import scan_licences
from jobloom.llm.main_text import extract_main_text
from jobloom.llm.mixing import cycle_weights, count_sampled_words
from jobloom.llm.quality_classifier import (
    CompressionClassifier,
    fit_classifier,
    score_documents,
)
from jobloom.llm.repeated_spans import remove_repeated_spans
from jobloom.llm.repetition import measure_repetition
from jobloom.llm.simhash import find_near_duplicate_groups
from jobloom.llm.token_alignment import (
    align_tokens,
    count_links,
    score_links,
    format_alignment_groups,
)
from jobloom.llm.token_shards import TokenShards
from jobloom.llm.tokenizing import tokenizer_file
from jobloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from jobloom.sources.storage import materialize, create_scratch_folder

QUALITY_THRESHOLD = 0.3
REPEAT_BYTES = 400
# A 50-word passage is often under 400 bytes, but rarely under 250.
PASSAGE_BYTES = 250
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MIN_DOC_FREQUENCY = 3
TOP_TERMS = 200
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with its length in code points."""
    texts = extract_main_text(read_corpus(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_corpus(spark, tables_dir)
    scores = score_documents(
        docs, train_quality_model(docs, tables_dir), QUALITY_THRESHOLD
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's bytes in long repeated spans, with a hash of the remaining text.

    `has_repeats` also flags documents whose repeated passages are too short to be removed.
    """
    return remove_repeated_spans(
        read_corpus(spark, tables_dir), REPEAT_BYTES, PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "has_repeats",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best-matching URL rule for each page and whether the page is allowed."""
    pages = read_corpus(spark, tables_dir, "pages")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and return per-document stats read back from the files."""
    return export_tokens(read_corpus(spark, tables_dir))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, tables_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filters."""
    return measure_repetition(read_corpus(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and identify the matching item."""
    benchmark = read_corpus(spark, tables_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, tables_dir), benchmark)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing sources by weight."""
    docs = read_corpus(spark, tables_dir)
    return count_sampled_words(docs, cycle_weights(docs, SOURCE_WEIGHTS))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and its number of licence notices."""
    best_match = get("matches", 0)
    return scan_licences(read_corpus(spark, tables_dir)).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        size("matches").cast("long").alias("n_matches"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both outputs."""
    tokenizer = ByteBpe(spark, tokenizer_file(BYTE_RANKS))
    return tokenizer.decode(tokenizer.encode(read_corpus(spark, tables_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report pairwise vocabulary divergence between sources and their overrepresented terms."""
    return audit_sources(read_corpus(spark, tables_dir), MIN_DOC_FREQUENCY, TOP_TERMS)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizers on each document and score its alignment links by corpus frequency."""
    paths = map(tokenizer_file, ALIGNED_TOKENIZERS)
    aligned = materialize(align_tokens(read_corpus(spark, tables_dir), *paths))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with_digest = (
        format_alignment_groups(aligned)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    return score_links(with_digest, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def train_quality_model(docs: DataFrame, tables_dir: str) -> CompressionClassifier:
    """Train the quality classifier on `docs`, using the labels in the 80% training split."""
    labels = read_corpus(docs.sparkSession, tables_dir, "labels")
    return fit_classifier(docs, labels.filter(~_is_held_out()))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, keep_order: bool = False
) -> DataFrame:
    """Write token shards, and read back every document's position, length and checksum.

    Without an `output_dir`, the shards are temporary and last until the application ends.
    """
    spark = docs.sparkSession
    shards = TokenShards(spark, output_dir or create_scratch_folder(spark, "tokens"))
    shards.write(docs, tokenizer_file(TOKENIZER), EOS_TOKEN_ID, keep_order=keep_order)
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    return shards.documents().select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    """Return whether the id is in the 20% holdout split. False for null ids, which are unlabelled."""
    return (crc32(id_column().cast("string")) % 5).eqNullSafe(0)
