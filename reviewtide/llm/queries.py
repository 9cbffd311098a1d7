"""Named corpus queries, each applying one operator with production settings to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import new_scratch_path
from reviewtide.llm.decontamination import assess_contamination
from reviewtide.llm.licenses import scan_licenses
from reviewtide.llm.near_duplicates import find_near_duplicate_groups
from reviewtide.llm.packing import pack_documents
from reviewtide.llm.quality import assess_quality, fit_language_profiles
from reviewtide.llm.sharding import write_shards
from reviewtide.llm.site_templates import extract_main_text
from reviewtide.llm.substrings import find_repeats
from reviewtide.llm.token_counts import compute_length_histogram, compute_length_profile
from reviewtide.llm.tokens import resolve_tokenizer_path

N_SHARDS = 8
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to eight equal-length shards and return a manifest.

    ``size`` is the text's byte length plus one for a separator. ``law`` names the quantity balanced
    across shards. Adding a shard moves every boundary, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(docs, new_scratch_path(spark, "shards"), N_SHARDS).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared by each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether each document is natural prose in one of the corpus's languages."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs, fit_language_profiles(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark test item and report the strongest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return assess_contamination(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with site boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from earlier ones, and hash the rest."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document token length with its quantile and retention at that context length."""
    docs = read_table(spark, data_dir, "documents")
    return compute_length_profile(
        compute_length_histogram(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences; return each piece with its token ids and checksum."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
