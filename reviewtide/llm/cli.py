"""Run one corpus operator from a Parquet table, or from web archives, into a new folder."""

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from reviewtide.llm.decontamination import drop_contaminated
from reviewtide.llm.derivatives import build_derivatives
from reviewtide.llm.licenses import scan_licenses
from reviewtide.llm.near_duplicates import drop_near_duplicates
from reviewtide.llm.packing import assemble_sequences, pack_documents
from reviewtide.llm.parity import Similarity
from reviewtide.llm.quality import filter_by_quality, fit_language_profiles
from reviewtide.llm.sharding import write_shards
from reviewtide.llm.site_templates import extract_main_text
from reviewtide.llm.substrings import remove_repeats
from reviewtide.llm.token_counts import compute_length_histogram, compute_length_profile
from reviewtide.session import build_session

Options = argparse.Namespace

# The argparse settings for each option, shared by all commands.
OPTIONS = {
    "--benchmark": {"required": True, "help": "table of test items: item_id, text"},
    "--trusted": {"help": "documents to learn the languages from; default: the input"},
    "--threshold": {
        "type": Fraction,
        "default": "0.75",
        "help": "least Jaccard similarity",
    },
    "--min-bytes": {"type": int, "default": 50, "help": "shortest repeat to remove"},
    "--tokenizer": {
        "required": True,
        "help": "file in the format of the tokenizers library",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "ends each document and pads sequences",
    },
    "--capacity": {"type": int, "default": 2048, "help": "tokens in a sequence"},
    "--shards": {"type": int, "required": True, "help": "how many to write"},
    "--seed": {"type": int, "default": 0, "help": "of the random order"},
}


def _derive(spark: SparkSession, options: Options) -> None:
    """Write metadata and plain-text archives of web archives, and count their problems."""
    index = build_derivatives(spark, options.input, options.output)
    index.groupBy("warc_type", "problem").count().show()


def _extract(spark: SparkSession, options: Options) -> DataFrame:
    """Extract the main text of web pages."""
    return extract_main_text(spark.read.parquet(options.input))


def _licenses(spark: SparkSession, options: Options) -> DataFrame:
    """List the licences that documents declare."""
    return scan_licenses(spark.read.parquet(options.input))


def _filter(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the documents that read like running text."""
    language_profiles = fit_language_profiles(
        spark.read.parquet(options.trusted or options.input)
    )
    return filter_by_quality(spark.read.parquet(options.input), language_profiles)


def _deduplicate(spark: SparkSession, options: Options) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    similarity = Similarity(threshold=options.threshold)
    return drop_near_duplicates(spark.read.parquet(options.input), similarity)


def _remove_repeats(spark: SparkSession, options: Options) -> DataFrame:
    """Remove substrings that already occur in an earlier document."""
    return remove_repeats(spark.read.parquet(options.input), options.min_bytes)


def _decontaminate(spark: SparkSession, options: Options) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        *map(spark.read.parquet, (options.input, options.benchmark))
    )


def _count_tokens(spark: SparkSession, options: Options) -> DataFrame:
    """Profile the lengths of documents in tokens."""
    return compute_length_profile(
        compute_length_histogram(spark.read.parquet(options.input), options.tokenizer)
    )


def _pack(spark: SparkSession, options: Options) -> DataFrame:
    """Pack documents into padded training sequences."""
    docs = spark.read.parquet(options.input)
    chunks = pack_documents(docs, options.tokenizer, options.end_id, options.capacity)
    return assemble_sequences(chunks, options.end_id, options.capacity)


def _shard(spark: SparkSession, options: Options) -> None:
    """Write documents in random order as shards of equal length."""
    write_shards(
        spark.read.parquet(options.input), options.output, options.shards, options.seed
    )


# Maps each command to its handler and options. A returned DataFrame is written as Parquet.
COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], DataFrame | None], str]] = {
    "derive": (_derive, ""),
    "extract": (_extract, ""),
    "licenses": (_licenses, ""),
    "filter": (_filter, "--trusted"),
    "deduplicate": (_deduplicate, "--threshold"),
    "cut-repeats": (_remove_repeats, "--min-bytes"),
    "decontaminate": (_decontaminate, "--benchmark"),
    "count-tokens": (_count_tokens, "--tokenizer"),
    "pack": (_pack, "--tokenizer --end-id --capacity"),
    "shard": (_shard, "--shards --seed"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run one command. Fails if the output already exists."""
    parser = argparse.ArgumentParser(prog="reviewtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ("input", "output", *option_names.split()):
            subparser.add_argument(argument, **OPTIONS.get(argument, {}))
    options = parser.parse_args(argv)
    result = options.command(spark or build_session(), options)
    if result is not None:
        result.write.parquet(options.output)
