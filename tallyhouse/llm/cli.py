"""Prepare training data. Each command reads a Parquet table or archive and writes a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, coalesce, col, xxhash64

from tallyhouse.llm import near_dedup, packing, quality, sharding, warc
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.pii import redact_pii
from tallyhouse.llm.top_k import top_k
from tallyhouse.session import create_session


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages (page_id, url, html) as WARC files with an index."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Index a crawler's WARC files in place so that their pages can be restored."""
    warc.index_warc(spark, args.input, args.output)


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read pages from an archive, optionally filtered by a predicate on its index."""
    pages = warc.decode_pages(warc.read_warc(spark, args.input, args.where))
    # Crawler records have no page id, so derive one by hashing the URL and payload digest.
    page_id = coalesce("page_id", xxhash64("url", "payload_digest")).alias("page_id")
    return pages.select(page_id, "url", "html")


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of each page as a document (doc_id, url, text)."""
    pages = extract_main_text(spark.read.parquet(args.input))
    return pages.select(col("page_id").alias("doc_id"), "url", "text")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score document quality with a model trained on a labeled subset (doc_id, quality)."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


def _dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop exact duplicate documents."""
    return drop_exact_duplicates(spark.read.parquet(args.input))


def _near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop near-duplicate documents, keeping one per cluster."""
    return near_dedup.drop_near_duplicates(
        spark.read.parquet(args.input), args.threshold
    )


def _redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII in documents with placeholder tags."""
    return redact_pii(spark.read.parquet(args.input))


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents, append an EOS token, and pack them into padded training sequences."""
    encoded = Tokenizer(spark, args.tokenizer).encode(col("text"))
    ids = array_append(encoded, args.end_id).alias("ids")
    tokens = spark.read.parquet(args.input).select("doc_id", ids)
    return packing.pack_tokens(
        tokens, args.end_id, packing.training_costs(args.lengths)
    )


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write the rows of any table into one folder per shard."""
    df = spark.read.parquet(args.input)
    shards = sharding.shard_names(args.shards)
    sharding.write_shards(sharding.assign_shards(df, shards, args.keys), args.output)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the top-k vectors (vec_id, embedding) by inner product for each query."""
    queries = spark.read.parquet(args.queries)
    vectors = spark.read.parquet(args.input)
    return top_k(queries, vectors, args.k, exclude_self=args.skip_own_id)


_COMMANDS = {
    "archive": (_archive, {}),
    "index": (_index, {}),
    "restore": (_restore, {"--where": {"default": "true", "metavar": "SQL"}}),
    "extract": (_extract, {}),
    "score": (_score, {"--labels": {"required": True, "metavar": "TABLE"}}),
    "dedup": (_dedup, {}),
    "near-dedup": (
        _near_dedup,
        {"--threshold": {"type": float, "default": near_dedup.THRESHOLD}},
    ),
    "redact": (_redact, {}),
    "pack": (
        _pack,
        {
            "--end-id": {
                "type": int,
                "required": True,
                "help": "ends documents, and pads",
            },
            "--tokenizer": {"metavar": "FILE"},
            "--lengths": {
                "type": int,
                "nargs": "+",
                "default": packing.SEQUENCE_LENGTHS,
            },
        },
    ),
    "shard": (
        _shard,
        {
            "--shards": {"type": int, "required": True},
            "--keys": {"nargs": "+", "default": ["doc_id"]},
        },
    ),
    "search": (
        _search,
        {
            "--queries": {"required": True, "metavar": "TABLE"},
            "--k": {"type": int, "default": 5},
            "--skip-own-id": {
                "action": "store_true",
                "help": "the queries are rows of the input",
            },
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, kwargs in {"input": {}, "output": {}, **options}.items():
            subparser.add_argument(argument, **kwargs)
    args = parser.parse_args(argv)
    result = args.run(create_session(args.local), args)
    if result is not None:
        result.write.parquet(args.output)
