"""Running one operator over a Parquet table from a shell or a scheduler: ``python -m martsmith.llm <job> --help``."""

import argparse
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from martsmith.llm import (
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    piece_encoding,
    quality,
    secret_scan,
    tool_calls,
    url_filter,
    warc,
)
from martsmith.llm.url_model import UrlModel
from martsmith.session import build_session


def filter_quality(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that are long enough and don't repeat themselves."""
    quality.filter_by_quality(
        docs, quality.QualityRules(min_words=args.min_words)
    ).write.parquet(args.target)


def dedup_lines(docs: DataFrame, args: Namespace) -> None:
    """Cut the runs of lines that came before."""
    line_dedup.delete_repeated_runs(
        docs, line_dedup.RunLength(args.lines, args.words)
    ).write.parquet(args.target)


def dedup_documents(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near copies."""
    jaccard = jaccard_join.Jaccard(args.shingle_words, args.threshold)
    jaccard_join.drop_near_duplicates(docs, jaccard).write.parquet(args.target)


def dedup_embeddings(vectors: DataFrame, args: Namespace) -> None:
    """Group close embeddings, and mark the one to keep of each group."""
    hashing = embedding_dedup.CosineHashing(args.threshold, args.miss_rate)
    embedding_dedup.find_near_duplicate_vectors(vectors, hashing).write.parquet(
        args.target
    )


def mask_secrets(docs: DataFrame, args: Namespace) -> None:
    """Replace the credentials in each text by a mask."""
    secret_scan.mask_secrets(docs).write.parquet(args.target)


def judge_urls(pages: DataFrame, args: Namespace) -> None:
    """Allow or block each URL, by rule or else by character language models."""
    rules = dict.fromkeys(args.allow, url_filter.ALLOW) | dict.fromkeys(
        args.block, url_filter.BLOCK
    )
    model = UrlModel.load(pages.sparkSession, args.model) if args.model else None
    url_filter.classify_urls(pages, rules, model).write.parquet(args.target)


def mix_sources(docs: DataFrame, args: Namespace) -> None:
    """Draw and repeat documents until each source has its share of the words."""
    weights = docs.sparkSession.read.parquet(args.weights)
    mix = mixing.Mix(args.budget, args.max_repeats, args.seed)
    mixing.mix_sources(docs, weights, mix).write.parquet(args.target)


def encode(docs: DataFrame, args: Namespace) -> None:
    """Replace each text by its SentencePiece ids."""
    piece_encoding.encode_pieces(docs, args.model).drop("text").write.parquet(
        args.target
    )


def decode(rows: DataFrame, args: Namespace) -> None:
    """Replace each list of SentencePiece ids by its text."""
    piece_encoding.decode_pieces(rows, args.model).drop("token_ids").write.parquet(
        args.target
    )


def format_chats(messages: DataFrame, args: Namespace) -> None:
    """Write each conversation as canonical JSON, with its tool calls linked, ordered and validated."""
    tool_calls.format_chats(
        messages, messages.sparkSession.read.parquet(args.tools)
    ).write.parquet(args.target)


def archive_pages(pages: DataFrame, args: Namespace) -> None:
    """Write pages as WARC files, and list those in the table manifest beside them."""
    warc.archive_pages(pages, args.target, datetime.now(UTC))


def read_archives(manifest: DataFrame, args: Namespace) -> None:
    """Turn the WARC files that a table lists under path into a table of payload chunks."""
    warc.read_archives(manifest).write.parquet(args.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martsmith.llm")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job, defaults: object = None, *settings: str) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("source", help="Parquet table to read")
        command.add_argument(
            "target", help="new folder for the result, as an absolute path or a URI"
        )
        for name in settings:
            option = name.replace("_", "-")
            value = getattr(defaults, name)
            command.add_argument(
                f"--{option}", type=type(value), default=value, help=f"default: {value}"
            )
        return command

    add(filter_quality, quality.QualityRules(), "min_words")
    add(dedup_lines, line_dedup.RunLength(), "lines", "words")
    add(dedup_documents, jaccard_join.Jaccard(), "shingle_words", "threshold")
    add(dedup_embeddings, embedding_dedup.CosineHashing(), "threshold", "miss_rate")
    add(mask_secrets)
    urls = add(judge_urls)
    for verdict in (url_filter.ALLOW, url_filter.BLOCK):
        urls.add_argument(
            f"--{verdict}",
            nargs="+",
            default=[],
            metavar="RULE",
            help="host with an optional path",
        )
    urls.add_argument(
        "--model",
        help="folder of a saved model; by default one is learnt from the rules",
    )
    mix = add(mix_sources, mixing.Mix(), "budget", "max_repeats", "seed")
    mix.add_argument(
        "--weights", required=True, help="Parquet table of source and weight"
    )
    for job in (encode, decode):
        add(job).add_argument(
            "--model",
            help="SentencePiece model file; by default the one in $TOKENIZER_DIR",
        )
    add(format_chats).add_argument(
        "--tools", required=True, help="Parquet table of name and parameters"
    )
    add(archive_pages)
    add(read_archives)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = _build_parser().parse_args(arguments)
    args.job(build_session().read.parquet(args.source), args)
