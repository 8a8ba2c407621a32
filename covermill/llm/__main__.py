"""Run a corpus operator on a Parquet table and write the result to a new Parquet directory."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from covermill.llm.exact_dedup import exact_duplicates
from covermill.llm.html.extraction import (
    extract_main_text,
    train_extractor,
    train_on_markup,
)
from covermill.llm.jaccard.join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from covermill.llm.language.identify import identify_language, train_language_model
from covermill.llm.lines.dedup import LineMatchConfig, remove_repeated_lines
from covermill.llm.repeats.dedup import (
    RepeatSearchConfig,
    remove_repeats,
    repeat_groups,
)
from covermill.llm.tokens.bpe import Vocabulary, decode, encode
from covermill.llm.tokens.packing import assemble_sequences, pack
from covermill.llm.tokens.pieces import FileTokenizer, token_pieces
from covermill.llm.top_k import top_k
from covermill.llm.url_filter import VERDICTS, judge_urls
from covermill.session import build_session

Handler = Callable[[DataFrame, Namespace], DataFrame]

_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"help": "the Parquet table to read"},
    "output": {"help": "the Parquet folder to write, which must not exist yet"},
    "--labelled": {"help": "a Parquet table to learn from instead of the input"},
    "--rules": {
        "required": True,
        "help": "a CSV file without a header, with verdict, host and path on each line",
    },
    "--default": {
        "choices": VERDICTS,
        "default": "allow",
        "help": "the verdict where no rule fits",
    },
    "--max-edits": {
        "type": int,
        "default": LineMatchConfig.max_edits,
        "help": "the edits by which equal lines may differ",
    },
    "--words": {
        "type": int,
        "default": SimilarityConfig.words,
        "help": "the words in a shingle",
    },
    "--percent": {
        "type": int,
        "default": SimilarityConfig.percent,
        "help": "the Jaccard similarity that makes a link",
    },
    "--min-length": {
        "type": int,
        "default": RepeatSearchConfig.min_length,
        "help": "the bytes of the shortest repeat",
    },
    "--min-words": {
        "type": int,
        "help": "also cut repeats of so many words, however few bytes they have",
    },
    "--ranks": {"required": True, "help": "a .tiktoken file of merge ranks"},
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the token that ends a document",
    },
    "--capacity": {"type": int, "default": 1024, "help": "the tokens in a sequence"},
    "--queries": {
        "required": True,
        "help": "a Parquet table with vec_id and embedding",
    },
    "--count": {"type": int, "default": 5, "help": "the neighbours per query"},
}

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _build_repeat_config(args: Namespace) -> RepeatSearchConfig:
    return RepeatSearchConfig(
        args.min_length, anchor_length=max(1, args.min_length // 3)
    )


@_command("judge-urls", "--rules", "--default")
def _evaluate_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Annotate each URL with its best matching rule and whether it is allowed."""
    rules = pages.sparkSession.read.csv(
        args.rules, "verdict string, host string, path string"
    )
    return judge_urls(pages, rules, args.default)


@_command("extract-text", "--labelled")
def _extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text. Labelled pages need html and main_text columns."""
    model = (
        train_extractor(pages.sparkSession.read.parquet(args.labelled))
        if args.labelled
        else train_on_markup(pages)
    )
    return extract_main_text(pages, model).drop("html")


@_command("identify-language", "--labelled")
def _identify_language(docs: DataFrame, args: Namespace) -> DataFrame:
    """Annotate each document with its predicted language. Labelled documents need text and lang columns."""
    training_docs = (
        docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    )
    return identify_language(docs, train_language_model(training_docs))


@_command("exact-duplicates")
def _exact_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return exact_duplicates(docs)


@_command("remove-lines", "--max-edits")
def _remove_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence."""
    return remove_repeated_lines(docs, LineMatchConfig(args.max_edits))


@_command("near-duplicates", "--words", "--percent")
def _near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Map each document to its near-duplicate group."""
    return near_duplicate_groups(docs, SimilarityConfig(args.words, args.percent))


@_command("similar-pairs", "--words", "--percent")
def _similar_pairs(docs: DataFrame, args: Namespace) -> DataFrame:
    """List all pairs of distinct texts that meet the Jaccard similarity threshold."""
    return similar_pairs(docs, SimilarityConfig(args.words, args.percent))


@_command("drop-near-duplicates", "--words", "--percent")
def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each near-duplicate group."""
    return drop_near_duplicates(docs, SimilarityConfig(args.words, args.percent))


@_command("list-repeats", "--min-length")
def _list_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the repeated passages with all their occurrences."""
    return repeat_groups(docs, _build_repeat_config(args))


@_command("remove-repeats", "--min-length", "--min-words")
def _remove_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove repeated passages from the documents."""
    return remove_repeats(docs, _build_repeat_config(args), args.min_words)


@_command("encode", "--ranks")
def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each document's text with its token IDs."""
    return encode(docs, Vocabulary.from_file(args.ranks)).drop("text")


@_command("decode", "--ranks")
def _decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Replace token IDs with their decoded bytes."""
    return decode(encoded, Vocabulary.from_file(args.ranks)).drop("ids")


@_command("pack", "--tokenizer", "--end-id", "--capacity")
def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    token_chunks = token_pieces(
        docs, FileTokenizer(args.tokenizer), args.end_id, args.capacity
    )
    return assemble_sequences(pack(token_chunks, args.capacity))


@_command("search", "--queries", "--count")
def _search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k vectors by inner product for each query, excluding self-matches."""
    return top_k(vectors.sparkSession.read.parquet(args.queries), vectors, args.count)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the command-line arguments)."""
    parser = argparse.ArgumentParser(
        prog="python -m covermill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("input", "output", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    handler(
        build_session(f"covermill {args.command}").read.parquet(args.input), args
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
