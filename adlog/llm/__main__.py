"""Command-line entry point: run one corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from adlog.llm import queries
from adlog.session import build_session

QUERIES = (
    queries.repeated_substrings,
    queries.benchmark_leaks,
    queries.balanced_shards,
    queries.token_file_index,
    queries.maximal_chats,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.similar_embeddings,
    queries.document_languages,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="adlog.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
