"""Run one operator on a corpus folder: python -m daybook.llm NAME CORPUS_DIR OUTPUT."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from daybook.llm import queries
from daybook.session import build_session

_QUERIES = {
    "quality": queries.quality_scores,
    "languages": queries.document_languages,
    "near-duplicates": queries.near_duplicates,
    "leaks": queries.benchmark_leaks,
    "repetition": queries.repetition_verdicts,
    "token-counts": queries.token_counts,
    "pieces": queries.sampled_pieces,
}
_WRITERS = {"shards": queries.document_shards, "archives": queries.archived_pages}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="daybook.llm", description="Operators on a corpus of training texts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in (_QUERIES | _WRITERS).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query, files=[])
        subparser.add_argument("corpus_dir", help="folder of Parquet tables")
        subparser.add_argument("output", help="new folder for the result as Parquet")
        if name in _WRITERS:
            subparser.add_argument("files", nargs=1, help=f"new folder for the {name}")
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus_dir, *args.files).write.parquet(args.output)


if __name__ == "__main__":
    main()
