"""Write a ready-made corpus report to a new Parquet folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cohortcast.llm import queries
from cohortcast.runtime import build_session

REPORTS = (
    queries.archived_pages,
    queries.page_texts,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m cohortcast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables", help="the folder with the input tables")
        subparser.add_argument("output", help="the folder to create")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
