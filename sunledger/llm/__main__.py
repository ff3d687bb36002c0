"""Command-line entry point: ``python -m sunledger.llm JOB --input DIR --output PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from sunledger.llm import queries
from sunledger.session import build_session
from sunledger.workspace import temporary_workspace

JOBS = (
    queries.url_verdicts,
    queries.exact_duplicates,
    queries.shingle_duplicates,
    queries.embedding_duplicates,
    queries.document_languages,
    queries.secret_findings,
    queries.document_licenses,
    queries.word_piece_counts,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.spelling_groups,
    queries.benchmark_overlap,
    queries.decontaminated_documents,
    queries.benchmark_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. Fails if the output path already exists."""
    parser = argparse.ArgumentParser(
        "sunledger.llm", description="Text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="folder of tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="table to write"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session()
    with temporary_workspace(spark):
        args.job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
