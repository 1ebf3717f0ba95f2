"""CLI: ``python -m sillon.llm <report> --data-dir ... --save ...`` writes one audit report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from sillon.llm import queries
from sillon.session import build_session

REPORTS = (
    queries.document_languages,
    queries.boilerplate_lines,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.benchmark_overlap,
    queries.document_licenses,
    queries.personal_data_spans,
    queries.byte_bpe_round_trip,
    queries.stored_tokens,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per report."""
    parser = argparse.ArgumentParser(
        prog="sillon.llm", description="Audit reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=inspect.getdoc(report).replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the Parquet tables"
        )
        subparser.add_argument(
            "--save", required=True, metavar="PATH", help="new folder for the report"
        )
        for name in list(inspect.signature(report).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and write the selected report."""
    options = vars(build_parser().parse_args(argv))
    report = options.pop("report")
    output_path = options.pop("save")
    with build_session() as spark:
        report(spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
