"""Write a corpus report for the documents in a data directory."""

import argparse
from collections.abc import Sequence

from tillroll.llm.queries import REPORTS
from tillroll.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir",
            help="folder with documents.parquet, and benchmark or labels if needed",
        )
        subparser.add_argument("output", help="new Parquet folder")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(
        build_session("tillroll-corpus", args.master), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
