"""CLI for the corpus tools: `python -m stallbook.llm <report> --input ... --output ...`."""

import argparse
from collections.abc import Sequence

from stallbook.llm import plans
from stallbook.llm.fixity import audit_replicas, build_merkle_trees
from stallbook.llm.warc import read_warc_files
from stallbook.session import build_session

REPORTS = (
    plans.page_articles,
    plans.language_report,
    plans.license_report,
    plans.quality_rule_report,
    plans.quality_score_report,
    plans.near_duplicate_report,
    plans.repeated_span_report,
    plans.contamination_report,
    plans.mix_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report or a fixity audit and write the result as Parquet."""
    args = _parser().parse_args(argv)
    spark = build_session()
    if "report" in args:
        result_df = args.report(spark, args.input)
    else:
        result_df = audit_replicas(
            {
                path: build_merkle_trees(read_warc_files(spark, path))
                for path in args.replicas
            }
        ).report()
    result_df.write.parquet(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m stallbook.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder with documents.parquet and the other inputs",
        )
        subparser.set_defaults(report=report)
    audit_parser = subparsers.add_parser(
        "audit", help="Compare replicas of WARC files and locate the records at fault."
    )
    audit_parser.add_argument(
        "replicas", nargs="+", help="a folder for each replica, the most trusted first"
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    return parser


if __name__ == "__main__":
    main()
