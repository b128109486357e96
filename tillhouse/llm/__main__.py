"""Command-line interface to run a report on a corpus and show or save the result."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

REPORTS = (
    queries.html_extraction,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.license_scan,
    queries.personal_data,
    queries.document_fingerprints,
    queries.ngram_jaccard_join,
    queries.substring_dedup,
    queries.bpe_round_trip,
    queries.best_fit_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description="Examine a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.add_argument(
            "corpus",
            help="a folder that holds documents.parquet, labels.parquet or pages.parquet",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder, as Parquet",
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    result_df = options.report(build_session(), options.corpus)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
