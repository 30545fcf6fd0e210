"""Run one training-data job over a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from snowloom.llm import jobs
from snowloom.session import build_session
from snowloom.sources.scratch import scratch_scope
from snowloom.sources.store import TableStore

JOBS = (
    jobs.extract_main_text,
    jobs.identify_languages,
    jobs.deduplicate_lines,
    jobs.fingerprint_documents,
    jobs.find_similar_documents,
    jobs.find_similar_embeddings,
    jobs.score_documents,
    jobs.score_repetitiveness,
    jobs.sample_pieces,
    jobs.pack_documents,
    jobs.write_token_matrices,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="python -m snowloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="holds each input table as <name>.parquet"
        )
        subparser.add_argument("output_dir", help="gets the result as a subfolder")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        if args.job is jobs.write_token_matrices:
            args.job(spark, args.data_dir, args.output_dir)
        else:
            TableStore(spark, args.output_dir).write(
                args.job.__name__, args.job(spark, args.data_dir)
            )


if __name__ == "__main__":
    main()
