"""Command-line interface for the corpus jobs: ``python -m tapeloom.llm JOB --input FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tapeloom.llm import queries
from tapeloom.settings import build_session

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.document_licences,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.stored_tokens,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="tapeloom.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result; by default its first rows are shown",
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output", dest="output_dir", help="a new folder for the job's files"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result = job(build_session(f"tapeloom {job.__name__}"), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
