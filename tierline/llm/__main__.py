"""Run one corpus job over a folder of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierline.llm import jobs
from tierline.session import build_session

JOBS = (
    jobs.secret_spans,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.simhash_duplicates,
    jobs.lattice_duplicates,
    jobs.paragraph_fingerprints,
    jobs.raked_mixture,
    jobs.chat_trees,
    jobs.packed_sequences,
    jobs.wavelet_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and show its result or write it to Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tierline.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24} {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--shards", help="the new folder in which wavelet_shards leaves its files"
    )
    args = parser.parse_args(argv)

    job = jobs_by_name[args.job]
    job_kwargs = {"path": args.shards} if job is jobs.wavelet_shards else {}
    result_df = job(
        SparkSession.getActiveSession() or build_session(), args.data_dir, **job_kwargs
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
