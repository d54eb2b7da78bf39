"""Run one corpus job and write its result to ``<out>/results/<job>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rxlists.llm.jobs import JOBS
from rxlists.session import build_session
from rxlists.sources.tables import write_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m rxlists.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.partition("\n")[0], description=job_doc
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the inputs"
        )
        subparser.add_argument(
            "--out", required=True, metavar="DIR", help="folder of the outputs"
        )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(spark or build_session(), args.data, **options)
    write_table(result_df, f"{args.out}/results/{args.job}")


if __name__ == "__main__":
    main()
