"""Command-line interface: ``rxlists JOB --data DIR --out DIR``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxlists.jobs import JOBS, JOBS_BY_TOPIC, Job
from rxlists.session import build_session
from rxlists.sources.tables import write_table
from rxlists.specs import SpecError, specs_from_json
from rxlists.streaming.folding import Pace

log = logging.getLogger(__name__)

# These jobs attempt every input, then exit non-zero if their report contains any failed rows.
_JOBS_WITH_EXIT_CODE = (
    "refresh_and_clean",
    "refresh_sources",
    "clean_all",
    "clean_folder",
)
_MAX_FAILURES_SHOWN = 10

# Job parameters that can be set by a flag of the same name.
_OPTIONS = {
    "specs": {
        "metavar": "FILE",
        "help": "JSON array of specs to use instead of the standard ones",
    },
    "sheets": {"nargs": "+", "metavar": "NAME", "help": "read only these sheets"},
    "keep_mixed": {
        "action": "store_true",
        "help": "keep numbers and dates in columns with text",
    },
    "single_file": {
        "action": "store_true",
        "help": "write each dataset as one ordered file",
    },
    "n_loads": {
        "type": int,
        "metavar": "N",
        "help": "number of loads to merge the editions in",
    },
    "storage_options": {
        "nargs": "+",
        "metavar": "KEY=VALUE",
        "help": "file system settings",
    },
    "new_site_url": {
        "metavar": "URL",
        "help": "also make the catalog rows of a site at this URL",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return 0 on success, 1 if any input failed, or 2 for an invalid spec."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("rxlists").setLevel(logging.INFO)
    spark_conf = _parse_key_values(options.pop("conf", []))
    if "storage_options" in options:
        options["storage_options"] = _parse_key_values(options["storage_options"])
    try:
        if "specs" in options:
            options["specs"] = specs_from_json(options["specs"])
        return _run_job(spark or build_session(spark_conf), **options)
    except SpecError as error:
        log.error("%s", error)
        return 2


def _parse_key_values(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.partition("=")[::2] for pair in pairs)


def _run_job(
    spark: SparkSession, job: str, data: str, out: str, **options: object
) -> int:
    job_params = inspect.signature(JOBS[job]).parameters
    if "out_dir" in job_params:
        options["out_dir"] = out
    if "pace" in job_params:
        options["pace"] = Pace(
            options.pop("files_per_batch", None), options.pop("interval", None)
        )
    output_path = f"{out}/results/{job}"
    result_df = write_table(JOBS[job](spark, data, **options), output_path)
    log.info("%d rows in %s", result_df.count(), output_path)
    return _get_exit_code(result_df) if job in _JOBS_WITH_EXIT_CODE else 0


def _get_exit_code(report_df: DataFrame) -> int:
    failures_df = report_df.filter("NOT success")
    sample_rows = failures_df.head(_MAX_FAILURES_SHOWN)
    if not sample_rows:
        return 0
    log.error("%d of them failed, such as:", failures_df.count())
    for row in sample_rows:
        log.error(
            "  %s", {name: value for name, value in row.asDict().items() if value}
        )
    return 1


def _build_parser() -> argparse.ArgumentParser:
    overview = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *[f"  {job.__name__}\n      {_get_job_summary(job)}" for job in jobs],
            ]
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    parser = argparse.ArgumentParser(
        prog="rxlists",
        description="Track, clean and analyse published medicine lists.",
        epilog=overview,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the inputs"
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="folder of the outputs, reports and state",
    )
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    job_params = inspect.signature(job).parameters
    for name, flag_kwargs in _OPTIONS.items():
        if name in job_params:
            parser.add_argument("--" + name.replace("_", "-"), **flag_kwargs)
    if "pace" in job_params:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="most files in one micro-batch",
        )
        parser.add_argument(
            "--interval",
            metavar="TIME",
            help="keep running, and look for files this often",
        )


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]
