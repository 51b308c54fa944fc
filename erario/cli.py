"""The command line: ``python -m erario JOB --source-dir DIR [options]``.

Every public function of a ``jobs`` module is a command, and its parameters are the options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from erario.plans.audits import jobs as audits
from erario.plans.explore import jobs as explore
from erario.plans.extraction import jobs as extraction
from erario.plans.ingest import jobs as ingest
from erario.plans.ml import jobs as ml
from erario.plans.reports import jobs as reports
from erario.plans.runs import jobs as runs
from erario.plans.warehouse import jobs as warehouse
from erario.session import build_session
from erario.sources.run_log import last_run_failed
from erario.streaming import jobs as streaming

JOB_MODULES = (
    runs,
    ingest,
    extraction,
    warehouse,
    reports,
    audits,
    explore,
    ml,
    streaming,
)
MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "source_dir": {"help": "folder that holds the input tables"},
    "lake_dir": {"help": "root folder of the data lake"},
    "warehouse_dir": {"help": "folder of the warehouse tables"},
    "model_dir": {"help": "folder of the saved models and chart data"},
    "state_dir": {"help": "folder of the streams' checkpoints and tables"},
    "database": {"help": "database in which to register the tables"},
    "datastore_url": {"help": "address under which the catalogue serves its dumps"},
    "late_table": {
        "help": "raw credit table that has arrived or grown since the last build"
    },
    "csv_path": {"help": "CSV file, folder or glob to import"},
    "table": {"help": "name of the imported table"},
    "split_lines": {
        "help": "split files whose fields have no line breaks",
        "action": "store_true",
    },
    "files_per_batch": {"help": "most input files in one micro-batch", "type": int},
    "year": {"help": "fiscal year to report on", "type": int},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by job name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="new folder for the result; by default its start is shown"
    )
    common_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(prog="erario", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0]
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                job_parser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job and return the exit code: 1 if the job logged its run as failed, otherwise 0."""
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")
    conf = options.pop("conf")
    spark = build_session(f"erario {job_name}", conf=dict(conf or []))
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    warehouse_dir = options.get("warehouse_dir")
    return int(
        warehouse_dir is not None and last_run_failed(spark, warehouse_dir, job_name)
    )
