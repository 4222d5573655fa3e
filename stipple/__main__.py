"""Run one job from the command line: ``python -m stipple JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from stipple.jobs import JOBS
from stipple.session import build_session
from stipple.sources.tables import with_outputs
from stipple.streaming.runner import TriggerConfig

_STREAMING_OPTIONS = ("interval", "state_partitions", "buckets")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common arguments and options for job parameters after ``spark`` and ``data_dir``."""
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    help_text = (
        "the output folder of an earlier job to build on; may be repeated, oldest first"
    )
    parser.add_argument(
        "--after", action="append", default=[], metavar="OUT_DIR", help=help_text
    )
    parser.add_argument(
        "--result", help="a new folder for the result; else its head is shown"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, TriggerConfig):
            help_text = 'keep running, with a batch this often, such as "30 seconds"'
            parser.add_argument("--interval", help=help_text)
            parser.add_argument(
                "--state-partitions", type=int, help="fixed by the first start"
            )
            parser.add_argument(
                "--buckets", type=int, default=default.buckets, help="likewise"
            )
        elif default is None or default is parameter.empty:
            parser.add_argument(option, required=default is not None)
        else:
            parser.add_argument(
                option, type=type(default), default=default, help=f"({default})"
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    root = argparse.ArgumentParser(
        prog="stipple", description="Run one job on a folder of tables."
    )
    subparsers = root.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return root


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job selected on the command line, and write or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result")
    options["data_dir"] = with_outputs(options["data_dir"], *options.pop("after"))
    if "interval" in options:
        options["pace"] = TriggerConfig(
            **{field: options.pop(field) for field in _STREAMING_OPTIONS}
        )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("stipple").setLevel(logging.INFO)
    result = jobs[name](build_session(f"stipple {name}"), **options)
    if result_dir:
        result.write.mode("errorifexists").parquet(result_dir)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
