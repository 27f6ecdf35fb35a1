"""CLI entry point: ``python -m houselights <task or job> --data <folder> [--store <folder>]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from houselights import plans, streaming
from houselights.plans.events.board import FEEDS
from houselights.plans.tasks.dispatch import run_task
from houselights.plans.tasks.requests import TaskRefused
from houselights.session import build_session
from houselights.sources.workspace import Workspace

TASKS = ("events", "seats")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover job functions (first parameters ``spark`` and ``data_dir``), keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = function
    del registry[run_task.__name__]
    return dict(sorted(registry.items()))


def _build_parser(
    registry: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in registry.items()
    ]
    parser = argparse.ArgumentParser(
        prog="houselights",
        description="Run the events task, the seats task or a single job.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    add = parser.add_argument
    add(
        "name",
        choices=[*TASKS, *registry],
        metavar="NAME",
        help="events, seats or one of the jobs",
    )
    add("--data", dest="data_dir", required=True, help="the folder of landed tables")
    add(
        "--store",
        dest="store_dir",
        help="the folder of stored tables (default: a new scratch folder)",
    )
    add(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time (default: now)",
    )
    add("--no-save", dest="save", action="store_false", help="leave the store as it is")
    add(
        "--performance",
        dest="performance_ref",
        help="seats: a performance id, or 'soonest'",
    )
    add(
        "--venue",
        dest="venue_id",
        type=int,
        help="seats: the venue that 'soonest' refers to",
    )
    add(
        "--available",
        dest="available_statuses",
        type=int,
        nargs="+",
        help="seats: the available statuses",
    )
    add(
        "--viewer",
        dest="viewer_id",
        type=int,
        help="page: who is looking (default: a guest)",
    )
    add(
        "--feed",
        choices=FEEDS,
        help="board: where the events come from (default: both)",
    )
    add(
        "--refresh",
        action="store_true",
        help="backfill: parse pages and payloads again",
    )
    add(
        "--strict",
        action="store_true",
        help="schema check: fail on values that fit no form",
    )
    add(
        "--follow",
        dest="follow_seconds",
        type=int,
        help="streams: look again every N seconds",
    )
    add("--output", default=None, help="a new folder for the whole result, as Parquet")
    add("--cores", type=int, default=None, help="run on so many cores of this machine")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested task or job, and write its result or show the first rows."""
    registry = jobs()
    parser = _build_parser(registry)
    options = vars(parser.parse_args(argv))
    name, cores, output_dir = map(options.pop, ("name", "cores", "output"))
    job = partial(run_task, task_name=name) if name in TASKS else registry[name]
    supported = {
        *inspect.signature(job).parameters,
        *inspect.signature(Workspace).parameters,
    }
    if unsupported := sorted(options.keys() - supported):
        parser.error(f"{name} takes no {', '.join(unsupported)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("houselights").setLevel(logging.INFO)
    try:
        result_df = job(build_session(cores), **options)
    except TaskRefused as exc:
        parser.error(str(exc))
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
