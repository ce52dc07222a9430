"""Run one job from the command line."""

from __future__ import annotations

import argparse
import datetime
import inspect

from cartwise.jobs import JOBS
from cartwise.session import build_session


def job_settings(job, given: dict) -> dict:
    """The settings given for ``job``; a report without a date gets today's.  Refuses those it does not take."""
    taken = inspect.signature(job).parameters
    given = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(given.keys() - taken.keys()):
        raise ValueError(f"{job.__name__} takes no {', '.join(unknown)}")
    today = {"as_of": datetime.date.today().isoformat()} if "as_of" in taken else {}
    return today | given


def main() -> None:
    parser = argparse.ArgumentParser(prog="cartwise")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    settings = parser.add_argument_group("settings, for jobs that take them")
    settings.add_argument("--since", help="first day of recent purchases, such as 2024-10-01")
    settings.add_argument("--as-of", help="date of the report; today when left out")
    settings.add_argument("--segments", type=int, nargs="+", help="segment codes")
    settings.add_argument("--min-support", help="such as 0.2")
    settings.add_argument("--min-confidence", help="such as 0.6")
    args = vars(parser.parse_args())
    job, data_dir, rows, master = JOBS[args.pop("job")], args.pop("data_dir"), args.pop("rows"), args.pop("master")
    try:
        chosen = job_settings(job, args)
    except ValueError as error:
        parser.error(str(error))
    job(build_session(master), data_dir, **chosen).show(rows, truncate=60)


if __name__ == "__main__":
    main()
