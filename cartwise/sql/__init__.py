"""Reference SQL of the jobs, one ``<job>.sql`` file each, for DuckDB.

Each file states what a job returns in plain SQL over the input tables
registered as views under their own names.  Tests run the job and the SQL on
the same tables and compare the results.  Steps that several jobs take are
kept once, in ``shared``; a line ``-- include shared/<file>`` stands for them.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Reference SQL text keyed by job name."""
    folder = resources.files(__name__)

    def included(line: re.Match) -> str:
        return folder.joinpath(line[1]).read_text(encoding="utf-8").rstrip()

    return {
        entry.name[:-4]: re.sub("(?m)^-- include (.+)$", included, entry.read_text(encoding="utf-8"))
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
