"""SQL statements of what the deterministic jobs return.

Each ``<job>.sql`` file beside this module states one job's result over views
named ``train_log``, ``test_log``, ``item_metadata`` and
``submission_template``, in DuckDB's dialect. They are independent
formulations used to test the Spark jobs; ``common.sql`` holds the shared
definitions (the deduplicated log, targets and candidates) that the
statements start with.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def statements() -> dict[str, str]:
    """Job name -> complete SQL statement (shared definitions included)."""
    common = _read("common.sql")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and name != "common.sql":
            out[name[:-4]] = common + "\n" + entry.read_text()
    return out
