"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file each.

The SQL reads the telemetry tables registered as views under their own names.
It states the expected results the test suite compares the Spark jobs against.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
