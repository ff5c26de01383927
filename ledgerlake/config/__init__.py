"""Expectation suites, data contracts and thresholds, stored as TOML so they can change without a release.

Each loader accepts the name of a bundled config file or the path to a custom ``.toml`` file.
"""

from __future__ import annotations

import tomllib
from importlib import resources
from pathlib import Path
from typing import Any

from ledgerlake.operators.expectations import Expectation
from ledgerlake.operators.table_checks import Check


def load_config(name: str) -> dict[str, Any]:
    """Load a TOML config file as a dictionary."""
    source = (
        Path(name)
        if name.endswith(".toml")
        else resources.files(__name__) / f"{name}.toml"
    )
    return tomllib.loads(source.read_text(encoding="utf-8"))


def load_suite(name: str) -> list[Expectation]:
    """Load the row-level ``expectations`` from a config file, in file order."""
    return [Expectation(**entry) for entry in load_config(name)["expectations"]]


def load_checks(name: str) -> list[Check]:
    """Load the table-level ``checks`` from a config file, in file order."""
    return [Check(**entry) for entry in load_config(name)["checks"]]
