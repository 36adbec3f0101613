"""Tests that the documentation matches the code."""

import re
import shlex
from pathlib import Path

from tickwright.cli import build_parser
from tickwright.plans.catalog import all_queries

ROOT = Path(__file__).parent.parent


def test_docs_list_every_query_with_its_docstring():
    documented = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", (ROOT / "docs/queries.md").read_text(), re.M
    )
    assert dict(documented) == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_cli_parses_every_readme_command():
    readme = (ROOT / "README.md").read_text(encoding="utf-8").replace("\\\n", "")
    commands = re.findall(r"^python -m tickwright (.*)$", readme, re.M)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))
