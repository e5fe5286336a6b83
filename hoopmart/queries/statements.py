"""A second, independent statement of what the queries return, as DuckDB SQL. The tests compare the two.

``sql/<name>.sql`` reads the dataset's tables by their names. A line ``-- uses: a, b`` makes the results of other files
available under their names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files("hoopmart.queries") / "sql"


def has_statement(name: str) -> bool:
    return (_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """The named SQL as one query, with everything it uses as common table expressions."""
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})"
        for part, text in _load_with_dependencies(name).items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    text = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    parts = {}
    for listed in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
        for used in listed.split(", "):
            parts |= _load_with_dependencies(used)
    return {**parts, name: text}
