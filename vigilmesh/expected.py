"""Load the DuckDB reference queries that tests compare job results against.

Each ``<job>.sql`` is stored next to the job's code. Files prefixed with an underscore contain
shared SQL fragments. ``${name}`` includes the file ``name.sql`` or ``_name.sql``.
"""

import re
from pathlib import Path


def load_expected_sql() -> dict[str, str]:
    """Return the reference queries with includes expanded, keyed by job name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    templates = {
        file.stem.lstrip("_"): file.read_text(encoding="utf-8").strip()
        for file in files
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: expand_includes(match[1]), templates[name]
        )

    return {
        file.stem: expand_includes(file.stem)
        for file in files
        if not file.stem.startswith("_")
    }
