"""Access to the reference SQL files that sit beside the jobs."""

from __future__ import annotations

from pathlib import Path

import voltaic.plans


def reference_sql(name: str) -> str:
    return (Path(voltaic.plans.__file__).parent / f"{name}.sql").read_text()
