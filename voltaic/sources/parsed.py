"""Result of a parsing reader: good rows plus quarantined ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Parsed(NamedTuple):
    """``rows`` holds what parsed; ``rejects`` what did not, with a reason."""

    rows: DataFrame
    rejects: DataFrame
