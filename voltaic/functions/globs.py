"""Glob patterns (``*``, ``?``) as anchored regular expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_regex(glob: str) -> str:
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^(?:" + "".join(out) + ")$"


def matches_any(col: Column, globs: Iterable[str]) -> Column:
    """``col`` matches one of ``globs``: ``isin`` for plain names, an anchored
    regular expression for the others. NULL never matches."""
    globs = list(globs)
    plain = [g for g in globs if "*" not in g and "?" not in g]
    wild = [g for g in globs if g not in plain]
    cond = col.isin(plain) if plain else F.lit(False)
    if wild:
        cond = cond | col.rlike("|".join(glob_to_regex(g) for g in wild))
    return F.coalesce(cond, F.lit(False))
