"""Landed tables in plain Python, for brute-force versions of jobs."""

from __future__ import annotations

import re

import duckdb

NAME = r"(?:[^\\ ,=]|\\.)+"
VALUE = r'(?:"(?:[^"\\]|\\.)*"|[-+]?[0-9]+i|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|true|t|false|f)'
LINE = re.compile(rf"((?:[^\\ ,]|\\.)+)((?:,{NAME}={NAME})*) ({NAME}={VALUE}(?:,{NAME}={VALUE})*) (-?[0-9]+)")


def plain(text: str) -> str:
    return re.sub(r"\\([ ,=])", r"\1", text)


def table(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").fetchdf().to_dict("records")


def points(root: str) -> list[tuple]:
    """(offset, agent, measurement, tags, numeric fields, ns) of each line that parses, by offset."""
    found = []
    for row in sorted(table(root, "agent_lines"), key=lambda r: r["offset"]):
        line = LINE.fullmatch(row["line"])
        if line:
            tags = re.findall(rf",({NAME})=({NAME})", line[2])
            fields = re.findall(rf"(?:^|,)({NAME})=({VALUE})", line[3])
            if len(dict(tags)) == len(tags) and len(dict(fields)) == len(fields):
                numbers = {plain(k): float(v.rstrip("i")) for k, v in fields if v[0] not in '"tf'}
                found.append((row["offset"], row["agent"], plain(line[1]), {plain(k): plain(v) for k, v in tags}, numbers, int(line[4])))
    return found
