"""Plain-Python statements of the JSON Lines rules, used as brute-force
references: each line is decoded with the standard ``json`` module."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

DECLARED = [
    ("id", "string"), ("bearing", "double"), ("dist", "double"), ("dest", "string"), ("lon", "double"),
    ("rtid", "int"), ("ts", "bigint"), ("secsToDep", "int"), ("lat", "double"), ("speed", "double"),
    ("orig", "string"),
]
DOCUMENT = [(n, "bigint" if t == "int" else t) for n, t in DECLARED]


def lines(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/plane_lines.parquet").to_pylist()


def is_blank(text: str) -> bool:
    return text.strip(" \t\n\r\f\v") == ""


def as_object(text: str):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def key(obj: dict):
    v = obj.get("id")
    k = kind(v)
    return v if k == "string" else str(v) if k == "integer" else None


def convert(v, t: str):
    k = kind(v)
    if t == "string":
        return v if k == "string" else None
    if t == "double":
        return float(v) if k in ("integer", "number") else None
    lo, hi = (INT_MIN, INT_MAX) if t == "int" else (LONG_MIN, LONG_MAX)
    return v if k == "integer" and lo <= v <= hi else None


def meta(v):
    if kind(v) != "object":
        return None
    tags = v.get("tags")
    tag_list = [t if kind(t) == "string" else None for t in tags] if kind(tags) == "array" else None
    return (convert(v.get("src"), "string"), tag_list, convert(v.get("q"), "double"))


def order(line: dict):
    return (line["arrived_at"], line["file_name"], line["line_no"])


def reload_rows(all_lines: list[dict]) -> dict[str, tuple]:
    """Per key, the typed document of its first line in line order."""
    out: dict[str, tuple] = {}
    for line in sorted(all_lines, key=order):
        obj = None if is_blank(line["value"]) else as_object(line["value"])
        if obj is None or key(obj) is None or key(obj) in out:
            continue
        out[key(obj)] = tuple(
            [key(obj)] + [convert(obj.get(n), t) for n, t in DOCUMENT if n != "id"] + [meta(obj.get("meta"))]
        )
    return out
