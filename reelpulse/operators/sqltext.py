"""Assembling the DuckDB statements that state each operator's result."""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    """``WITH a AS (...), b AS (...) <final select>``: the last part is the select.

    A fragment listed twice (shared by two inputs) is kept once, in its
    first place.
    """
    *ctes, body = parts
    unique = list(dict.fromkeys(c.strip() for c in ctes))
    if not unique:
        return body.strip()
    return "WITH " + ",\n".join(unique) + "\n" + body.strip()
