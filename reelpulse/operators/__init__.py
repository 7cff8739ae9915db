"""Lazy DataFrame operators: cleaning, reporting tables, metrics, audits and estimates.

The ``*_SQL`` constants beside the operators state the same results in
DuckDB SQL over views named ``watch_logs``, ``movies`` and ``users``; the
test suite compares the two.
"""
