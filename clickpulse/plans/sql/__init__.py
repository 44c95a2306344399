"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file computes one query's result over the landed tables registered as
views under their table names.  Queries over clicks use the common
``decoded`` relation (every message of ``click_topic`` decoded by the wire
rules) and ``clicks`` (its valid rows), which :func:`reference_sql` puts in
front of the query.  Timestamps are UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "decoded_clicks.sql")


def reference_sql(name: str) -> str:
    """The complete reference query ``name``, with the shared click relations inlined."""
    return with_click_relations(_read(name))


def with_click_relations(body: str) -> str:
    """Put the ``decoded`` and ``clicks`` relations in front of a query that uses them."""
    body = body.strip().rstrip(";")
    if "decoded" not in body and "clicks" not in body:
        return body
    decoded = _read("decoded_clicks").strip().rstrip(";")
    prelude = (f"decoded AS ({decoded}),\n"
               "clicks AS (SELECT * FROM decoded WHERE error IS NULL)")
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {prelude},\n{body[len('WITH RECURSIVE '):]}"
    if body.upper().startswith("WITH "):
        return f"WITH {prelude},\n{body[len('WITH '):]}"
    return f"WITH {prelude}\n{body}"
