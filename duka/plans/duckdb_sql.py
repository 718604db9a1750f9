"""Independent statements of what some queries return, as DuckDB SQL.

Each ``<query>.sql`` file in the ``duckdb`` folder beside this module states the result
of the query it is named for, over views named raw_files, raw_transactions and
loaded_transactions.  Shared steps are kept once as ``_<name>.cte.sql`` files; a query
file lists the ones it uses on its first line (``-- with: listed, survivors``) and
``query`` prepends them as a WITH clause; ``alias=name`` uses file ``_name`` under the
CTE name ``alias``.  The test suite runs the statements on DuckDB
over the same Parquet tables and compares the results with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).with_name("duckdb")


def _cte(name: str) -> str:
    return (FOLDER / f"_{name}.cte.sql").read_text()


def query(name: str) -> str:
    text = (FOLDER / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return text
    names = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    pairs = [n.split("=", 1) if "=" in n else (n, n) for n in names]
    ctes = ",\n".join(f"{alias} AS (\n{_cte(body)})" for alias, body in pairs)
    return f"WITH {ctes}\n{text}"


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(FOLDER.glob("*.sql")) if not p.name.startswith("_")}
