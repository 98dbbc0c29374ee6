"""Reference SQL for the models and reports, as an independent statement of
what each one returns.

Each ``sql/<name>.sql`` file is one SELECT in portable SQL (DuckDB dialect)
over the raw tables or over other models by name.  ``reference_sql`` expands
the models a statement uses into ``WITH`` clauses, so the result runs
directly against the nine raw tables.  The tests run these statements with
DuckDB and compare them with the Spark plans.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Models other statements may refer to, in dependency order.
SHARED_MODELS = (
    "stg_customers", "stg_orders", "stg_order_items", "stg_payments", "stg_reviews",
    "stg_products", "stg_sellers", "stg_geolocation", "stg_category_translation",
    "dim_customers", "dim_sellers", "dim_products", "dim_date", "fact_sales",
    "order_delivery_times", "dim_geography", "review_rows", "persons_orders",
)


@cache
def sql_text(name: str) -> str:
    """The bare statement stored for ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _refers_to(text: str, model: str) -> bool:
    return re.search(rf"\b{re.escape(model)}\b", text) is not None


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    return with_models(sql_text(name), name)


def with_models(body: str, name: str | None = None) -> str:
    """Prefix ``body`` with WITH clauses for the shared models it uses."""
    body = body.strip().rstrip(";")
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for model in SHARED_MODELS:
            if model != name and model not in needed and _refers_to(text, model):
                needed.add(model)
                frontier.append(sql_text(model))
    ctes = [f"{m} AS (\n{sql_text(m)}\n)" for m in SHARED_MODELS if m in needed]
    if not ctes:
        return body
    head = "WITH " + ",\n".join(ctes)
    if re.match(r"(?i)with\s", body):
        return head + ",\n" + body[4:].lstrip()
    return head + "\n" + body
