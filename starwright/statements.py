"""Reference implementations of the jobs in plain DuckDB SQL, used as test oracles and as specifications.

Each statement is named after its job and stored in the ``sql`` folder of the job's package. It is written for
clarity rather than speed. Where a job generates surrogate keys, the statement returns null instead.
"""

from pathlib import Path

# The surrogate key column that each job generates. The reference SQL cannot reproduce its values.
ISSUED_KEYS = {
    "add_inferred_customers": "customer_sk",
    "backfill_product_history": "product_sk",
    "build_dim_customer": "customer_sk",
    "build_dim_geography": "geography_id",
    "build_dim_product": "product_sk",
    "build_dim_product_as_written": "product_sk",
    "build_dim_shipping": "shipping_id",
    "extend_dim_geography": "geography_id",
    "replay_customer_loads": "customer_sk",
    "rerun_same_day_load": "product_sk",
    "stream_upsert_dim_product": "product_sk",
    "upsert_dim_customer": "customer_sk",
    "upsert_dim_customer_as_written": "customer_sk",
    "upsert_dim_product": "product_sk",
    "upsert_dim_product_as_written": "product_sk",
}


def get_statements() -> dict[str, str]:
    """Return all SQL statements, keyed by job name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def get_exact_statements() -> dict[str, str]:
    """Return the statements that reproduce every column of their job's output."""
    return {job: sql for job, sql in get_statements().items() if job not in ISSUED_KEYS}
