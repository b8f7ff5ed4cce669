"""Test the command-line interface."""

import pytest

from starwright import jobs
from starwright.cli import main
from tests.support.tables import customer, line, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_adopt_upsert_and_sql_commands_end_to_end(spark, tmp_path, capsys):
    tables = {
        "stg_orders": [line(1, customer_segment="Corporate")],
        "dim_customer": [customer(1)],
    }
    root = str(tmp_path / "warehouse")

    main(["adopt", root, write_tables(tmp_path / "export", tables)])
    assert "warehouse.dim_customer" in capsys.readouterr().out
    main(["--show", "0", "upsert_dim_customer", root, "--load-date", "2024-03-28"])
    main(
        [
            "sql",
            root,
            "SELECT segment || ' until ' || effective_to FROM dim_customer WHERE NOT is_current",
        ]
    )

    assert "Consumer until 2024-03-27" in capsys.readouterr().out


def test_missing_table_or_failed_check_exits_with_message(spark, tmp_path, awkward):
    with pytest.raises(SystemExit, match="fact_orders has not been loaded"):
        main(["late_risk_share", str(tmp_path / "nowhere")])
    with pytest.raises(SystemExit, match="1 of the checks failed"):
        main(["validate_warehouse", awkward])


def test_upsert_requires_load_date(capsys):
    with pytest.raises(SystemExit):
        main(["upsert_dim_customer", "anywhere"])
    assert "required: --load-date" in capsys.readouterr().err
