import pytest

from tests.rows import customer, order
from tests.support import values, write_inputs
from tierline import Warehouse
from tierline.cli import main
from tierline.jobs import all_jobs


@pytest.fixture
def data_dir(spark, tmp_path):
    customers = dict.fromkeys(["customers_raw", "shop_customers"], [customer(1)])
    orders = dict.fromkeys(["orders_raw", "shop_orders"], [order(1, 1)])
    return write_inputs(tmp_path / "in", **customers, **orders)


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_jobs())


def test_run_writes_to_catalog_and_exports_result(spark, data_dir, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "run",
                "city_revenue",
                data_dir,
                "--catalog",
                "cli_job",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output)) == [("Chennai", 10, 1)]
    assert spark.table("cli_job_gold.city_revenue").count() == 1


def test_refresh_fails_until_warehouse_is_unlocked(spark, data_dir, capsys):
    refresh_args = [
        "refresh",
        "--catalog=cli_night",
        "--data-dir",
        data_dir,
        "--stop-after=bronze",
    ]
    with Warehouse(spark, "cli_night").exclusive():
        assert main(refresh_args) == 1
        assert main(["unlock", "--catalog", "cli_night"]) == 0
        assert main(refresh_args) == 0
    assert capsys.readouterr().out.split()[:4] == [
        "bronze",
        "succeeded",
        "silver",
        "skipped",
    ]
