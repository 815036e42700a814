import pytest

from stockyard.cli import build_parser, main
from stockyard.loading.merges import merge_price_changes
from stockyard.plans.inventory import zones_at_capacity
from stockyard.streaming.runtime import Pace
from tests.support import make_insert, order, make_product, rows


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        (
            ["stream_best_sellers", "--pace", "5 minutes"],
            "pace",
            Pace(every="5 minutes"),
        ),
        (
            ["rebuild_and_report", "--parameters", '{"a": {"b": 1}}'],
            "parameters",
            {"a": {"b": 1}},
        ),
    ],
)
def test_options_are_parsed_to_parameter_types(arguments, name, value):
    job, *options = arguments
    assert getattr(build_parser().parse_args([job, "folder", *options]), name) == value


def test_result_is_printed(spark, small_sample, capsys):
    main(["most_stocked_zones", small_sample, "--warehouse", "Nowhere"])
    assert "ZONA FISICA SEM STOCK" in capsys.readouterr().out


def test_result_is_saved(spark, small_sample, output, capsys):
    main(["zones_at_capacity", small_sample, "--save", output])
    saved = spark.read.parquet(capsys.readouterr().out.strip())
    assert rows(saved) == rows(zones_at_capacity(spark, small_sample))


def test_changes_option_runs_report_on_merged_version(
    spark, export, output, tmp_path, capsys
):
    new_price = {
        "history_id": 2,
        "product_ref": 1,
        "sell_price": 7,
        "start_date": "2019-01-01",
    }
    source = export(
        products=[make_product(1, price=9, history=[(1, 5, "2018-01-01", None)])],
        sales_orders=[order(1, day="2018-12-31"), order(2, day="2019-01-01")],
        sales_order_lines=[(1, 1, 2), (2, 1, 2)],
        incoming_rows=[make_insert(1, "price_history", **new_price)],
    )
    merge_price_changes(spark, source, output=output)
    report_args = [
        "order_values_at_historic_prices",
        source,
        "--save",
        str(tmp_path / "values"),
    ]
    main([*report_args, "--changes", output])
    saved = spark.read.parquet(capsys.readouterr().out.strip())
    assert rows(saved) == [(1, 1, 0, 10, 18), (2, 1, 0, 14, 18)]
    with pytest.raises(FileNotFoundError):
        main([*report_args, "--changes", str(tmp_path / "mistyped")])
