"""Edge-case tests for row validation rules, amounts, costs and dimension versions."""

from datetime import datetime

from tallyhouse.functions.hashing import change_hash
from tallyhouse.plans import marts
from tests.support.compare import assert_rows
from tests.support.extracts import Extracts


def test_order_at_version_boundary_joins_new_dimension_version(spark, tmp_path):
    extracts = Extracts.with_members()
    renamed_at = datetime(2023, 5, 1, 10)
    extracts.add("product_categories", 1, renamed_at, category_name="LIGHTING")
    for order_id, order_date in enumerate(
        (datetime(2019, 1, 1), datetime(2023, 5, 1, 9, 59, 59), renamed_at)
    ):
        extracts.header(order_id, order_date=order_date)
        extracts.line(order_id, order_id=order_id)
    sales_df = marts.sales_star(spark, extracts.write(tmp_path)).select(
        "line_id", "category", "territory_name"
    )
    assert_rows(
        sales_df,
        [
            (0, "Lighting", "Unassigned"),
            (1, "Lighting", "Unassigned"),
            (2, "LIGHTING", "Unassigned"),
        ],
    )


def test_change_hash_distinguishes_null_positions(spark):
    df = spark.sql(
        "VALUES (1, NULL), (NULL, 1), (1, 0), (0, 1), (NULL, NULL) AS pairs(a, b)"
    )
    assert df.selectExpr(change_hash(["a", "b"])).distinct().count() == 5
