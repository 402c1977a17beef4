from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_order_line,
    write_extracts,
)
from tillhouse.plans.star import Star, enrich_sales


def test_amount_is_computed_after_dimension_joins(spark, tmp_path, no_broadcasts):
    data_dir = write_extracts(
        tmp_path,
        raw_transactions=[
            make_order_line(quantity="2", price="1.50"),
            make_order_line(product="P2", customer="C2"),
        ],
        raw_customers=[("C1", None, None, "", 1)],
        raw_countries=[(1, "Alpha")],
        raw_products=[("P1", "Lamp")],
    )
    sales_df = enrich_sales(Star.from_extracts(spark, data_dir))
    assert_rows_equal(
        sales_df.select("product_name", "country", "amount"),
        [("Lamp", "Alpha", 3), (None, None, 1)],
    )
    plan = get_executed_plan(sales_df)
    assert plan.rindex("AS amount") < plan.index("Exchange")
