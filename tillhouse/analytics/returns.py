"""Compare product returns, which the fact table excludes, with sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.operators.joins import as_of_join, salted_lookup
from tillhouse.operators.placement import materialize
from tillhouse.plans.star import (
    dated_sale_lines,
    fact_transactions,
    sale_lines,
    sales_and_returns,
)


def compute_net_sales_after_returns(raw_transactions: DataFrame) -> DataFrame:
    """Compute sold and returned quantities and amounts, net sales and the unit return rate per product."""
    quantity = F.col("quantity")
    amount = F.col("amount")
    totals = sale_lines(sales_and_returns(raw_transactions)).groupBy("product_no")
    totals = totals.agg(
        sum_or_zero(quantity, where=quantity > 0).alias("sold_quantity"),
        (-sum_or_zero(quantity, where=quantity < 0)).alias("returned_quantity"),
        sum_or_zero(amount, where=quantity > 0).alias("gross_sales"),
        (-sum_or_zero(amount, where=quantity < 0)).alias("returned_sales"),
    )
    return totals.withColumns(
        {
            "net_sales": F.col("gross_sales") - F.col("returned_sales"),
            "return_rate": ratio(F.col("returned_quantity"), F.col("sold_quantity")),
        }
    )


def match_returns_to_sales(raw_transactions: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before the return date, if any.

    Ties between same-day purchases are broken by the highest order number.
    """
    returns = sale_lines(sales_and_returns(raw_transactions)).filter(
        F.col("quantity") < 0
    )
    returns = materialize(
        returns.select(
            F.col("transaction_no").alias("return_no"),
            "customer_no",
            "product_no",
            F.col("sold_on").alias("returned_on"),
            (-F.col("quantity").cast("bigint")).alias("returned_quantity"),
        )
    )
    join_key = ["customer_no", "product_no"]
    candidate_lines = salted_lookup(
        raw_transactions, returns.select(*join_key).distinct(), join_key, "left_semi"
    )
    sales = dated_sale_lines(fact_transactions(candidate_lines))
    sales = sales.groupBy(*join_key, "sold_on").agg(
        F.max("transaction_no").alias("sale_no")
    )
    matches = as_of_join(
        returns.select(*join_key, "returned_on").distinct(),
        sales,
        join_key,
        "returned_on",
        "sold_on",
    )
    returns_with_sales = salted_lookup(returns, matches, [*join_key, "returned_on"])
    days_to_return = F.datediff("returned_on", "sold_on").alias("days_kept")
    return returns_with_sales.select(
        *returns.columns, "sale_no", "sold_on", days_to_return
    )
