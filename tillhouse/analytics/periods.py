"""Sales over time: rollups, growth rates, price-volume analysis, rolling sums and monthly top products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part, month_start, months_apart
from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import top_ranked
from tillhouse.plans.marts import TOP_PRODUCTS_LIMIT, line_totals, sum_columns
from tillhouse.plans.star import ORDER_KEY, Star

_WEEK_DAYS = 7
_FOUR_WEEKS_DAYS = 28


def compute_sales_rollup(star: Star) -> DataFrame:
    """Roll up sales, units, orders and customers by month, year and all time, per country and overall.

    ``level`` distinguishes subtotals from rows with a null country or date. Each customer has one country,
    so exact distinct counts are computed once per period and are additive across countries.
    """
    year = date_part(F.col("sold_on"), "year")
    month = date_part(F.col("sold_on"), "month")
    measures = ["total_sales", "total_quantity"]
    orders = star.lines.groupBy(*ORDER_KEY, year, month).agg(*line_totals())
    grouping_sets = [[*ORDER_KEY, "year", "month"], [*ORDER_KEY, "year"], ORDER_KEY]
    grain = F.when(F.grouping("month") == 0, "month").when(
        F.grouping("year") == 0, "year"
    )
    orders = orders.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"), *sum_columns(*measures)
    )

    period = ["grain", "year", "month"]
    customers = orders.groupBy("customer_no", *period).agg(
        *sum_columns(*measures), F.count("*").alias("total_orders")
    )
    by_country = F.grouping("country") == 0
    level = F.when(by_country, F.concat_ws("_", F.lit("country"), "grain")).otherwise(
        F.coalesce("grain", F.lit("all"))
    )
    rolled_up = (
        star.with_country(customers)
        .groupingSets([["country", *period], period], "country", *period)
        .agg(
            level.alias("level"),
            *sum_columns(*measures, "total_orders"),
            F.count("*").alias("total_customers"),
        )
    )
    return rolled_up.select(
        "level",
        "country",
        "year",
        "month",
        *measures,
        "total_orders",
        "total_customers",
    )


def compute_monthly_sales_growth(monthly_mart: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales per country with month-over-month and year-over-year growth and YTD sales.

    Growth is null when the comparison month had no sales or precedes the country's first month.
    """
    month_window = Window.partitionBy("country").orderBy("first_day")
    dated = monthly_mart.dropna(subset="year").withColumn(
        "first_day", F.make_date("year", "month", F.lit(1))
    )
    next_sales_month = F.lead("first_day").over(month_window)
    span = F.coalesce(months_apart(F.col("first_day"), next_sales_month), F.lit(1))
    gap_filled = dated.withColumn("span", span).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    series = gap_filled.select(
        "country",
        F.add_months("first_day", "step").alias("first_day"),
        F.when(F.col("step") == 0, F.col("total_sales"))
        .otherwise(0)
        .alias("total_sales"),
    )

    def compute_growth_rate(lag_months: int) -> Column:
        previous_sales = F.lag("total_sales", lag_months).over(month_window)
        return ratio(F.col("total_sales") - previous_sales, previous_sales)

    ytd_window = Window.partitionBy("country", F.year("first_day")).orderBy("first_day")
    return series.select(
        "country",
        date_part(F.col("first_day"), "year"),
        date_part(F.col("first_day"), "month"),
        "total_sales",
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(12).alias("year_growth"),
        F.sum("total_sales").over(ytd_window).alias("ytd_sales"),
    )


def compute_sales_bridge(star: Star) -> DataFrame:
    """Decompose each country's year-over-year change in sales, where both years have sales.

    Four effects reconcile ``previous_sales`` to ``total_sales``. For products sold in both years, the volume effect is
    the change in units at the prior-year mean price, and the rest is the price effect. Other products are new or lost.
    """
    lines = star.dated_lines.withColumn("year", F.year("sold_on"))
    sold = (
        star.with_known_country(lines, star.line_lookup)
        .groupBy("country", "product_no", "year")
        .agg(*line_totals())
    )
    # Emit each total twice: for its own year, and as the prior-year value for the next year.
    exploded = sold.withColumn("age", F.explode(F.lit([0, 1]))).withColumn(
        "year", F.col("year") + F.col("age")
    )
    products = exploded.groupBy("country", "year", "product_no").agg(
        *(
            F.max(F.when(F.col("age") == year_offset, F.col(f"total_{measure}"))).alias(
                prefix + measure
            )
            for year_offset, prefix in enumerate(("", "old_"))
            for measure in ("sales", "quantity")
        )
    )
    sales, previous_sales, units, previous_units = map(
        F.col, ("sales", "old_sales", "quantity", "old_quantity")
    )
    sales_at_previous_price = previous_sales * ratio(units, previous_units)
    bridge = products.groupBy("country", "year").agg(
        F.sum(previous_sales).alias("previous_sales"),
        sum_or_zero(sales - sales_at_previous_price).alias("price_effect"),
        sum_or_zero(sales_at_previous_price - previous_sales).alias("volume_effect"),
        sum_or_zero(sales, where=previous_units.isNull()).alias("new_products_effect"),
        sum_or_zero(-previous_sales, where=units.isNull()).alias(
            "lost_products_effect"
        ),
        F.sum(sales).alias("total_sales"),
    )
    return bridge.dropna(subset=["previous_sales", "total_sales"])


def compute_daily_sales_trend(star: Star) -> DataFrame:
    """Compute daily, rolling 7-day and 28-day sales and exact 28-day active customers per country and selling day.

    A customer is active from each purchase until their next purchase or for 28 days, whichever comes first.
    These intervals never overlap, so a running sum of +1 (start) and -1 (end) events counts each customer once.
    """
    purchases = star.dated_lines.groupBy(
        "customer_no", F.unix_date("sold_on").alias("day")
    )
    purchases = purchases.agg(F.sum("amount").alias("sales"))
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("customer_no").orderBy("day")
    )
    intervals = purchases.withColumn(
        "end", F.least(next_purchase_day, F.col("day") + _FOUR_WEEKS_DAYS)
    )
    start_event = F.struct("day", F.lit(1).alias("change"), "sales")
    end_event = F.struct(
        F.col("end").alias("day"), F.lit(-1).alias("change"), F.lit(None).alias("sales")
    )
    events = star.with_known_country(intervals).select(
        "country", F.inline(F.array(start_event, end_event))
    )
    daily_totals = events.groupBy("country", "day").agg(*sum_columns("change", "sales"))

    day_window = Window.partitionBy("country").orderBy("day")
    trend = daily_totals.select(
        "country",
        F.date_from_unix_date("day").alias("sold_on"),
        F.col("sales").alias("day_sales"),
        F.sum("sales")
        .over(day_window.rangeBetween(1 - _WEEK_DAYS, 0))
        .alias("sales_7d"),
        F.sum("sales")
        .over(day_window.rangeBetween(1 - _FOUR_WEEKS_DAYS, 0))
        .alias("sales_28d"),
        F.sum("change").over(day_window).alias("customers_28d"),
    )
    return trend.filter(F.col("day_sales").isNotNull())


def get_monthly_top_products(star: Star, k: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top ``k`` products by sales per country and month, with their prior-month rank among all products."""
    lines = star.dated_lines.withColumn("first_day", month_start(F.col("sold_on")))
    key = ["country", "first_day", "product_no"]
    totals = (
        star.with_known_country(lines, star.line_lookup)
        .groupBy(*key)
        .agg(F.sum("amount").alias("total_sales"))
    )
    totals, month_key = materialize(totals), key[:-1]
    top_products = materialize(
        top_ranked(totals, month_key, [F.desc("total_sales")], k)
    )
    lagged_totals = totals.withColumn("first_day", F.add_months("first_day", 1))
    previous_sales = materialize(
        lagged_totals.join(top_products, key, "left_semi").toDF(*key, "earlier_sales")
    )

    # Rank only the top products' prior-month totals, by counting the totals that exceed each one.
    pairs = lookup(
        lagged_totals,
        previous_sales.select(*month_key, "earlier_sales").distinct(),
        month_key,
        "inner",
    )
    previous_rank = (
        (1 + F.count_if(F.col("total_sales") > F.col("earlier_sales")))
        .cast("int")
        .alias("previous_rank")
    )
    ranks = pairs.groupBy(*month_key, "earlier_sales").agg(previous_rank)
    with_previous_rank = top_products.join(
        previous_sales.join(ranks, [*month_key, "earlier_sales"]), key, "left"
    )
    return star.with_product_name(with_previous_rank).select(
        "country",
        date_part(F.col("first_day"), "year"),
        date_part(F.col("first_day"), "month"),
        "product_no",
        "product_name",
        "total_sales",
        "rank",
        "previous_rank",
    )
