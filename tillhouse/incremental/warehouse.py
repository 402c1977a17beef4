"""Incrementally update the whole warehouse from batches of order lines and customer changes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.incremental.customers import CustomerDimension
from tillhouse.incremental.marts import CustomerLifetime
from tillhouse.operators.joins import HotKeys, lookup, salted_lookup
from tillhouse.operators.placement import materialize, release, run_concurrently
from tillhouse.operators.reshaping import decimals_to_double
from tillhouse.plans.gold import (
    CUSTOMER_MART,
    MONTHLY_MART,
    TOP_PRODUCTS_MART,
    YEARLY_MART,
    Sink,
)
from tillhouse.plans.marts import top_products_from_totals, sum_columns
from tillhouse.plans.star import Star, fact_transactions, sale_lines
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.tables import FACT_LINE_SCHEMA
from tillhouse.sources.versioned import SMALL_BUCKET_COUNT, AppendTable, KeyedTable

_SUM_COLUMNS = ("total_sales", "total_quantity", "line_count")


class LiveWarehouse:
    """Maintains the fact table, customer dimension and four marts so they match a full refresh after each batch.

    ``star`` supplies the initial customers and the static country and product dimensions; its fact table is not
    used. When a customer's country changes, their historical lines are subtracted from the old country's totals
    and added to the new one's. Historical fact rows are read only for this restatement.

    Every step is idempotent per batch, so an interrupted batch can be retried. Other batches are rejected until
    it completes, because they would see the tables in an inconsistent state.
    """

    def __init__(self, database: CatalogDatabase, star: Star, sink: Sink):
        self._star, self._sink = star, sink
        self._customers = CustomerDimension(database)
        self._customers.start_from(star.customers)
        self._former_homes = AppendTable(
            database, "former_homes", "customer_no string, former string"
        )
        self._fact = AppendTable(
            database, "fact_transactions", f"{FACT_LINE_SCHEMA}, delivery_date date"
        )
        self._lifetime = CustomerLifetime(database)
        totals_schema = f"country string, total_sales {MONEY_TYPE}, total_quantity bigint, line_count bigint"
        month_keys = ["year", "month", "country"]
        self._months = KeyedTable(
            database,
            "month_sums",
            f"year int, month int, {totals_schema}",
            month_keys,
            SMALL_BUCKET_COUNT,
        )
        self._products = KeyedTable(
            database,
            "product_sums",
            f"product_no string, {totals_schema}",
            ["country", "product_no"],
        )
        self._published = AppendTable(
            database, "published_batches", "line_count bigint"
        )

    def apply(
        self, batch_id: str, raw_lines: DataFrame, customer_changes: DataFrame
    ) -> None:
        """Apply one batch and publish the four marts. Batches that have already completed are skipped."""
        if self._published.has_taken(batch_id):
            return
        for last_started in self._former_homes.live_versions()[-1:]:
            if last_started.batch_id != batch_id and not self._published.has_taken(
                last_started.batch_id
            ):
                raise RuntimeError(
                    f"batch {last_started.batch_id!r} was stopped halfway; apply it again first"
                )

        changed_customers = self._current_star().with_country(
            customer_changes.select("customer_no").distinct()
        )
        previous_countries = self._former_homes.append(
            batch_id, changed_customers.withColumnRenamed("country", "former")
        )
        self._customers.merge(batch_id, customer_changes)
        new_facts = self._fact.append(batch_id, fact_transactions(raw_lines))
        deltas = materialize(
            self._bookings(
                new_facts, self._fact.read_before(batch_id), previous_countries
            )
        )
        spark = raw_lines.sparkSession
        merge_tasks = [
            partial(self._book, table, batch_id, deltas)
            for table in (self._months, self._products)
        ]
        run_concurrently(
            spark,
            [*merge_tasks, partial(self._lifetime.merge_fact, batch_id, new_facts)],
        )
        release(deltas)
        run_concurrently(
            spark,
            [
                partial(self._sink.save_table, df, name)
                for name, df in self.marts().items()
            ],
        )
        self._published.append(
            batch_id, new_facts.agg(F.count("*").alias("line_count"))
        )

    def marts(self) -> dict[str, DataFrame]:
        """Return the four current marts, omitting groups whose lines were all reassigned to another country."""
        monthly_totals, product_totals = (
            table.read().filter("line_count > 0")
            for table in (self._months, self._products)
        )
        marts = {
            TOP_PRODUCTS_MART: top_products_from_totals(self._star, product_totals),
            YEARLY_MART: monthly_totals.groupBy("year", "country").agg(
                *sum_columns("total_sales", "total_quantity")
            ),
            MONTHLY_MART: monthly_totals.drop("line_count"),
            CUSTOMER_MART: self._lifetime.read().select(
                "customer_no", "total_orders", "total_quantity", "total_sales"
            ),
        }
        return {name: decimals_to_double(df) for name, df in marts.items()}

    def _current_star(self) -> Star:
        return Star(
            lambda table: (
                self._customers.read()
                if table == "dim_customers"
                else self._star.table(table)
            )
        )

    def _bookings(
        self,
        new_facts: DataFrame,
        historical_facts: DataFrame,
        previous_countries: DataFrame,
    ) -> DataFrame:
        """Compute the batch's signed deltas to each country's product and monthly totals.

        Monthly rows have a null ``product_no``.
        """
        star = self._current_star()
        salted_join = partial(
            salted_lookup, hot=HotKeys(lambda: new_facts, "customer_no")
        )
        lines = star.with_country(new_facts, salted_join).withColumn("sign", F.lit(1))
        country_changes = materialize(
            star.with_country(previous_countries).filter(
                "former IS DISTINCT FROM country"
            )
        )
        if not country_changes.isEmpty():
            adjustments = country_changes.selectExpr(
                "customer_no", "stack(2, former, -1, country, 1) AS (country, sign)"
            )
            lines = lines.unionByName(
                lookup(historical_facts, adjustments, "customer_no", "inner")
            )
        dated_lines = sale_lines(lines).select(
            "*", *(date_part(F.col("sold_on"), part) for part in ("year", "month"))
        )
        sign = F.col("sign")
        signed_measures = (sign * F.col("amount"), sign * F.col("quantity"), sign)
        agg_exprs = (
            F.sum(value).alias(name)
            for name, value in zip(_SUM_COLUMNS, signed_measures, strict=True)
        )
        # Use separate grouping sets: grouping by both product and month would yield nearly one row per line.
        grouping_sets = [self._products.keys, self._months.keys]
        return dated_lines.groupingSets(
            grouping_sets, "country", "product_no", "year", "month"
        ).agg(*agg_exprs)

    @staticmethod
    def _book(table: KeyedTable, batch_id: str, deltas: DataFrame) -> None:
        has_product = F.col("product_no").isNotNull()
        table_deltas = deltas.filter(
            has_product
            if "product_no" in table.keys
            else ~has_product & F.col("country").isNotNull()
        )
        table.merge(
            batch_id,
            table_deltas,
            lambda df: df.groupBy(*table.keys).agg(*sum_columns(*_SUM_COLUMNS)),
        )
