"""Star-schema model: the order-line fact, the product and supplier dimensions, the sales view.

Join plan. Order headers are enriched first (customers, employees, shippers). Lines take
their product columns first, then meet the enriched headers on ``order_id``, so every
report downstream sees lines partitioned by order. Only the two fixed lookup tables
(categories, 8 rows; shippers, 6 rows) get an explicit broadcast hint: their size is fixed by
the source system. Customers, employees and products grow with the business, so the planner
decides from statistics and adaptive execution re-plans from the measured shuffle size; above
the threshold they stay sort-merge joins, and a hot key (one customer with many orders, one
product on many lines) is split by the adaptive skew-join handling.

``sales_rows`` joins only the dimensions whose columns a report or filter needs. That is
exact: every dimension key is unique, so a left join to it neither adds nor removes lines,
and skipping an unused one saves a shuffle of the line table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.functions.measures import (
    DAYS_TO_SHIP_TOTAL,
    LINE_COUNT,
    ORDER_GRAIN_COLUMNS,
    SHIPPED_LINE_COUNT,
    derived_columns,
    line_sums,
)
from starline.schemas import FACT_COLUMNS, PRODUCT_DIM, SUPPLIERS_DIM, VIEW_COLUMNS
from starline.sources.tables import Sources

LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")
ORDER_COLUMNS = ("order_date", "shipped_date")
CUSTOMER_COLUMNS = ("company_name", "contact_name", "contact_title", "city", "country")
EMPLOYEE_COLUMNS = ("last_name", "employee_name", "title", "hire_date", "employee_city")
SHIPPER_COLUMNS = ("shipping_company",)
DERIVED_COLUMNS = ("gross_revenue", "discount_amount", "net_revenue", "days_to_ship")
# Product-dimension columns a sales row can carry; the view itself exposes the first four.
PRODUCT_COLUMNS = (
    "category_name",
    "product_name",
    "units_in_stock",
    "units_on_order",
    "category_id",
    "description",
    "supplier_id",
    "list_price",
)

# Inputs of each derived column.
_DERIVED_INPUTS = {
    "gross_revenue": ("unit_price", "quantity"),
    "discount_amount": ("unit_price", "quantity", "discount"),
    "net_revenue": ("unit_price", "quantity", "discount"),
    "days_to_ship": ("order_date", "shipped_date"),
}


def product_dim(src: Sources) -> DataFrame:
    """Products with their category; products with a NULL or unknown category drop out."""
    categories = F.broadcast(src.categories)  # fixed lookup table of the source system
    joined = src.products.join(categories, "category_id", "inner")
    return joined.select(*PRODUCT_DIM.fieldNames())


def suppliers_dim(src: Sources) -> DataFrame:
    return src.suppliers.select(*SUPPLIERS_DIM.fieldNames())


def _orders(src: Sources, need: set[str]) -> DataFrame:
    """Order headers with the customer, employee and shipper columns in ``need``."""
    want = [c for c in ORDER_COLUMNS if c in need]
    orders = src.order_headers
    keys = ["order_id"]
    cust = [c for c in CUSTOMER_COLUMNS if c in need]
    emp = [c for c in EMPLOYEE_COLUMNS if c in need]
    ship = [c for c in SHIPPER_COLUMNS if c in need]
    if cust:
        keys.append("customer_id")
    if emp:
        keys.append("employee_id")
    if ship:
        keys.append("ship_via")
    orders = orders.select(*keys, *want)
    if cust:
        customers = src.customers.select("customer_id", *cust)
        orders = orders.join(customers, "customer_id", "left").drop("customer_id")
    return _with_staff(orders, src.employees, src.shippers, emp, ship)


def _with_staff(rows: DataFrame, employees: DataFrame, shippers: DataFrame, emp: list[str], ship: list[str]) -> DataFrame:
    """Replaces ``employee_id`` and ``ship_via`` by the employee and shipper columns asked for."""
    if emp:
        renamed = {"first_name": "employee_name", "city": "employee_city"}
        employees = employees.withColumnsRenamed(renamed).select("employee_id", *emp)
        rows = rows.join(employees, "employee_id", "left").drop("employee_id")
    if ship:
        shippers = F.broadcast(  # fixed lookup table of the source system
            shippers.select(
                F.col("shipper_id"), F.col("company_name").alias("shipping_company")
            )
        )
        rows = rows.join(shippers, rows["ship_via"] == shippers["shipper_id"], "left")
        rows = rows.drop("ship_via", "shipper_id")
    return rows


def _needed_inputs(columns: Iterable[str]) -> set[str]:
    need = set(columns)
    for derived, inputs in _DERIVED_INPUTS.items():
        if derived in need:
            need.update(inputs)
    return need


def sales_rows(src: Sources, columns: Iterable[str] = VIEW_COLUMNS) -> DataFrame:
    """Order lines joined to their order header and the dimensions ``columns`` require.

    Lines without an order header drop (inner join); every other lookup is a left join, so a
    miss leaves NULL columns and keeps the line. Repeated lines stay repeated. The result has
    exactly ``columns``, in the given order.
    """
    columns = list(dict.fromkeys(columns))
    need = _needed_inputs(columns)
    prod = [c for c in PRODUCT_COLUMNS if c in need]
    if prod:
        need.add("product_id")
    lines = src.order_details.select(*[c for c in LINE_COLUMNS if c in need or c == "order_id"])
    if prod:
        # Products first: if the dimension is too big to broadcast, this join shuffles the
        # lines by product, and the order join below then leaves them partitioned by order,
        # which every distinct-order count downstream relies on.
        dim = product_dim(src).withColumnRenamed("unit_price", "list_price")
        lines = lines.join(dim.select("product_id", *prod), "product_id", "left")
    order_side = need & set(ORDER_COLUMNS + CUSTOMER_COLUMNS + EMPLOYEE_COLUMNS + SHIPPER_COLUMNS)
    orders = _orders(src, order_side)  # grows with the business: Spark picks the join by size
    fact = lines.join(orders, "order_id", "inner")
    derived = {k: v for k, v in derived_columns().items() if k in need}
    if derived:
        fact = fact.withColumns(derived)
    return fact.select(*columns)


# Columns an order-grain row can carry besides its measures: everything fixed per order.
ORDER_LEVEL_COLUMNS = frozenset(
    ("order_id", "days_to_ship") + ORDER_COLUMNS + CUSTOMER_COLUMNS + EMPLOYEE_COLUMNS
    + SHIPPER_COLUMNS
)
# Keys that can vary between the lines of one order: the product and its attributes.
LINE_KEY_COLUMNS = frozenset(("product_id",) + PRODUCT_COLUMNS)
ORDER_GRAIN_MEASURES = frozenset(("gross_revenue", "discount_amount", "net_revenue",
                                  "quantity"))


def supports_order_grain(columns: Iterable[str]) -> bool:
    """True when every column is an order attribute, a product key or a summable measure."""
    return set(columns) <= ORDER_LEVEL_COLUMNS | LINE_KEY_COLUMNS | ORDER_GRAIN_MEASURES


def order_rows(src: Sources, columns: Iterable[str], line_filter: Column | None = None
               ) -> DataFrame:
    """One row per order, or per (order, product keys), with the lines' sums.

    ``columns`` may hold order attributes (customer, employee, shipper, dates) and product
    keys (product, category, supplier). The lines, after ``line_filter`` (a predicate on
    product columns), are summed per order and product keys before they meet the order
    headers. Each task combines the lines it holds, so every shuffle carries at most one
    partial row per (order, keys) and task, however many lines an order has, and the join
    to the headers cannot be skewed. The rows always carry ``order_id``: reports reduce
    them once more per (order, report keys), where they are, and count distinct orders as
    rows.
    """
    columns = [c for c in dict.fromkeys(["order_id", *columns]) if c not in ORDER_GRAIN_MEASURES]
    if not supports_order_grain(columns):
        extra = set(columns) - ORDER_LEVEL_COLUMNS - LINE_KEY_COLUMNS
        raise ValueError(f"not an order attribute or product key: {sorted(extra)}")
    line_keys = [c for c in columns if c in LINE_KEY_COLUMNS]
    lines = src.order_details
    prod = [c for c in PRODUCT_COLUMNS if c in line_keys or (
        line_filter is not None and c in ("category_name", "product_name"))]
    if prod:
        dim = product_dim(src).withColumnRenamed("unit_price", "list_price")
        lines = lines.join(dim.select("product_id", *prod), "product_id", "left")
    if line_filter is not None:
        lines = lines.where(line_filter)
    per_key = lines.groupBy("order_id", *line_keys).agg(*line_sums())
    need = set(columns) | {"order_date", "shipped_date"}
    order_side = need & set(ORDER_COLUMNS + CUSTOMER_COLUMNS + EMPLOYEE_COLUMNS + SHIPPER_COLUMNS)
    orders = _orders(src, order_side)
    joined = per_key.join(orders, "order_id", "inner")
    days = F.datediff(F.col("shipped_date"), F.col("order_date"))
    joined = joined.withColumns({
        "days_to_ship": days,
        SHIPPED_LINE_COUNT: F.when(days.isNotNull(), F.col(LINE_COUNT)),
        DAYS_TO_SHIP_TOTAL: days * F.col(LINE_COUNT),
    })
    return joined.select(*columns, *ORDER_GRAIN_COLUMNS)


def _fact(src: Sources, deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The fact, with its rows moved by ``deal`` while they are still narrow.

    The columns of employees and shippers and the derived ones are added after all rows are where they
    belong. Employees are broadcast for that, so the rows stay there.
    """
    customers = src.customers.select("customer_id", *CUSTOMER_COLUMNS)
    orders = src.order_headers.select("order_id", "customer_id", "employee_id", "ship_via", *ORDER_COLUMNS)
    orders = orders.join(customers, "customer_id", "left").drop("customer_id")
    lines = src.order_details.select(*LINE_COLUMNS).join(orders, "order_id", "inner")
    fact = _with_staff(deal(lines), F.broadcast(src.employees), src.shippers, list(EMPLOYEE_COLUMNS), list(SHIPPER_COLUMNS))
    return fact.withColumns(derived_columns()).select(*FACT_COLUMNS)


def order_details_fact(src: Sources) -> DataFrame:
    """The 22-column denormalized order-line fact."""
    return _fact(src)


def ordered_fact(src: Sources) -> DataFrame:
    """The fact in slices by order and product id, each in that order."""
    slices = _fact(src, lambda rows: rows.repartitionByRange("order_id", "product_id"))
    return slices.sortWithinPartitions("order_id", "product_id")


def fact_by_month(src: Sources) -> DataFrame:
    """The fact with the rows of each order month in few tasks, as its table stores them."""
    month = F.trunc("order_date", "month")
    return _fact(src, lambda rows: rows.withColumn("_month", month).hint("rebalance", "_month").drop("_month"))


def view_by_slicers(src: Sources) -> DataFrame:
    """The sales view in slices by order month, category, country, title and order id.

    Rows are dealt with one category and one title for each product and employee id, and get all
    columns of products and staff afterwards. Products are broadcast for that, as employees are.
    """
    products = product_dim(src)
    category = F.broadcast(products.groupBy("product_id").agg(F.min("category_name").alias("_category")))
    title = F.broadcast(src.employees.groupBy("employee_id").agg(F.min("title").alias("_title")))
    month = F.trunc("order_date", "month")

    def deal(rows: DataFrame) -> DataFrame:
        rows = rows.join(category, "product_id", "left").join(title, "employee_id", "left").withColumn("_month", month)
        # The order id spreads one hot combination over several tasks.
        return rows.repartitionByRange("_month", "_category", "country", "_title", "order_id").drop("_month", "_category", "_title")

    return view_over(_fact(src, deal), F.broadcast(products))


def sales_view(src: Sources) -> DataFrame:
    """The 26-column sales view: the fact plus category, product name and stock."""
    return sales_rows(src, VIEW_COLUMNS)


def view_over(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The sales view over already built (e.g. published) fact and product tables."""
    dim = products.select("product_id", "category_name", "product_name", "units_in_stock",
                          "units_on_order")
    return fact.select(*FACT_COLUMNS).join(dim, "product_id", "left").select(*VIEW_COLUMNS)


def date_dimension(src: Sources) -> DataFrame:
    """One row per calendar day from the first to the last order, shipped or hire date.

    The calendar's size is bounded by the span of dates, not by the data volume, so it is
    generated from the two bounds without touching the tables again.
    """
    order_bounds = src.order_headers.agg(
        F.least(F.min("order_date"), F.min("shipped_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("shipped_date")).alias("hi"),
    )
    hire_bounds = src.employees.agg(F.min("hire_date").alias("lo"), F.max("hire_date").alias("hi"))
    bounds = order_bounds.unionByName(hire_bounds).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.date_format("day", "yyyy-MM").alias("month_label"),
        F.dayofmonth("day").alias("day_of_month"),
    )
