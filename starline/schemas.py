"""Declared schemas of the eight source tables, the star-schema extracts and the sales view.

Every reader in the package passes one of these schemas instead of inferring types, so a
changed source type fails loudly at the scan instead of silently changing report totals.
Money stays in decimals end to end: sums of decimals do not depend on partitioning, and
the revenue columns get exactly the precision Spark derives from price times quantity.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = LongType()
PRICE = DecimalType(12, 2)
RATE = DecimalType(5, 4)
GROSS = DecimalType(23, 2)
DISCOUNT_AMOUNT = DecimalType(29, 6)
NET = DecimalType(30, 6)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_DETAILS = _struct(
    ("order_id", ID),
    ("product_id", ID),
    ("unit_price", PRICE),
    ("quantity", IntegerType()),
    ("discount", RATE),
)

ORDER_HEADERS = _struct(
    ("order_id", ID),
    ("customer_id", StringType()),
    ("employee_id", ID),
    ("order_date", DateType()),
    ("shipped_date", DateType()),
    ("ship_via", ID),
)

CUSTOMERS = _struct(
    ("customer_id", StringType()),
    ("company_name", StringType()),
    ("contact_name", StringType()),
    ("contact_title", StringType()),
    ("city", StringType()),
    ("country", StringType()),
)

EMPLOYEES = _struct(
    ("employee_id", ID),
    ("last_name", StringType()),
    ("first_name", StringType()),
    ("title", StringType()),
    ("hire_date", DateType()),
    ("city", StringType()),
)

PRODUCTS = _struct(
    ("product_id", ID),
    ("product_name", StringType()),
    ("supplier_id", ID),
    ("category_id", ID),
    ("unit_price", PRICE),
    ("units_in_stock", IntegerType()),
    ("units_on_order", IntegerType()),
)

SUPPLIERS = _struct(
    ("supplier_id", ID),
    ("company_name", StringType()),
    ("contact_name", StringType()),
    ("contact_title", StringType()),
    ("city", StringType()),
    ("country", StringType()),
)

CATEGORIES = _struct(
    ("category_id", ID),
    ("category_name", StringType()),
    ("description", StringType()),
)

SHIPPERS = _struct(
    ("shipper_id", ID),
    ("company_name", StringType()),
)

# The eight source tables by name, in the order the extract reads them.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "order_details": ORDER_DETAILS,
    "order_headers": ORDER_HEADERS,
    "customers": CUSTOMERS,
    "employees": EMPLOYEES,
    "shippers": SHIPPERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "suppliers": SUPPLIERS,
}

# Denormalized order-line fact: 22 columns, one row per order line.
ORDER_DETAILS_FACT = _struct(
    ("order_id", ID),
    ("product_id", ID),
    ("unit_price", PRICE),
    ("quantity", IntegerType()),
    ("discount", RATE),
    ("order_date", DateType()),
    ("shipped_date", DateType()),
    ("company_name", StringType()),
    ("contact_name", StringType()),
    ("contact_title", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("last_name", StringType()),
    ("employee_name", StringType()),
    ("title", StringType()),
    ("hire_date", DateType()),
    ("employee_city", StringType()),
    ("shipping_company", StringType()),
    ("gross_revenue", GROSS),
    ("discount_amount", DISCOUNT_AMOUNT),
    ("net_revenue", NET),
    ("days_to_ship", IntegerType()),
)

PRODUCT_DIM = _struct(
    ("category_id", ID),
    ("category_name", StringType()),
    ("description", StringType()),
    ("product_id", ID),
    ("product_name", StringType()),
    ("supplier_id", ID),
    ("unit_price", PRICE),
    ("units_in_stock", IntegerType()),
    ("units_on_order", IntegerType()),
)

SUPPLIERS_DIM = SUPPLIERS

# Columns the sales view adds to the fact, taken from the product dimension.
VIEW_PRODUCT_COLUMNS = ("category_name", "product_name", "units_in_stock", "units_on_order")

V_ORDER_DETAILS = StructType(
    list(ORDER_DETAILS_FACT.fields)
    + [f for f in PRODUCT_DIM.fields if f.name in VIEW_PRODUCT_COLUMNS]
)

FACT_COLUMNS: tuple[str, ...] = tuple(ORDER_DETAILS_FACT.fieldNames())
VIEW_COLUMNS: tuple[str, ...] = tuple(V_ORDER_DETAILS.fieldNames())

# Column labels of the staged fact CSV written by the relational extract tool, in column
# order. They are renamed by position because two of them differ only by a suffix.
FACT_EXTRACT_LABELS = (
    "OrderID",
    "ProductID",
    "UnitPrice",
    "Quantity",
    "Discount (%)",
    "OrderDate",
    "ShippedDate",
    "CompanyName",
    "ContactName",
    "ContactTitle",
    "City",
    "Country",
    "LastName",
    "Employee Name",
    "Title",
    "HireDate",
    "City.1",
    "Shipping Company",
    "Gross Revenue",
    "Discount ($)",
    "Net Revenue",
    "Days to Ship",
)

# Extract labels of the two dimension CSV files, in column order.
PRODUCT_EXTRACT_LABELS = (
    "CategoryID",
    "Category Name",
    "Description",
    "ProductID",
    "Product Name",
    "SupplierID",
    "UnitPrice",
    "UnitsInStock",
    "UnitsOnOrder",
)
SUPPLIER_EXTRACT_LABELS = (
    "SupplierID",
    "CompanyName",
    "ContactName",
    "ContactTitle",
    "City",
    "Country",
)
