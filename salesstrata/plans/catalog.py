"""The published gold tables by name in SQL, each column with its description."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesstrata.plans import warehouse as W

DATABASE = "gold"

DESCRIPTIONS = {
    "dim_customers": {
        "customer_key": "Number of the row in this table, from 1 without gaps; fact_sales refers to it",
        "customer_id": "Id of the customer in the CRM system",
        "customer_number": "Customer number shared by the CRM and ERP systems, AW and eight digits",
        "first_name": "First name without outer spaces",
        "last_name": "Last name without outer spaces",
        "country": "Country of residence from the ERP system, N/A if unknown",
        "marital_status": "Single, Married or N/A",
        "gender": "Female, Male or N/A; the CRM value where it has one, else the ERP value",
        "birthdate": "Date of birth, empty if unknown or in the future",
        "create_date": "Day on which the current CRM record was created",
    },
    "dim_products": {
        "product_key": "Number of the row in this table, from 1 without gaps; fact_sales refers to it",
        "product_id": "Id of the current product version in the CRM system",
        "product_number": "Product number that sales lines carry",
        "product_name": "Name with variant, size or colour",
        "category_id": "Id of the category, as the ERP system spells it",
        "category": "Main category, empty if the ERP system does not know the id",
        "subcategory": "Category below the main one",
        "maintenance": "Whether the product needs maintenance, Yes or No",
        "cost": "Cost of a unit in whole currency units, 0 if unknown",
        "product_line": "Mountain, ROAD, Touring, Othr Sales or N/A",
        "start_date": "First day on which this version is valid",
    },
    "fact_sales": {
        "order_number": "Number of the order; an order has a line for each product",
        "product_key": "Row of dim_products, empty if the product is unknown",
        "customer_key": "Row of dim_customers, empty if the customer is unknown",
        "order_date": "Day of the order, empty if the source has no valid date",
        "shipping_date": "Day on which the order was shipped",
        "due_date": "Day on which the payment is due",
        "sales_amount": "Amount of the line in whole currency units, repaired to quantity times price",
        "quantity": "Units sold",
        "price": "Price of a unit in whole currency units",
    },
    "report_customers": {
        "customer_key": "Row of dim_customers, empty for all lines of unknown customers together",
        "customer_number": "Customer number shared by the CRM and ERP systems",
        "customer_name": "First and last name",
        "age": "Age in calendar years at the date of the report",
        "age_group": "Age band",
        "customer_segment": "VIP, Regular or New, by months as a customer and spending",
        "last_order_date": "Day of the latest order",
        "recency": "Calendar months since the latest order",
        "total_orders": "Number of different orders",
        "total_sales": "Sum of the sales amounts",
        "total_products": "Number of different products bought",
        "lifespan": "Calendar months from the first order to the latest",
        "avg_order_value": "Sales per order, cut to whole units",
        "avg_monthly_spends": "Sales per month of the lifespan, cut to whole units",
    },
}


def _source(table: DataFrame, folder: str) -> str:
    """What SQL reads a stored table from: its folder, or the files that make up its version."""
    files = W.files_of(table)
    top = folder.rsplit("/", 1)[0]
    whole = all(f"/{folder.rsplit('/', 1)[1]}/" in f for f in files)
    return f"parquet.`{folder}`" if whole else "parquet.`%s/{%s}`" % (top, ",".join("/".join(f.rsplit("/", 2)[1:]) for f in files))


def publish_names(wh: W.Warehouse) -> None:
    """Let ``gold.dim_customers`` and the other names stand for the newest committed gold version.

    All four tables are looked up before the first name changes, so a gold
    version that cannot be read moves none.
    """
    load_id = wh.current_load("gold")
    statements = []
    for name, columns in DESCRIPTIONS.items():
        table = wh.read("gold", name, load_id)
        described = ", ".join(f"`{c}` COMMENT '{columns[c]}'" for c in table.columns)
        statements.append(
            f"CREATE OR REPLACE VIEW {DATABASE}.{name} ({described}) AS SELECT * FROM {_source(table, wh.table_path('gold', name, load_id))}"
        )
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for statement in statements:
        wh.spark.sql(statement)


def gold_catalog(wh: W.Warehouse) -> DataFrame:
    """Every column of the named gold tables with its position, type and stored description."""
    rows = [
        (name, field.name, position, field.dataType.simpleString(), field.metadata["comment"])
        for name in DESCRIPTIONS
        for position, field in enumerate(wh.spark.table(f"{DATABASE}.{name}").schema, 1)
    ]
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, ordinal_position int, data_type string, description string")
