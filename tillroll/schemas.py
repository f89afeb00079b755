"""Table layouts, layer names and the fixed value lists of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Layer table names, as stored and as reported by the build jobs.
RAW_TABLE = "raw.online_retail"
STAGING_TABLE = "staging.stg_online_retail"
FACT_TABLE = "marts.fct_daily_product_sales"
DIM_TABLE = "marts.dim_product"
FEATURES_TABLE = "features.product_daily_features"

# The eight business columns of an invoice line, in source order.
LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

# Columns that must be present for a raw line to reach staging.
REQUIRED_LINE_COLUMNS = ["invoice", "stock_code", "invoice_date", "quantity", "price", "country"]

# Export header names and the raw column each one maps to.
EXPORT_HEADER_MAP = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Stock codes of service lines (postage, fees, charity, manual adjustments),
# compared after trimming and upper-casing.
SERVICE_CODES = ["POST", "DOT", "D", "M", "B", "BANK CHARGES", "PADS", "AMAZONFEE", "C2", "CRUK"]

# Cell texts that a CSV export uses for a missing value (the pandas defaults).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

GRAIN = ["stock_code", "sale_date", "country"]
SERIES = ["stock_code", "country"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(10, 4)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STAGING_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "is_return",
    "is_stock_item",
    "staged_at",
]

FACT_COLUMNS = [
    "stock_code",
    "sale_date",
    "country",
    "total_quantity",
    "total_revenue",
    "transaction_count",
    "return_quantity",
    "return_revenue",
    "return_count",
]

DIM_COLUMNS = ["stock_code", "description", "first_seen", "last_seen", "distinct_countries"]

FEATURE_COLUMNS = [
    "stock_code",
    "sale_date",
    "country",
    "total_quantity",
    "total_revenue",
    "return_quantity",
    "transaction_count",
    "avg_unit_price",
    "rolling_7d_quantity",
    "rolling_7d_revenue",
    "days_since_first_seen",
    "distinct_countries",
]

CONTRACT_SCHEMA = "table string, check_name string, passed boolean, message string"

REGISTRY_COLUMNS = [
    "name",
    "description",
    "source_table",
    "grain",
    "transform",
    "leakage_risk",
    "downstream_use",
]
