"""DuckDB SQL reference queries for the ingestion jobs."""

from shelfcast.plans.inputs_sql import TRANSACTION_DAY, UNIFIED_SALES

UNIFY_FEEDS = f"WITH {UNIFIED_SALES} SELECT * FROM sales"

HARMONIZE_TRANSACTIONS = f"""
SELECT {TRANSACTION_DAY} AS date, 'SF' AS retailer, storenumber AS store,
       upcnumber::VARCHAR AS product, itemquantity::DOUBLE AS qty_sold,
       totalnetpriceamount AS net_sales, itemnumber, transactionkey, poscardnumber,
       itemtotalsalespriceamount, filename, filedate, rownumber
FROM transaction_feed"""

HARMONIZE_PRODUCTS = """
SELECT sale_date AS date, 'DG' AS retailer, store, upc AS product, qty_sold::DOUBLE AS qty_sold,
       net_sales::DECIMAL(38, 5) AS net_sales, department_desc AS department, city, state, sku,
       p_sku, open_closed_code, description, class_nbr, class_desc, department_nbr, trans_ct
FROM product_feed"""

VALIDATE_FEEDS = " UNION ALL ".join(
    f"""
    SELECT '{retailer}' AS retailer, count(*) AS n_rows, count(*) - count({day}) AS bad_date,
           count(*) - count({store}) AS no_store, count(*) - count({item}) AS no_item,
           count(*) - count({quantity}) AS no_quantity, count(*) - count({sales}) AS no_sales,
           count(*) FILTER ({quantity} < 0) AS negative_quantity,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           (SELECT count(*) - count(DISTINCT ({key}))
            FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL) AS repeated_keys
    FROM {table}"""
    for retailer, table, day, key, (store, item, quantity, sales) in (
        (
            "DG",
            "product_feed",
            "sale_date",
            "sale_date, store, upc",
            ("store", "upc", "qty_sold", "net_sales"),
        ),
        (
            "SF",
            "transaction_feed",
            TRANSACTION_DAY,
            "transactionkey",
            ("storenumber", "upcnumber", "itemquantity", "totalnetpriceamount"),
        ),
        (
            "WG",
            "category_feed",
            "sale_date",
            "sale_date, store, category",
            ("store", "category", "cat_qty_sold", "cat_net_sales"),
        ),
    )
)

EXPORT_FEEDS = " UNION ALL ".join(
    f"""
    SELECT '{retailer}' AS retailer, unnest(['csv', 'parquet']) AS file_format, count(*) AS n_rows,
           {n_columns} AS n_columns, coalesce(sum(n_missing), 0)::BIGINT AS n_missing,
           coalesce(sum(length(concat({string_cols}))), 0)::BIGINT AS text_chars,
           coalesce(sum({quantity}), 0) AS qty_sold,
           coalesce(sum({sales}), 0)::DECIMAL(38, 5) AS net_sales
    FROM (
        SELECT *, list_sum([UNPACK((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)]) AS n_missing
        FROM {table}
    )"""
    for retailer, table, n_columns, quantity, sales, string_cols in (
        (
            "DG",
            "product_feed",
            16,
            "qty_sold",
            "net_sales",
            "city, state, open_closed_code, upc, sku, p_sku, description, class_desc, "
            "department_desc",
        ),
        (
            "SF",
            "transaction_feed",
            12,
            "itemquantity",
            "totalnetpriceamount",
            "transactionkey, poscardnumber, itemnumber, filename",
        ),
        ("WG", "category_feed", 5, "cat_qty_sold", "cat_net_sales", "category"),
    )
)

_CSV_COLUMNS = {
    "sale_date": "DATE",
    "store": "BIGINT",
    "city": "VARCHAR",
    "state": "VARCHAR",
    "open_closed_code": "VARCHAR",
    "upc": "VARCHAR",
    "sku": "VARCHAR",
    "p_sku": "VARCHAR",
    "description": "VARCHAR",
    "class_nbr": "BIGINT",
    "class_desc": "VARCHAR",
    "department_nbr": "BIGINT",
    "department_desc": "VARCHAR",
    "trans_ct": "BIGINT",
    "qty_sold": "DECIMAL(38, 0)",
    "net_sales": "DECIMAL(38, 2)",
}
_CSV_TYPE_PATTERNS = {
    "VARCHAR": "(?s).*",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "BIGINT": "-?[0-9]+",
    "DECIMAL(38, 0)": "-?[0-9]+",
    "DECIMAL(38, 2)": "-?[0-9]+([.][0-9][0-9]?)?",
}
_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_CSV_COLUMNS))
_CSV_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(replace(regexp_replace(fields.{name}, '(?s)^"(.*)"$', '\\1'), '""', '"'), '')
        AS {name}"""
    for name in _CSV_COLUMNS
)
_CSV_TYPE_CHECKS = " AND ".join(
    f"""({name} IS NULL OR regexp_full_match({name}, '{_CSV_TYPE_PATTERNS[sql_type]}')
        AND try_cast({name} AS {sql_type}) IS NOT NULL)"""
    for name, sql_type in _CSV_COLUMNS.items()
)
_CSV_TYPED_VALUES = ", ".join(
    f"CASE WHEN is_valid THEN try_cast({name} AS {sql_type}) END AS {name}"
    for name, sql_type in _CSV_COLUMNS.items()
)

LOAD_PRODUCT_CSV = f"""
WITH cut AS (
    SELECT file_name, line_no, regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', {list(_CSV_COLUMNS)}) AS fields
    FROM product_csv_lines WHERE line_no <> 1
),
texts AS (SELECT file_name, line_no, well_formed, {_CSV_UNQUOTED_FIELDS} FROM cut),
checked AS (SELECT *, well_formed AND {_CSV_TYPE_CHECKS} AS is_valid FROM texts)
SELECT file_name, line_no, is_valid, {_CSV_TYPED_VALUES} FROM checked"""

MATCH_PRODUCTS_ACROSS_FEEDS = """
WITH dg AS (
    SELECT ltrim(trim(upc, ' '), '0') AS product, count(*) AS n, sum(qty_sold) AS qty,
           sum(net_sales)::DECIMAL(38, 5) AS sales
    FROM product_feed WHERE regexp_full_match(product, '[0-9]+') GROUP BY 1
),
sf AS (
    SELECT upcnumber::VARCHAR AS product, count(*) AS n, sum(itemquantity) AS qty,
           sum(totalnetpriceamount) AS sales
    FROM transaction_feed WHERE upcnumber > 0 GROUP BY 1
)
SELECT product, dg.n IS NOT NULL AND sf.n IS NOT NULL AS in_both,
       coalesce(dg.n, 0) AS dg_rows, coalesce(sf.n, 0) AS sf_rows,
       dg.qty AS dg_qty, sf.qty AS sf_qty, dg.sales AS dg_sales, sf.sales AS sf_sales
FROM dg FULL JOIN sf USING (product)"""
