"""DuckDB SQL reference queries that fully recompute the final tables of the incremental jobs."""

from shelfcast.plans.ingestion_sql import LOAD_PRODUCT_CSV
from shelfcast.plans.inputs_sql import (
    FILLED_PANEL,
    SERIES_WINDOW,
    UNIFIED_SALES,
    WEEKLY_LAGS,
)

MERGE_PRODUCT_RESTATEMENTS = f"""
WITH stored AS (
    SELECT sale_date, store, upc, sum(qty_sold) AS qty_sold, sum(net_sales) AS net_sales
    FROM product_feed
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND upc IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT sale_date, store, upc, qty_sold, net_sales
    FROM ({LOAD_PRODUCT_CSV})
    WHERE is_valid AND sale_date IS NOT NULL AND store IS NOT NULL AND upc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, store, upc ORDER BY file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN changes USING (sale_date, store, upc)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN stored USING (sale_date, store, upc)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (sale_date, store, upc)"""

UPSERT_TRANSACTIONS = """
SELECT * FROM transaction_feed
WHERE transactionkey IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transactionkey
    ORDER BY filedate DESC NULLS LAST, rownumber DESC NULLS LAST, transactiondate DESC NULLS LAST,
             poscardnumber DESC NULLS LAST, storenumber DESC NULLS LAST, upcnumber DESC NULLS LAST,
             itemnumber DESC NULLS LAST, itemtotalsalespriceamount DESC NULLS LAST,
             itemquantity DESC NULLS LAST, totalnetpriceamount DESC NULLS LAST,
             filename DESC NULLS LAST
) = 1"""

REFRESH_WEEKLY_TOTALS = f"""
WITH {UNIFIED_SALES}
SELECT store, product, date_trunc('week', date)::DATE AS date, sum(qty_sold) AS qty_sold,
       sum(net_sales) AS net_sales, count(*) AS n_rows
FROM sales
WHERE retailer = 'SF' AND date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2, 3"""

_LAG_TABLE = f"""{FILLED_PANEL}
SELECT retailer_id, object_id, date, units_sold, {WEEKLY_LAGS} FROM filled {SERIES_WINDOW}"""

REFRESH_LAG_TABLE = f"""
WITH early_reports AS (SELECT * FROM weekly_demand WHERE load_date < DATE '2024-10-01'),
first_run AS (WITH {_LAG_TABLE.replace("weekly_demand", "early_reports")}),
second_run AS (WITH {_LAG_TABLE})
SELECT second_run.*,
       CASE WHEN first_run.date IS NULL THEN 'inserted'
            WHEN first_run IS DISTINCT FROM second_run THEN 'updated'
            ELSE 'kept' END AS action
FROM second_run LEFT JOIN first_run USING (retailer_id, object_id, date)"""
