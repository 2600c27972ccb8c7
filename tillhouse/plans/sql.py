"""Expected-result SQL (DuckDB dialect) stating what the pipeline's queries return.

Each constant is a complete query over the input tables registered as views
under their names (``pos_txn``, ``web_orders``, ``crm_exports``,
``erp_stock``, ``csv_lines``, ``retail_txns``, ``member_profiles``). They are
written independently of the DataFrame code, straight from the rules, and
the test suite compares each query with its SQL. Times are returned as UTC
wall-clock timestamps and money is summed in cents, as the engine does.
"""

from __future__ import annotations


def _utc(column: str, alias: str | None = None) -> str:
    return f"CAST({column} AT TIME ZONE 'UTC' AS TIMESTAMP) AS {alias or column}"


def _nan(column: str) -> str:
    """NaN test. Written as text because DuckDB folds isnan() to false when
    Parquet statistics show no NaN, which they do not record."""
    return f"(CAST({column} AS VARCHAR) = 'nan')"


# ------------------------------------------------------------ analytics

TOP_PRODUCTS_2024 = f"""
SELECT product_id,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(SUM(CAST(CASE WHEN NOT {_nan('sale_amount')} THEN sale_amount END AS DECIMAL(18,2))) AS DOUBLE)
         AS total_sale_amount
FROM retail_txns
WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY product_id
ORDER BY total_sale_amount DESC NULLS LAST, product_id ASC NULLS FIRST
LIMIT 5
"""

MONTHLY_SALES_GROWTH_2024 = """
WITH monthly AS (
  SELECT strftime(date_trunc('month', sale_date), '%Y-%m-01') AS month,
         SUM(CAST(sale_amount AS DECIMAL(18,2))) AS total
  FROM retail_txns
  WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1
), with_previous AS (
  SELECT month, total, LAG(total) OVER (ORDER BY month) AS previous FROM monthly
), growth AS (
  -- Growth in hundredths of a percent, rounded half away from zero in integer
  -- arithmetic on cents (DuckDB divides decimals in floating point).
  SELECT month, total, CAST(previous * 100 AS HUGEINT) AS den,
         (CAST(total * 100 AS HUGEINT) - CAST(previous * 100 AS HUGEINT)) * 10000 AS num
  FROM with_previous
)
SELECT month,
       CAST(total AS DOUBLE) AS total_sale_amount,
       CAST(CASE WHEN den IS NOT NULL AND den <> 0
                 THEN sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) / 100.0 END AS DOUBLE)
         AS mom_percentage_growth
FROM growth
ORDER BY month
"""

ACTIVE_GOLD_BUYERS_OVER_100 = """
SELECT CAST(COUNT(DISTINCT t.customer_id) AS BIGINT) AS distinct_gold_customers
FROM retail_txns t
JOIN member_profiles p ON t.customer_id = p.customer_id
WHERE p.loyalty_tier = 'Gold' AND p.is_active = TRUE AND t.is_return = FALSE AND t.sale_amount > 100
"""

LATEST_ANALYTICS_TRANSACTIONS = f"""
SELECT transaction_id, customer_id, product_id, sale_date, quantity, sale_amount, is_return,
       {_utc('ingestion_timestamp')}
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, sale_amount DESC NULLS LAST, quantity DESC NULLS LAST,
             sale_date DESC NULLS LAST, is_return DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST) AS rn
  FROM retail_txns
) WHERE rn = 1
"""

NET_SALES_PER_PROFILE = """
WITH per_customer AS (
  SELECT customer_id,
         SUM(CAST(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END AS DECIMAL(18,2))) AS net
  FROM retail_txns
  GROUP BY customer_id
)
SELECT p.customer_id, p.country, CAST(SUM(c.net) AS DOUBLE) AS clv_amount
FROM member_profiles p
JOIN per_customer c ON p.customer_id = c.customer_id
GROUP BY p.customer_id, p.country
ORDER BY clv_amount DESC NULLS LAST
"""

# ------------------------------------------------------- shared pieces


_BLANK_STORE = r"(store_id IS NULL OR regexp_full_match(store_id, '[\s\p{Z}\x{85}\x{0B}]*'))"

_POS_RULES = f"""
  customer_id IS NOT NULL AND NOT {_BLANK_STORE}
    AND amount IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND (event_type = 'return' OR (amount >= 0 AND NOT {_nan('amount')}))
    AND quantity > 0 AND "timestamp" IS NOT NULL AND transaction_date IS NOT NULL"""

_ORDER_RULES = f"""
  customer_id IS NOT NULL AND order_id IS NOT NULL AND total_amount IS NOT NULL
    AND quantity IS NOT NULL AND total_amount >= 0 AND NOT {_nan('total_amount')} AND quantity > 0
    AND "timestamp" IS NOT NULL"""

_CLEAN_POS = f"clean_pos AS (SELECT * FROM pos_txn WHERE {_POS_RULES})"

_CLEAN_ORDERS = f"clean_orders AS (SELECT * FROM web_orders WHERE {_ORDER_RULES})"

_UNIFIED = """
unified AS (
  SELECT order_id AS txn_id, customer_id, product_id, order_date AS transaction_date, quantity, unit_price,
         total_amount, 'ecommerce' AS source_system, "timestamp" AS tx_timestamp, ingestion_timestamp
  FROM clean_orders
  UNION ALL
  SELECT transaction_id, customer_id, product_id, transaction_date, quantity, unit_price, amount, 'pos',
         "timestamp", ingestion_timestamp
  FROM clean_pos
)"""

_DEDUPED = """
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY txn_id
      ORDER BY ingestion_timestamp DESC NULLS LAST, source_system DESC, tx_timestamp DESC NULLS LAST,
               total_amount DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM unified
  ) WHERE rn = 1
)"""

_TRACKED = ("first_name", "last_name", "email", "loyalty_status", "city", "country")

_DIMENSION = f"""
crm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY customer_id, updated_at
      ORDER BY ingestion_timestamp DESC NULLS LAST, loyalty_status DESC NULLS LAST, city DESC NULLS LAST,
               email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
               country DESC NULLS LAST) AS rn
    FROM crm_exports
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1
), marked AS (
  SELECT *,
         LAG(updated_at) OVER w IS NULL
         {''.join(f' OR LAG({c}) OVER w IS DISTINCT FROM {c}' for c in _TRACKED)} AS starts
  FROM crm
  WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), dim AS (
  SELECT CAST(('0x' || substr(md5(customer_id || ':' || CAST(epoch_us(updated_at) AS VARCHAR)), 1, 15)) AS BIGINT)
           AS customer_sk,
         customer_id, {', '.join(_TRACKED)},
         updated_at AS valid_from,
         LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
  FROM marked
  WHERE starts
)"""

_DIM_COLUMNS = (
    f"customer_sk, customer_id, {', '.join(_TRACKED)}, {_utc('valid_from')}, {_utc('valid_to')}, "
    "valid_to IS NULL AS is_current"
)

_LOOKED_UP = """
looked_up AS (
  SELECT t.*, COALESCE(d.customer_sk, -1) AS customer_sk
  FROM deduped t
  LEFT JOIN dim d
    ON d.customer_id = t.customer_id AND t.tx_timestamp >= d.valid_from
   AND (d.valid_to IS NULL OR t.tx_timestamp < d.valid_to)
), fact AS (
  SELECT txn_id AS transaction_id, customer_sk, product_id, transaction_date, quantity, unit_price,
         total_amount, source_system, tx_timestamp AS created_at
  FROM looked_up
)"""

_FACT_CTES = f"WITH {_CLEAN_POS}, {_CLEAN_ORDERS}, {_UNIFIED}, {_DEDUPED}, {_DIMENSION}, {_LOOKED_UP}"

_FACT_COLUMNS = (
    "transaction_id, customer_sk, product_id, transaction_date, quantity, unit_price, total_amount, "
    f"source_system, {_utc('created_at')}"
)

# ---------------------------------------------------------- dimensions

CUSTOMER_HISTORY_ALL_EXPORTS = f"WITH {_DIMENSION} SELECT {_DIM_COLUMNS} FROM dim"

CUSTOMER_VERSION_KEYS = f"WITH {_DIMENSION} SELECT customer_id, {_utc('valid_from')}, customer_sk FROM dim"

HOUSE_ACCOUNT_HISTORY = (
    f"WITH {_DIMENSION} SELECT {_DIM_COLUMNS} FROM dim WHERE customer_id = 'C000000000' ORDER BY valid_from"
)

CUSTOMERS_ON_2024_07_01 = f"""
WITH {_DIMENSION}
SELECT {_DIM_COLUMNS} FROM dim
WHERE valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < valid_to)
"""

TIER_MOVES_PER_QUARTER = f"""
WITH {_DIMENSION}, moves AS (
  SELECT customer_id, valid_from,
         LAG(loyalty_status) OVER w AS from_tier, loyalty_status AS to_tier,
         LAG(valid_from) OVER w AS previous
  FROM dim
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT strftime(valid_from AT TIME ZONE 'UTC', '%Y') || '-Q' || CAST(quarter(valid_from AT TIME ZONE 'UTC') AS VARCHAR)
         AS quarter,
       from_tier, to_tier, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM moves
WHERE previous IS NOT NULL AND from_tier IS DISTINCT FROM to_tier
GROUP BY 1, 2, 3
"""

LATEST_STOCK_PER_PRODUCT_STORE = f"""
SELECT product_id, store_id, quantity, price, {_utc('last_updated')}
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY product_id, store_id
    ORDER BY last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, quantity DESC NULLS LAST,
             price DESC NULLS LAST) AS rn
  FROM erp_stock
) WHERE rn = 1
"""

_CUTOFF = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

CRM_CHANGES_FROM_2024_07_01 = f"""
WITH {_DIMENSION.replace('FROM crm_exports', f'FROM (SELECT * FROM crm_exports WHERE ingestion_timestamp < {_CUTOFF})')},
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY customer_id, updated_at
      ORDER BY ingestion_timestamp DESC NULLS LAST, loyalty_status DESC NULLS LAST, city DESC NULLS LAST,
               email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
               country DESC NULLS LAST) AS rn
    FROM crm_exports
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1 AND ingestion_timestamp >= {_CUTOFF}
), compared AS (
  SELECT b.*, d.valid_from AS current_from,
         CASE WHEN d.customer_id IS NULL THEN 'NEW'
              WHEN {' OR '.join(f'b.{c} IS DISTINCT FROM d.{c}' for c in _TRACKED)} THEN 'CHANGED' END
           AS change_type
  FROM batch b
  LEFT JOIN (SELECT * FROM dim WHERE valid_to IS NULL) d ON b.customer_id = d.customer_id
  WHERE d.valid_from IS NULL OR b.updated_at > d.valid_from
)"""

CRM_BATCH_CHANGES = f"""
{CRM_CHANGES_FROM_2024_07_01}
SELECT customer_id, {_utc('updated_at')}, change_type, {', '.join(_TRACKED)}
FROM compared WHERE change_type IS NOT NULL
"""

CRM_BATCH_EXPIRED_VERSIONS = f"""
{CRM_CHANGES_FROM_2024_07_01}
SELECT customer_id, {_utc('current_from', 'valid_from')}, {_utc('MIN(updated_at)', 'valid_to')},
       FALSE AS is_current
FROM compared WHERE change_type = 'CHANGED'
GROUP BY customer_id, current_from
"""

# ---------------------------------------------------------------- fact

UNIFIED_CLEAN_TRANSACTIONS = f"""
WITH {_CLEAN_POS}, {_CLEAN_ORDERS}, {_UNIFIED}
SELECT txn_id, customer_id, product_id, transaction_date, quantity, unit_price, total_amount, source_system,
       {_utc('tx_timestamp')}, {_utc('ingestion_timestamp')}
FROM unified
"""

LATEST_TRANSACTION_VERSIONS = f"""
WITH {_CLEAN_POS}, {_CLEAN_ORDERS}, {_UNIFIED}, {_DEDUPED}
SELECT txn_id, customer_id, product_id, transaction_date, quantity, unit_price, total_amount, source_system,
       {_utc('tx_timestamp')}, {_utc('ingestion_timestamp')}
FROM deduped
"""

TRANSACTIONS_WITH_CUSTOMER_VERSION = f"""
{_FACT_CTES}
SELECT txn_id, customer_id, product_id, transaction_date, quantity, unit_price, total_amount, source_system,
       {_utc('tx_timestamp')}, {_utc('ingestion_timestamp')}, customer_sk
FROM looked_up
"""

SALES_FACT = f"{_FACT_CTES} SELECT {_FACT_COLUMNS} FROM fact"

_MONEY_SUM = (
    "CASE WHEN bool_or(CAST({c} AS VARCHAR) = 'nan') THEN CAST('nan' AS DOUBLE) "
    "ELSE CAST(SUM(CAST(CASE WHEN CAST({c} AS VARCHAR) <> 'nan' THEN {c} END AS DECIMAL(18,2))) AS DOUBLE) END"
)

DAILY_REVENUE_AND_COUNT = f"""
{_FACT_CTES}
SELECT transaction_date,
       {_MONEY_SUM.format(c='total_amount')} AS daily_revenue,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM fact GROUP BY transaction_date
"""


CUSTOMER_VERSIONS_SPENDING_OVER_1000 = f"""
{_FACT_CTES}, spend AS (
  SELECT customer_sk, {_MONEY_SUM.format(c='total_amount')} AS total_spend FROM fact GROUP BY customer_sk
)
SELECT s.customer_sk, d.customer_id, d.first_name, d.last_name, s.total_spend
FROM spend s JOIN dim d ON s.customer_sk = d.customer_sk
WHERE s.total_spend > 1000 AND NOT {_nan('s.total_spend')}
"""

DECEMBER_2024_FACTS_WITH_CUSTOMER = f"""
{_FACT_CTES}
SELECT f.transaction_id, f.customer_sk, f.product_id, f.transaction_date, f.quantity, f.unit_price, f.total_amount,
       f.source_system, {_utc('f.created_at', 'created_at')}, d.customer_id, d.loyalty_status
FROM fact f JOIN dim d ON f.customer_sk = d.customer_sk
WHERE f.transaction_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

SALES_PER_TIER_AT_PURCHASE = f"""
{_FACT_CTES}
SELECT d.loyalty_status, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT d.customer_id) AS BIGINT) AS customers,
       {_MONEY_SUM.format(c='f.total_amount')} AS revenue
FROM fact f JOIN dim d ON f.customer_sk = d.customer_sk
GROUP BY d.loyalty_status
"""

STORE_DAY_REVENUE = f"""
WITH {_CLEAN_POS}, latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY transaction_id
      ORDER BY ingestion_timestamp DESC NULLS LAST, "timestamp" DESC NULLS LAST, amount DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, customer_id DESC NULLS LAST,
               product_id DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM clean_pos
  ) WHERE rn = 1
)
SELECT store_id, transaction_date, {_MONEY_SUM.format(c='amount')} AS revenue,
       CAST(COUNT(*) AS BIGINT) AS transactions, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM latest GROUP BY store_id, transaction_date
"""

# ------------------------------------------------------------- quality

DUPLICATED_FACT_IDS = f"""
{_FACT_CTES}
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS cnt FROM fact
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
"""

DUPLICATED_FACT_ID_COUNT = f"""
{_FACT_CTES}
SELECT CAST(COUNT(*) AS BIGINT) AS failures FROM (
  SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
)
"""

FACTS_WITHOUT_DIMENSION_ROW = f"""
{_FACT_CTES}
SELECT CAST(COUNT(*) AS BIGINT) AS failures FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_sk = f.customer_sk)
"""

FACTS_MISSING_AMOUNT_OR_TIME = f"""
{_FACT_CTES}
SELECT CAST(COUNT(*) AS BIGINT) AS failures FROM fact WHERE total_amount IS NULL OR created_at IS NULL
"""

INVERTED_VALIDITY_VERSIONS = f"""
WITH {_DIMENSION}
SELECT CAST(COUNT(*) FILTER (WHERE valid_to < valid_from) AS BIGINT) AS failures FROM dim
"""

DECLARED_NOT_NULL_VIOLATIONS = f"""
{_FACT_CTES}
SELECT 'dim_customers' AS table_name, 'customer_sk' AS column_name,
       CAST(COUNT(*) FILTER (WHERE customer_sk IS NULL) AS BIGINT) AS null_rows FROM dim
UNION ALL SELECT 'dim_customers', 'customer_id', CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM dim
UNION ALL SELECT 'dim_customers', 'valid_from', CAST(COUNT(*) FILTER (WHERE valid_from IS NULL) AS BIGINT) FROM dim
UNION ALL SELECT 'dim_customers', 'is_current', CAST(0 AS BIGINT)
UNION ALL SELECT 'fact_transactions', 'transaction_id',
       CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) FROM fact
"""

UNRESOLVED_FACTS_BY_CAUSE = f"""
{_FACT_CTES}
SELECT l.source_system,
       CASE WHEN l.customer_id IN (SELECT customer_id FROM dim) THEN 'before_first_version'
            ELSE 'unknown_customer' END AS cause,
       CAST(COUNT(*) AS BIGINT) AS facts
FROM looked_up l WHERE l.customer_sk = -1
GROUP BY 1, 2
"""

POS_DELAY_BANDS_PER_DAY = """
WITH d AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date,
         epoch_us(ingestion_timestamp) - epoch_us("timestamp") AS delay_us
  FROM pos_txn WHERE "timestamp" IS NOT NULL
)
SELECT event_date,
       CASE WHEN delay_us < 0 THEN 'early'
            WHEN delay_us < 2 * 3600000000 THEN 'on_time'
            WHEN delay_us < 24 * 3600000000 THEN 'late'
            WHEN delay_us < 7 * 24 * 3600000000 THEN 'day_late'
            ELSE 'very_late' END AS band,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM d GROUP BY 1, 2
"""

SOURCE_QUALITY_RATES_2025_03_10 = f"""
WITH {_CLEAN_POS}, {_CLEAN_ORDERS},
pos AS (
  SELECT 'POS' AS source,
         (SELECT COUNT(*) FROM pos_txn) AS rows,
         (SELECT COUNT(*) FROM clean_pos) AS clean,
         (SELECT COUNT(DISTINCT transaction_id) FROM clean_pos) AS clean_ids,
         (SELECT MAX(ingestion_timestamp) FROM pos_txn) AS latest
), orders AS (
  SELECT 'ECOMMERCE',
         (SELECT COUNT(*) FROM web_orders),
         (SELECT COUNT(*) FROM clean_orders),
         (SELECT COUNT(DISTINCT order_id) FROM clean_orders),
         (SELECT MAX(ingestion_timestamp) FROM web_orders)
), rates AS (
  SELECT source,
         (rows - clean) / rows AS quarantine_rate,
         (clean - clean_ids) / clean AS duplicate_rate,
         (epoch_us(TIMESTAMPTZ '2025-03-10 00:00:00+00') - epoch_us(latest)) / 3600000000.0 AS freshness_hours
  FROM (SELECT * FROM pos UNION ALL SELECT * FROM orders)
)
SELECT source, CAST(quarantine_rate AS DOUBLE) AS quarantine_rate, CAST(duplicate_rate AS DOUBLE) AS duplicate_rate,
       CAST(freshness_hours AS DOUBLE) AS freshness_hours,
       COALESCE(quarantine_rate >= 0.01 OR duplicate_rate > 0 OR freshness_hours >= 2, FALSE) AS breach
FROM rates
"""

CRM_COLUMNS_ADDED_PER_FILE = r"""
WITH headers AS (
  SELECT file_name,
         string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',') AS cells
  FROM (SELECT DISTINCT file_name, line_no, line FROM csv_lines)
  WHERE line_no = 1 AND starts_with(file_name, 'crm/') AND ends_with(file_name, '.csv')
), cells AS (
  SELECT file_name, UNNEST(cells) AS column_name, UNNEST(range(1, len(cells) + 1)) AS pos FROM headers
), first_seen AS (
  SELECT column_name, arg_min(file_name, (file_name, pos)) AS file_name, MIN((file_name, pos)) AS k
  FROM cells GROUP BY column_name
)
SELECT file_name, column_name, CAST(ROW_NUMBER() OVER (ORDER BY k) AS BIGINT) AS position FROM first_seen
"""

PRODUCT_MONTHLY_RETURN_SHARE = f"""
{_FACT_CTES}, monthly AS (
  SELECT product_id, strftime(date_trunc('month', transaction_date), '%Y-%m-01') AS month,
         CAST(SUM(CASE WHEN total_amount >= 0 AND NOT {_nan('total_amount')} THEN quantity ELSE 0 END) AS BIGINT)
           AS sold_quantity,
         CAST(SUM(CASE WHEN total_amount < 0 THEN quantity ELSE 0 END) AS BIGINT) AS returned_quantity
  FROM fact WHERE transaction_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT product_id, month, sold_quantity, returned_quantity,
       CASE WHEN sold_quantity > 0 THEN ROUND(returned_quantity / sold_quantity, 6) END AS return_rate
FROM monthly
"""

FACT_ROWS_OF_2024_11_30 = f"{_FACT_CTES} SELECT {_FACT_COLUMNS} FROM fact WHERE transaction_date = DATE '2024-11-30'"

TABLE_ROW_COUNTS = f"""
{_FACT_CTES}
SELECT 'stg_pos_transactions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_txn
UNION ALL SELECT 'stg_ecommerce_orders', COUNT(*) FROM web_orders
UNION ALL SELECT 'stg_crm_customers', COUNT(*) FROM crm_exports
UNION ALL SELECT 'stg_erp_inventory', COUNT(*) FROM erp_stock
UNION ALL SELECT 'stg_pos_transactions_clean', COUNT(*) FROM clean_pos
UNION ALL SELECT 'quarantine_pos_transactions', (SELECT COUNT(*) FROM pos_txn) - (SELECT COUNT(*) FROM clean_pos)
UNION ALL SELECT 'stg_ecommerce_orders_clean', COUNT(*) FROM clean_orders
UNION ALL SELECT 'quarantine_ecommerce_orders', (SELECT COUNT(*) FROM web_orders) - (SELECT COUNT(*) FROM clean_orders)
UNION ALL SELECT 'dim_customers', COUNT(*) FROM dim
UNION ALL SELECT 'dim_product', COUNT(*) FROM (SELECT DISTINCT product_id FROM erp_stock)
UNION ALL SELECT 'fact_transactions', COUNT(*) FROM fact
"""

CURRENT_PRODUCT_ATTRIBUTES = f"""
SELECT product_id, product_name, price AS current_price, {_utc('last_updated', 'latest_update')}
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY product_id
    ORDER BY last_updated DESC NULLS LAST, store_id DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
             price DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
  FROM erp_stock
) WHERE rn = 1
"""

REJECTED_ROWS_PER_LOAD_DAY = f"""
WITH judged AS (
  SELECT CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_date, 'POS' AS source,
         CASE WHEN {_POS_RULES} THEN NULL
              WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID'
              WHEN {_BLANK_STORE} THEN 'EMPTY_STORE_ID'
              WHEN amount IS NULL THEN 'INVALID_AMOUNT'
              WHEN quantity IS NULL THEN 'INVALID_QUANTITY'
              WHEN event_type <> 'return' AND amount < 0 THEN 'NEGATIVE_PURCHASE_AMOUNT'
              WHEN quantity <= 0 THEN 'INVALID_QUANTITY_RANGE'
              WHEN "timestamp" IS NULL THEN 'NULL_TIMESTAMP'
              WHEN transaction_date IS NULL THEN 'NULL_TRANSACTION_DATE'
              ELSE 'UNKNOWN_REJECTION' END AS reason
  FROM pos_txn
  UNION ALL
  SELECT CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE), 'ECOMMERCE',
         CASE WHEN {_ORDER_RULES} THEN NULL
              WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID'
              WHEN order_id IS NULL THEN 'NULL_ORDER_ID'
              WHEN total_amount IS NULL THEN 'INVALID_AMOUNT'
              WHEN total_amount < 0 THEN 'NEGATIVE_AMOUNT'
              WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
              WHEN "timestamp" IS NULL THEN 'NULL_TIMESTAMP'
              ELSE 'UNKNOWN_REJECTION' END
  FROM web_orders
), days AS (
  SELECT load_date, source, COUNT(*) AS loaded, COUNT(reason) AS rejected FROM judged GROUP BY load_date, source
)
SELECT load_date, source, reason AS rejection_reason, CAST(COUNT(*) AS BIGINT) AS rejected_rows,
       CAST(ANY_VALUE(loaded) AS BIGINT) AS loaded_rows, COUNT(*) / ANY_VALUE(loaded) AS reject_rate,
       ANY_VALUE(100 * rejected >= loaded) AS over_limit
FROM judged JOIN days USING (load_date, source)
WHERE reason IS NOT NULL
GROUP BY load_date, source, reason
"""

UNEXPLAINED_UNITS_BETWEEN_COUNTS = f"""
WITH {_CLEAN_POS}, sales AS (
  SELECT * FROM clean_pos
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, "timestamp" DESC NULLS LAST, amount DESC NULLS LAST,
             quantity DESC NULLS LAST, unit_price DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, transaction_date DESC NULLS LAST, store_id DESC NULLS LAST,
             event_type DESC NULLS LAST) = 1
), counts AS (
  SELECT * FROM erp_stock
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND quantity IS NOT NULL AND last_updated IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY product_id, store_id, last_updated ORDER BY ingestion_timestamp DESC, quantity DESC) = 1
), periods AS (
  SELECT product_id, store_id, last_updated AS period_start, LEAD(last_updated) OVER w AS period_end,
         quantity AS opening, LEAD(quantity) OVER w AS closing
  FROM counts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY last_updated)
), moved AS (
  SELECT p.*, COALESCE(SUM(CASE WHEN s.event_type IS DISTINCT FROM 'return' THEN s.quantity END), 0) AS sold,
         COALESCE(SUM(CASE WHEN s.event_type = 'return' THEN s.quantity END), 0) AS returned
  FROM periods p
  LEFT JOIN sales s ON s.product_id = p.product_id AND s.store_id = p.store_id
       AND s."timestamp" >= p.period_start AND s."timestamp" < p.period_end
  WHERE p.period_end IS NOT NULL
  GROUP BY ALL
)
SELECT product_id, store_id, {_utc('period_start')}, {_utc('period_end')}, opening AS opening_quantity,
       CAST(sold AS BIGINT) AS units_sold, CAST(returned AS BIGINT) AS units_returned, closing AS closing_quantity,
       CAST(closing - (opening - sold + returned) AS BIGINT) AS unexplained_units
FROM moved
"""

STORE_DAY_BASKETS = f"""
WITH {_CLEAN_POS}, latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY transaction_id
      ORDER BY ingestion_timestamp DESC NULLS LAST, "timestamp" DESC NULLS LAST, amount DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, customer_id DESC NULLS LAST,
               product_id DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM clean_pos
  ) WHERE rn = 1 AND amount >= 0 AND NOT {_nan('amount')}
), per_day AS (
  SELECT store_id, transaction_date, COUNT(*) AS baskets, SUM(quantity) AS items,
         SUM(CAST(amount AS DECIMAL(18,2))) AS value
  FROM latest GROUP BY store_id, transaction_date
)
-- Half-away-from-zero rounding of non-negative quotients in integer arithmetic
-- (DuckDB divides decimals in floating point).
SELECT store_id, transaction_date, CAST(baskets AS BIGINT) AS baskets, CAST(items AS BIGINT) AS items,
       CAST(((2 * CAST(value * 100 AS HUGEINT) + baskets) // (2 * baskets)) / 100.0 AS DOUBLE) AS avg_basket_value,
       CAST(((2 * CAST(items AS HUGEINT) * 10000 + baskets) // (2 * baskets)) / 10000.0 AS DOUBLE)
         AS avg_items_per_basket
FROM per_day
"""
