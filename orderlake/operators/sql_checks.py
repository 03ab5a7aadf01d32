"""Independent SQL statements of what the batch order-line queries return.

Each constant is plain SQL over a view named ``order_lines`` (the raw export
table) and is written for DuckDB, so a second engine can check the Spark
plans. They restate the rules; they are not used by the jobs themselves.
"""

from orderlake.schema import ORDER_COLUMNS

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _trim(c: str) -> str:
    return f"NULLIF(trim(\"{c}\", {_WS}), '')"


def _dec(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN CAST(trim({expr}) AS DOUBLE) "
        f"WHEN regexp_full_match(trim({expr}), '[+-]?[nN][aA][nN]') THEN CAST('NaN' AS DOUBLE) END)"
    )


# Integer text only: DuckDB itself would also accept exponents such as 1e2.
_QTY_TEXT = (
    "regexp_replace(replace(OrderQuantity, 'Nan', '1'), "
    "'^\\s*([+-]?)(\\d*)\\.\\d*\\s*$', '\\10\\2')"
)
_LENIENT_QTY = (
    f"(CASE WHEN regexp_full_match({_QTY_TEXT}, '\\s*[+-]?\\d+\\s*') "
    f"THEN TRY_CAST({_QTY_TEXT} AS INTEGER) END)"
)

# The cleansed and curated layers as CTEs, followed by a final SELECT.
CURATED_CTES = (
    "WITH trimmed AS (SELECT DISTINCT "
    + ", ".join(f"{_trim(c)} AS \"{c}\"" for c in ORDER_COLUMNS)
    + " FROM order_lines), "
    "fixed AS (SELECT * REPLACE (replace(ProductName, ',', '-') AS ProductName, "
    + _LENIENT_QTY
    + " AS OrderQuantity) FROM trimmed), "
    "cleansed AS (SELECT * REPLACE (OrderQuantity * "
    + _dec("UnitPrice")
    + " AS SalesAmount) FROM fixed), "
    "curated AS (SELECT *, SalesAmount - "
    + _dec("TaxAmount")
    + " - "
    + _dec("Freight")
    + " - "
    + _dec("DiscountAmount")
    + " AS salesamt_pstded FROM cleansed) "
)

CLEANSED_LAYER_SQL = CURATED_CTES + "SELECT * FROM cleansed"

CURATED_LAYER_SQL = CURATED_CTES + "SELECT * FROM curated"

TOP_PRODUCTS_SQL = CURATED_CTES + (
    "SELECT ProductName, "
    "CAST(sum(TRY_CAST(salesamt_pstded AS DECIMAL(28,6))) AS DOUBLE) AS salesamt_pstded, "
    "CAST(sum(TRY_CAST(SalesAmount AS DECIMAL(28,6))) AS DOUBLE) AS SalesAmount "
    "FROM curated GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10"
)

TOP_PRODUCT_CATEGORIES_SQL = CURATED_CTES + (
    "SELECT ProductName, Category, "
    "CAST(sum(TRY_CAST(salesamt_pstded AS DECIMAL(28,6))) AS DOUBLE) AS salesamt_pstded "
    "FROM curated GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST LIMIT 10"
)

# Date readings and NULL/NaN-skipping sums used by the report statements.
_ORDER_DAY = (
    "(CASE WHEN regexp_full_match(Orderdate, '\\d{1,2}/\\d{1,2}/\\d{4}') "
    "THEN CAST(TRY_STRPTIME(Orderdate, '%m/%d/%Y') AS DATE) END)"
)


def _hyphen_day(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') "
        f"THEN CAST(TRY_STRPTIME({c}, '%m-%d-%Y') AS DATE) END)"
    )


def _nsum(expr: str) -> str:
    return f"sum(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


_DAYS = (
    f"days AS (SELECT *, {_ORDER_DAY} AS order_day, {_hyphen_day('Duedate')} AS due_day, "
    f"{_hyphen_day('Shipdate')} AS ship_day FROM curated) "
)

DEDUCTIONS_BY_CATEGORY_SQL = CURATED_CTES + (
    ", agg AS (SELECT Category, "
    + _nsum("SalesAmount") + " AS gross, "
    + _nsum(_dec("TaxAmount")) + " AS tax, "
    + _nsum(_dec("Freight")) + " AS freight, "
    + _nsum(_dec("DiscountAmount")) + " AS discount, "
    + _nsum("salesamt_pstded") + " AS net FROM curated GROUP BY Category) "
    "SELECT *, CASE WHEN gross <> 0 THEN tax / gross END AS tax_rate, "
    "CASE WHEN gross <> 0 THEN freight / gross END AS freight_rate, "
    "CASE WHEN gross <> 0 THEN discount / gross END AS discount_rate FROM agg"
)

RETURNS_BY_PRODUCT_SQL = CURATED_CTES + (
    "SELECT ProductName, count(*) AS return_lines, sum(-CAST(OrderQuantity AS BIGINT)) AS returned_units, "
    + _nsum("SalesAmount") + " AS returned_gross FROM curated WHERE OrderQuantity < 0 GROUP BY ProductName"
)

TOP_PRODUCTS_BY_QUANTITY_SQL = CURATED_CTES + (
    "SELECT ProductName, sum(CAST(OrderQuantity AS BIGINT)) AS units, count(*) AS lines FROM curated "
    "GROUP BY 1 ORDER BY units DESC NULLS LAST, ProductName NULLS LAST LIMIT 10"
)

PRODUCT_PRICE_HISTORY_SQL = CURATED_CTES + (
    ", p AS (SELECT ProductName, " + _dec("UnitPrice") + " AS unit_price, " + _ORDER_DAY + " AS d FROM curated) "
    "SELECT ProductName, unit_price, min(d) AS first_day, max(d) AS last_day, count(*) AS lines FROM p "
    "WHERE ProductName IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price) GROUP BY 1, 2"
)

PRODUCT_FIRST_LAST_ORDER_SQL = CURATED_CTES + (
    "SELECT ProductName, min(" + _ORDER_DAY + ") AS first_day, max(" + _ORDER_DAY + ") AS last_day, "
    "count(DISTINCT OrderNumber) AS orders, count(*) AS lines FROM curated GROUP BY 1"
)

MONTHLY_ACTIVE_PRODUCTS_SQL = CURATED_CTES + (
    ", r AS (SELECT DISTINCT ProductName, date_trunc('month', " + _ORDER_DAY + ")::DATE AS month FROM curated), "
    "k AS (SELECT * FROM r WHERE ProductName IS NOT NULL AND month IS NOT NULL), "
    "f AS (SELECT ProductName, min(month) AS month FROM k GROUP BY 1) "
    "SELECT k.month, count(*) AS products, "
    "(SELECT count(*) FROM f WHERE f.month = k.month) AS new_products FROM k GROUP BY k.month"
)

CATEGORY_PRODUCT_ROLLUP_SQL = CURATED_CTES + (
    "SELECT CASE grouping(Category, ProductName) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level, "
    "Category, ProductName, count(*) AS lines, " + _nsum("salesamt_pstded") + " AS net "
    "FROM curated GROUP BY ROLLUP (Category, ProductName)"
)

CATEGORY_YEAR_CUBE_SQL = CURATED_CTES + (
    ", y AS (SELECT Category, year(" + _ORDER_DAY + ") AS year, salesamt_pstded FROM curated) "
    "SELECT grouping(Category, year)::INTEGER AS gid, Category, year::INTEGER AS year, count(*) AS lines, "
    + _nsum("salesamt_pstded") + " AS net FROM y WHERE year IS NOT NULL GROUP BY CUBE (Category, year)"
)

CATEGORY_YEAR_PIVOT_SQL = CURATED_CTES + (
    ", y AS (SELECT Category, year(" + _ORDER_DAY + ") AS year, salesamt_pstded AS n FROM curated) "
    "SELECT Category, "
    + ", ".join(
        f"sum(CASE WHEN year = {y} AND NOT isnan(n) THEN n END) AS net_{y}" for y in range(2019, 2024)
    )
    + " FROM y WHERE year IS NOT NULL GROUP BY Category"
)

SHIP_DELAY_STATS_SQL = CURATED_CTES + ", " + _DAYS + (
    "SELECT Category, count(*) FILTER (WHERE ship_day IS NOT NULL AND order_day IS NOT NULL) AS shipped, "
    "avg(ship_day - order_day) AS avg_days, max(ship_day - order_day)::INTEGER AS max_days, "
    "count(*) FILTER (WHERE ship_day > due_day) AS late, "
    "count(*) FILTER (WHERE ship_day > due_day) / NULLIF(count(*) FILTER "
    "(WHERE ship_day IS NOT NULL AND due_day IS NOT NULL), 0) AS late_share FROM days GROUP BY Category"
)

LATE_SHIPMENTS_SQL = CURATED_CTES + ", " + _DAYS + (
    "SELECT OrderNumber, ProductName, Category, order_day, due_day, ship_day, "
    "(ship_day - due_day)::INTEGER AS days_late FROM days WHERE ship_day > due_day"
)

UNSHIPPED_LINES_SQL = CURATED_CTES + (
    "SELECT Category, count(*) FILTER (WHERE Shipdate IS NULL) AS unshipped, "
    "count(*) FILTER (WHERE Shipdate IS NOT NULL AND " + _hyphen_day("Shipdate") + " IS NULL) AS bad_ship_date, "
    "coalesce(sum(CASE WHEN Shipdate IS NULL AND NOT isnan(SalesAmount) THEN SalesAmount END), 0) "
    "AS unshipped_gross FROM curated GROUP BY Category"
)

NEGATIVE_NET_LINES_SQL = CURATED_CTES + (
    "SELECT * FROM curated WHERE salesamt_pstded < 0 AND NOT isnan(salesamt_pstded)"
)

_ORDER_TOTALS = (
    "totals AS (SELECT OrderNumber, count(*) AS lines, coalesce(sum(CAST(OrderQuantity AS BIGINT)), 0) AS quantity, "
    + _nsum("SalesAmount") + " AS gross, " + _nsum("salesamt_pstded") + " AS net, "
    "count(DISTINCT ProductName) AS products, min(" + _ORDER_DAY + ") AS order_day FROM curated GROUP BY 1) "
)

ORDER_TOTALS_SQL = CURATED_CTES + ", " + _ORDER_TOTALS + "SELECT * FROM totals"

ORDER_SIZE_HISTOGRAM_SQL = CURATED_CTES + ", " + _ORDER_TOTALS + (
    "SELECT lines, count(*) AS orders, " + _nsum("net") + " AS net FROM totals "
    "WHERE OrderNumber IS NOT NULL GROUP BY lines"
)

_MONTHLY = (
    "monthly AS (SELECT Category, date_trunc('month', " + _ORDER_DAY + ")::DATE AS month, count(*) AS lines, "
    "coalesce(sum(CAST(OrderQuantity AS BIGINT)), 0) AS quantity, "
    + _nsum("SalesAmount") + " AS gross, " + _nsum("salesamt_pstded") + " AS net FROM curated GROUP BY 1, 2) "
)

NET_SALES_BY_CATEGORY_MONTH_SQL = CURATED_CTES + ", " + _MONTHLY + "SELECT * FROM monthly"

DAILY_NET_SALES_SQL = CURATED_CTES + (
    ", d AS (SELECT *, " + _ORDER_DAY + " AS order_day FROM curated) "
    "SELECT order_day, count(*) AS lines, count(DISTINCT OrderNumber) AS orders, "
    + _nsum("SalesAmount") + " AS gross, " + _nsum("salesamt_pstded") + " AS net "
    "FROM d WHERE order_day IS NOT NULL GROUP BY 1"
)

RUNNING_NET_SALES_BY_MONTH_SQL = CURATED_CTES + ", " + _MONTHLY + (
    "SELECT Category, month, net, "
    "sum(net) OVER (PARTITION BY Category ORDER BY month ROWS UNBOUNDED PRECEDING) AS running_net, "
    "sum(net) OVER (PARTITION BY Category, year(month) ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_net "
    "FROM monthly WHERE month IS NOT NULL"
)

YOY_CATEGORY_GROWTH_SQL = CURATED_CTES + (
    ", y AS (SELECT Category, year(" + _ORDER_DAY + ")::INTEGER AS year, "
    + _nsum("salesamt_pstded") + " AS net FROM curated WHERE " + _ORDER_DAY + " IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.Category, a.year, a.net, b.net AS prior_net, "
    "CASE WHEN b.net <> 0 THEN (a.net - b.net) / abs(b.net) END AS growth "
    "FROM y a LEFT JOIN y b ON a.Category IS NOT DISTINCT FROM b.Category AND b.year = a.year - 1"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = CURATED_CTES + (
    ", g AS (SELECT Category, ProductName, " + _nsum("salesamt_pstded") + " AS net FROM curated GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY Category ORDER BY net DESC NULLS LAST, "
    "ProductName ASC NULLS LAST)::INTEGER AS rank FROM g) "
    "SELECT Category, rank, ProductName, net FROM r WHERE rank <= 3"
)

PRODUCT_SALES_SHARE_SQL = CURATED_CTES + (
    ", t AS (SELECT " + _nsum("salesamt_pstded") + " AS total FROM curated), "
    "g AS (SELECT ProductName, count(*) AS lines, " + _nsum("salesamt_pstded") + " AS net FROM curated GROUP BY 1) "
    "SELECT ProductName, lines, net, CASE WHEN total <> 0 THEN net / total END AS share FROM g, t"
)

PARETO_PRODUCT_CLASSES_SQL = CURATED_CTES + (
    ", g AS (SELECT ProductName, " + _nsum("salesamt_pstded") + " AS net FROM curated GROUP BY 1), "
    "p AS (SELECT * FROM g WHERE net > 0), "
    "c AS (SELECT *, sum(net) OVER (ORDER BY net DESC, ProductName ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS cum, "
    "sum(net) OVER () AS total FROM p) "
    "SELECT ProductName, net, cum / total AS cumulative_share, "
    "CASE WHEN (cum - net) / total < 0.80 THEN 'A' WHEN (cum - net) / total < 0.95 THEN 'B' ELSE 'C' END AS class "
    "FROM c"
)


def _tr(c: str) -> str:
    return f"trim(\"{c}\", {_WS})"


def _form(c: str) -> str:
    t = _tr(c)
    if c == "OrderNumber":
        return f"regexp_full_match({t}, 'SO\\d+')"
    if c == "Category":
        return f"{t} IN ('Clothing', 'Accessories', 'Bikes', 'Components')"
    if c == "ProductName":
        return "true"
    if c == "Orderdate":
        return (
            f"(regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"AND TRY_STRPTIME({t}, '%m/%d/%Y') IS NOT NULL)"
        )
    if c in ("Duedate", "Shipdate"):
        return (
            f"(regexp_full_match({t}, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') "
            f"AND TRY_STRPTIME({t}, '%m-%d-%Y') IS NOT NULL)"
        )
    if c == "OrderQuantity":
        return f"(regexp_full_match({t}, '-?\\d+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"
    return f"regexp_full_match({t}, '-?\\d+(\\.\\d+)?')"


def _missing(c: str) -> str:
    return f"(\"{c}\" IS NULL OR {_tr(c)} = '')"


def _malformed(c: str) -> str:
    return f"(\"{c}\" IS NOT NULL AND {_tr(c)} <> '' AND NOT {_form(c)})"


ORDER_LINE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_missing(c)}) AS null_count, "
    f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND {_tr(c)} <> \"{c}\") AS padded_count, "
    f"count(*) FILTER (WHERE {_malformed(c)}) AS malformed_count FROM order_lines"
    for c in ORDER_COLUMNS
)

_REQUIRED = ("OrderNumber", "ProductName", "Orderdate", "OrderQuantity", "UnitPrice")

QUARANTINE_BAD_ORDER_LINES_SQL = (
    "SELECT *, CASE "
    + " ".join(
        f"WHEN {(_missing(c) + ' OR ') if c in _REQUIRED else ''}{_malformed(c)} THEN '{c}'" for c in ORDER_COLUMNS
    )
    + " END AS bad_column FROM order_lines"
)

DUPLICATE_LINE_GROUPS_SQL = (
    "SELECT *, count(*) AS copies FROM (SELECT "
    + ", ".join(f"{_trim(c)} AS \"{c}\"" for c in ORDER_COLUMNS)
    + " FROM order_lines) GROUP BY ALL HAVING count(*) >= 2"
)

PRODUCT_NAME_VARIANTS_SQL = (
    f"SELECT replace({_tr('ProductName')}, ',', '-') AS ProductName, count(DISTINCT ProductName) AS spellings, "
    f"count(*) AS lines FROM order_lines WHERE {_trim('ProductName')} IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT ProductName) >= 2"
)

CATEGORY_CONFLICTS_SQL = CURATED_CTES + (
    "SELECT ProductName, list_sort(list(DISTINCT Category)) AS categories, count(*) AS lines FROM cleansed "
    "WHERE ProductName IS NOT NULL AND Category IS NOT NULL GROUP BY 1 HAVING count(DISTINCT Category) >= 2"
)

_PARSED = (
    "(CASE WHEN regexp_full_match(substr({t}, 3), '[+-]?\\d+') THEN TRY_CAST(substr({t}, 3) AS BIGINT) END)"
)

ORDER_NUMBER_AUDIT_SQL = (
    f"WITH t AS (SELECT {_trim('OrderNumber')} AS order_number FROM order_lines) "
    "SELECT order_number, count(*) AS lines, " + _PARSED.format(t="order_number") + " AS parsed FROM t "
    "WHERE order_number IS NULL OR NOT regexp_full_match(order_number, 'SO\\d+') GROUP BY 1"
)

STALE_SALES_AMOUNT_AUDIT_SQL = (
    "WITH t AS (SELECT " + ", ".join(f"{_trim(c)} AS \"{c}\"" for c in ORDER_COLUMNS) + " FROM order_lines), "
    "v AS (SELECT Category, " + _LENIENT_QTY + " AS q, "
    "(CASE WHEN NOT isnan(" + _dec("UnitPrice") + ") THEN " + _dec("UnitPrice") + " END) AS p, "
    "(CASE WHEN NOT isnan(" + _dec("SalesAmount") + ") THEN " + _dec("SalesAmount") + " END) AS e FROM t), "
    "d AS (SELECT Category, q IS NOT NULL AND p IS NOT NULL AND e IS NOT NULL AS cmp, e - q * p AS diff FROM v) "
    "SELECT Category, count(*) FILTER (WHERE cmp) AS compared, "
    "count(*) FILTER (WHERE cmp AND abs(diff) > 0.005) AS stale, "
    "coalesce(sum(diff) FILTER (WHERE cmp AND abs(diff) > 0.005), 0) AS stale_difference FROM d GROUP BY Category"
)


def _expansion_sql(generations: int, with_source: bool = False) -> str:
    gens = ", ".join(
        f"({g}, {g * (g + 1) // 2}, {g * (g + 1) * (2 * g + 1) // 6})" for g in range(generations + 1)
    )
    t = _tr("OrderNumber")
    src = _PARSED.format(t=t)
    price = _dec("UnitPrice")
    return (
        "SELECT generation::INTEGER AS generation, 'SO' || (" + src + " + 1000 * t) AS OrderNumber, "
        "ProductName, Category, "
        f"{_ORDER_DAY.replace('Orderdate', _tr('Orderdate'))} + t AS Orderdate, "
        f"{_hyphen_day(_tr('Duedate'))} + t AS Duedate, "
        f"{_hyphen_day(_tr('Shipdate'))} + q AS Shipdate, OrderQuantity, "
        f"(CASE WHEN NOT isnan({price}) THEN {price} END) + 500 * t AS UnitPrice, "
        "SalesAmount, DiscountAmount, TaxAmount, Freight"
        + (f", {src} AS source_number" if with_source else "")
        + f" FROM order_lines CROSS JOIN (VALUES {gens}) g(generation, t, q)"
    )


EXPAND_ORDERS_SQL = (
    "SELECT generation, OrderNumber, ProductName, Category, Orderdate, Duedate, Shipdate, OrderQuantity, "
    "UnitPrice, SalesAmount, DiscountAmount, TaxAmount, Freight FROM (" + _expansion_sql(2) + ")"
)

EXPAND_ORDERS_N_GENERATIONS_SQL = (
    "SELECT generation, OrderNumber, ProductName, Category, Orderdate, Duedate, Shipdate, OrderQuantity, "
    "UnitPrice, SalesAmount, DiscountAmount, TaxAmount, Freight FROM (" + _expansion_sql(5) + ")"
)

EXPANSION_ORDER_COLLISIONS_SQL = (
    "SELECT OrderNumber, count(DISTINCT (generation, source_number)) AS n_sources, count(*) AS n_lines, "
    "min(generation) AS min_generation, max(generation) AS max_generation FROM ("
    + _expansion_sql(2, True)
    + ") WHERE OrderNumber IS NOT NULL GROUP BY 1 HAVING count(DISTINCT (generation, source_number)) >= 2"
)

_BASKETS = (
    "items AS (SELECT DISTINCT OrderNumber, ProductName FROM curated "
    "WHERE OrderNumber IS NOT NULL AND ProductName IS NOT NULL) "
)

PRODUCT_PAIRS_IN_ORDERS_SQL = CURATED_CTES + ", " + _BASKETS + (
    "SELECT a.ProductName AS product_a, b.ProductName AS product_b, count(*) AS orders "
    "FROM items a JOIN items b ON a.OrderNumber = b.OrderNumber AND a.ProductName < b.ProductName "
    "GROUP BY 1, 2 HAVING count(*) >= 2"
)

APPROX_HEAVY_HITTER_PRODUCTS_SQL = CURATED_CTES + (
    "SELECT ProductName, count(*) AS lines_estimate FROM curated GROUP BY 1 "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM curated)"
)

DAILY_NET_ANOMALIES_SQL = CURATED_CTES + (
    ", d AS (SELECT " + _ORDER_DAY + " AS order_day, " + _nsum("salesamt_pstded") + " AS net FROM curated "
    "WHERE " + _ORDER_DAY + " IS NOT NULL GROUP BY 1), "
    "s AS (SELECT order_day, net, "
    "count(*) OVER w AS days, avg(net) OVER w AS mean, stddev_pop(net) OVER w AS std FROM d WHERE net IS NOT NULL "
    "WINDOW w AS (ORDER BY order_day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)) "
    "SELECT order_day, net, mean, std, (net - mean) / std AS z FROM s "
    "WHERE days >= 7 AND std <> 0 AND abs((net - mean) / std) > 3"
)


def _day_first(c: str, month: str) -> str:
    t = _tr(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/{month}/\\d{{4}}') "
        f"THEN CAST(TRY_STRPTIME({t}, '%d/%m/%Y') AS DATE) END)"
    )


PARSE_DATES_DAY_FIRST_SQL = (
    "SELECT OrderNumber, ProductName, Category, "
    + _day_first("Orderdate", "\\d{2}") + " AS Orderdate, "
    + _day_first("Duedate", "\\d{2}") + " AS Duedate, "
    + _day_first("Shipdate", "\\d{1,2}") + " AS Shipdate, "
    "OrderQuantity, UnitPrice, SalesAmount, DiscountAmount, TaxAmount, Freight FROM order_lines"
)
