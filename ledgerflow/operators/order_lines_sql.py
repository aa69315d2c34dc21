"""The canonical order lines and the main reports, stated in DuckDB SQL.

These statements restate the ingestion rules and the reports over views named
after the tables (``store_orders``, ``market_lines``, ``manual_orders``,
``kiosk_orders``), with the headers of the four standard channel layouts. They
are an independent statement of what the Spark jobs return, used by the tests
to check the jobs; DuckDB's regular expressions have no look-around or
back-references, so the same rules are written differently here.
"""

from __future__ import annotations

from ledgerflow.functions.text import MISSING_TOKENS, WHITE_SPACE

_WS = "'" + WHITE_SPACE + "'"
_MISSING = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_TIME = r"([ T]((0?[1-9]|1[0-2]):[0-5][0-9](:[0-5][0-9])? ?[AaPp][Mm]|([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?))?"
_YEAR_FIRST = rf"([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}){_TIME}"
_YEAR_LAST = rf"[0-9]{{1,2}}(/[0-9]{{1,2}}/[0-9]{{4}}|-[0-9]{{1,2}}-([0-9]{{4}}|[0-9]{{2}})){_TIME}"
_MONTH_NAME = rf"[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}{_TIME}"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_FIELD = r"""("(?:[^"]|"")*"|[^,"]*)(?:,|$)"""


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_MISSING}))"


def _repair(c: str) -> str:
    """Delete commas with a digit before and exactly three digits (then a non-word character) after."""
    parts = f"string_split({c}, ',')"
    return (f"array_to_string(list_transform({parts}, lambda p, i: CASE WHEN i = 1 THEN p "
            f"WHEN regexp_matches({parts}[i - 1], '[0-9]$') AND regexp_matches(p, '^[0-9]{{3}}([^0-9A-Za-z_]|$)') "
            f"THEN p ELSE ',' || p END), '')")


def _number(c: str) -> str:
    text = f"{_repair(f'trim({c}, {_WS})')}"
    value = (f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({text}, "
             rf"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast({text} AS DOUBLE) END")
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def _date(c: str) -> str:
    t = f"trim({c}, {_WS})"
    n = f"regexp_extract_all({t}, '[0-9]+')"

    def num(i: int) -> str:
        return f"try_cast({n}[{i}] AS INTEGER)"

    year_last = f"(CASE WHEN length({n}[3]) = 2 THEN {num(3)} + 2000 ELSE {num(3)} END)"
    month = f"list_position({_MONTHS}, lower(regexp_extract({t}, '[A-Za-z]{{3}}')))"
    return (f"(CASE WHEN regexp_full_match({t}, '{_YEAR_FIRST}') THEN try(make_date({num(1)}, {num(2)}, {num(3)})) "
            f"WHEN regexp_full_match({t}, '{_YEAR_LAST}') THEN coalesce(try(make_date({year_last}, {num(1)}, {num(2)})), "
            f"try(make_date({year_last}, {num(2)}, {num(1)}))) "
            f"WHEN regexp_full_match({t}, '{_MONTH_NAME}') THEN try(make_date({num(2)}, {month}, {num(1)})) END)")


def _canonical(source: str, table: str, order_id: str | None, product: str, price: str,
               quantity: str | None, date: str, where: str = "TRUE") -> str:
    oid = f"CASE WHEN NOT {_missing(order_id)} THEN {order_id} END" if order_id else "CAST(NULL AS VARCHAR)"
    qty = f"coalesce({_number(quantity)}, 1.0)" if quantity else "1.0"
    return f"""
SELECT order_id, product, price, source, quantity, event_time, price * quantity AS revenue
FROM (
  SELECT {oid} AS order_id,
         CASE WHEN {_missing(product)} THEN 'nan' ELSE trim(lower({product}), {_WS}) END AS product,
         {_number(price)} AS price, '{source}' AS source, {qty} AS quantity, {_date(date)} AS event_time
  FROM {table} WHERE {where}
) WHERE price IS NOT NULL AND event_time IS NOT NULL"""


STORE_ORDER_LINES_SQL = _canonical("store", "store_orders", "order_id", "product_name", "unit_price",
                                   "quantity", "created_at")
MANUAL_ORDER_LINES_SQL = _canonical("manual", "manual_orders", "order_no", "product", "price", "units", "date")
KIOSK_ORDER_LINES_SQL = _canonical("kiosk", "kiosk_orders", None, "Item", "Cost", None, "Date")


def _field(i: int) -> str:
    f = f"fields[{i}]"
    value = f"""(CASE WHEN regexp_full_match({f}, '"(.*)"') THEN replace(substr({f}, 2, length({f}) - 2), '""', '"') ELSE {f} END)"""
    return f"(CASE WHEN {value} = '' THEN NULL ELSE {value} END)"


# Marketplace lines: header and blank lines skipped, repaired when over six fields, overlong lines left out.
MARKET_ORDER_LINES_SQL = f"""
WITH data AS (
  SELECT line FROM market_lines
  WHERE line_no <> 1 AND line IS NOT NULL AND trim(line, {_WS}) <> ''
), counted AS (
  SELECT line, len(regexp_extract_all(line, '{_FIELD}', 1)) - CASE WHEN ends_with(line, ',') THEN 0 ELSE 1 END AS n
  FROM data
), repaired AS (
  SELECT CASE WHEN n > 6 THEN {_repair('line')} ELSE line END AS text FROM counted
), split AS (
  SELECT CASE WHEN ends_with(text, ',') THEN regexp_extract_all(text, '{_FIELD}', 1)
              ELSE list_slice(regexp_extract_all(text, '{_FIELD}', 1), 1,
                              len(regexp_extract_all(text, '{_FIELD}', 1)) - 1) END AS fields
  FROM repaired
), fields AS (
  SELECT {_field(1)} AS f_id, {_field(2)} AS f_item, {_field(3)} AS f_cost, {_field(4)} AS f_qty,
         {_field(5)} AS f_ts
  FROM split WHERE len(fields) <= 6
)
{_canonical("market", "fields", "f_id", "f_item", "f_cost", "f_qty", "f_ts")}"""

# All channels, UNION ALL: repeated rows stay.
ORDER_LINES_SQL = "\nUNION ALL\n".join(
    f"({q})" for q in (STORE_ORDER_LINES_SQL, MARKET_ORDER_LINES_SQL, MANUAL_ORDER_LINES_SQL, KIOSK_ORDER_LINES_SQL))


def _over_lines(select: str) -> str:
    return f"WITH order_lines AS ({ORDER_LINES_SQL})\n{select}"


WEEKLY_SUMMARY_SQL = _over_lines("""
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start,
       CAST(date_trunc('week', event_time) AS DATE) + 6 AS week_end,
       count(order_id) AS total_orders, sum(revenue) AS total_revenue, sum(quantity) AS total_quantity
FROM order_lines GROUP BY 1, 2 ORDER BY week_start""")

DAILY_TOTALS_SQL = _over_lines("""
SELECT event_time AS date, count(order_id) AS daily_orders, sum(revenue) AS daily_revenue,
       sum(quantity) AS daily_quantity
FROM order_lines GROUP BY event_time ORDER BY date""")

DAILY_SUMMARY_SQL = _over_lines("""
SELECT event_time, sum(revenue) AS total_revenue, sum(quantity) AS total_quantity,
       count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY event_time ORDER BY event_time DESC""")

ORDERS_PER_DAY_SQL = _over_lines("""
SELECT event_time, count(order_id) AS no_of_orders
FROM order_lines GROUP BY event_time ORDER BY no_of_orders DESC, event_time""")

PRODUCT_SUMMARY_SQL = _over_lines("""
SELECT product, sum(revenue) AS total_revenue, sum(quantity) AS total_quantity,
       count(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY product ORDER BY total_revenue DESC, product""")

REVENUE_PER_PRODUCT_SQL = _over_lines("""
SELECT product, sum(revenue) AS product_revenue
FROM order_lines GROUP BY product ORDER BY product_revenue DESC, product""")

QUANTITY_PER_PRODUCT_SQL = _over_lines("""
SELECT product, sum(quantity) AS quantity
FROM order_lines GROUP BY product ORDER BY quantity DESC, product""")
