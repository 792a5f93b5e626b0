"""Reference SQL (DuckDB dialect) for the jobs in :mod:`dropwise.jobs`.

Each constant computes, from the delivered tables registered as views under
their own names, what the job of the same name returns.  The SQL is a
separate, single-machine statement of the same rules, used by the tests to
check the Spark jobs.  Shared steps are written once as CTE text and
composed.
"""

from __future__ import annotations

from dropwise.functions.text import MISSING_TOKENS
from dropwise.sources.feeds import FEEDS, FeedSpec
from dropwise.sources.manifest import DROP_MANIFEST_SQL

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TS = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?)?\s*$"
_EMAIL = r"[a-z0-9]+[._]?[a-z0-9]+@[\p{L}\p{Nd}_]+\.[\p{L}\p{Nd}_]{2,3}"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS}))"


def _present(c: str) -> str:
    return f"CASE WHEN NOT {_missing(c)} THEN {c} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _negative(c: str) -> str:
    t = _trim(c)
    return f"coalesce(regexp_full_match({t}, '{_NUMBER}') AND TRY_CAST({t} AS DOUBLE) < 0, false)"


def _decimal(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(30,10)) END"


def _money(c: str, cents: bool) -> str:
    v = _decimal(c)
    if cents:
        v = f"({v}) * 0.01"
    return f"CAST(round({v}, 4) AS DECIMAL(18,4))"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_TS}') THEN TRY_CAST("
            f"regexp_extract({c}, '{_TS}', 1) || ' ' || "
            f"coalesce(nullif(regexp_extract({c}, '{_TS}', 2), ''), '00:00:00') || '.' || "
            f"rpad(substr(regexp_extract({c}, '{_TS}', 3), 1, 6), 6, '0') AS TIMESTAMP) END")


def _epoch_local(c: str) -> str:
    d = _decimal(c)
    secs = f"CAST(trunc({d}) AS BIGINT)"
    return (f"CASE WHEN abs({secs}) <= 253402300799 THEN "
            f"timezone('Europe/Berlin', to_timestamp({secs})) END")


def _fails(rule, spec: FeedSpec) -> str:
    if rule.kind == "missing":
        return "(" + " OR ".join(_missing(c) for c in rule.columns) + ")"
    c = rule.columns[0]
    if rule.kind == "letters":
        return f"NOT coalesce(regexp_full_match({c}, '\\p{{L}}+'), false)"
    if rule.kind == "digits":
        return f"NOT coalesce(regexp_full_match({c}, '\\p{{Nd}}+'), false)"
    if rule.kind == "email":
        return f"NOT coalesce(regexp_full_match({c}, '{_EMAIL}'), false)"
    if rule.kind == "negative":
        return _negative(c)
    raise ValueError(rule.kind)


def _checked_ctes(spec: FeedSpec) -> str:
    f = spec.feed
    cols = ", ".join(spec.columns)
    fcols = ", ".join(f"t.{c}" for c in spec.columns)
    row_rules = [r for r in spec.rules if r.kind != "unique"]
    uniq = [r for r in spec.rules if r.kind == "unique"]
    first = "CASE " + " ".join(f"WHEN {_fails(r, spec)} THEN '{r.name}'" for r in row_rules) + " END"
    parts = [
        f"{f}_batch AS (SELECT DISTINCT m.drop_folder, t.file_name, t.line_no, {fcols} "
        f"FROM {spec.table} t JOIN manifest m ON t.file_name = m.file_name "
        f"WHERE m.accepted AND m.feed = '{f}')",
        f"{f}_r0 AS (SELECT *, {first} AS rr FROM {f}_batch)",
    ]
    for i, r in enumerate(uniq, start=1):
        key = ", ".join(r.columns or spec.columns)
        parts.append(
            f"{f}_r{i} AS (SELECT * REPLACE (CASE WHEN rr IS NULL AND "
            f"sum(CASE WHEN rr IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY drop_folder, {key}) > 1 "
            f"THEN '{r.name}' ELSE rr END AS rr) FROM {f}_r{i - 1})")
    parts.append(
        f"{f}_checked AS (SELECT *, rr AS reject_rule, coalesce(rr IS NULL AND drop_folder = "
        f"min(CASE WHEN rr IS NULL THEN drop_folder END) OVER (PARTITION BY {cols}), false) AS loaded "
        f"FROM {f}_r{len(uniq)})")
    parts.append(f"{f}_loaded AS (SELECT * FROM {f}_checked WHERE loaded)")
    return ",\n".join(parts)


# Manifest, run log and the four checks, as CTEs every statement starts from.
CHECKS_CTES = (
    "WITH manifest AS (" + DROP_MANIFEST_SQL + "),\n"
    "run_log AS (SELECT m.drop_folder, row_number() OVER (ORDER BY m.drop_folder)::BIGINT AS run_no, "
    "max(d.received_at) AS run_ts FROM drop_files d JOIN (SELECT DISTINCT drop_folder FROM manifest "
    "WHERE accepted) m USING (drop_folder) GROUP BY m.drop_folder),\n"
    + ",\n".join(_checked_ctes(spec) for spec in FEEDS)
)

QA_LOGINS_SQL = CHECKS_CTES + "\nSELECT drop_folder, file_name, line_no, reject_rule, loaded FROM logins_checked"
QA_REGISTRATIONS_SQL = CHECKS_CTES + "\nSELECT drop_folder, file_name, line_no, reject_rule, loaded FROM registrations_checked"
QA_INSTANT_GAMES_SQL = CHECKS_CTES + "\nSELECT drop_folder, file_name, line_no, reject_rule, loaded FROM instant_games_checked"
QA_LOTTERY_SQL = CHECKS_CTES + "\nSELECT drop_folder, file_name, line_no, reject_rule, loaded FROM lottery_checked"

ALL_CHECKED = " UNION ALL ".join(
    f"SELECT drop_folder, file_name, line_no, '{s.feed}' AS feed, reject_rule, loaded FROM {s.feed}_checked"
    for s in FEEDS)

QUALITY_METRICS_SQL = CHECKS_CTES + f"""
SELECT drop_folder, feed, coalesce(reject_rule, CASE WHEN loaded THEN 'loaded' ELSE 'already_loaded' END) AS outcome,
       count(*)::BIGINT AS rows
FROM ({ALL_CHECKED}) GROUP BY ALL"""

RUN_LOG_SQL = CHECKS_CTES + "\nSELECT drop_folder, run_no, run_ts FROM run_log"

CHANGED_SINCE_SQL = CHECKS_CTES + f"""
, marker AS (SELECT run_ts AS m FROM run_log ORDER BY drop_folder DESC LIMIT 1 OFFSET 2)
SELECT c.feed, c.file_name, c.line_no, r.run_ts AS audittime
FROM ({ALL_CHECKED}) c JOIN run_log r USING (drop_folder)
WHERE c.loaded AND r.run_ts >= (SELECT m FROM marker)"""

RESENT_FILE_REPORT_SQL = CHECKS_CTES + f"""
SELECT file_name, feed, count(*)::BIGINT AS rows,
       sum(CASE WHEN loaded THEN 1 ELSE 0 END)::BIGINT AS loaded,
       sum(CASE WHEN reject_rule IS NULL AND NOT loaded THEN 1 ELSE 0 END)::BIGINT AS already_loaded,
       sum(CASE WHEN reject_rule IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS quarantined,
       CASE WHEN sum(CASE WHEN loaded THEN 1 ELSE 0 END) = 0
                 AND sum(CASE WHEN reject_rule IS NULL AND NOT loaded THEN 1 ELSE 0 END) > 0 THEN 'no_new_rows'
            WHEN sum(CASE WHEN loaded THEN 1 ELSE 0 END) > 0
                 AND sum(CASE WHEN reject_rule IS NULL AND NOT loaded THEN 1 ELSE 0 END) > 0 THEN 'partly_new'
            ELSE 'new' END AS status
FROM ({ALL_CHECKED}) GROUP BY file_name, feed"""

_DISCOUNT_CAT = "list_filter(json_keys(discount), lambda k: k <> 'type')[1]"

# Warehouse tables and views on top of the checks.
WAREHOUSE_CTES = CHECKS_CTES + f"""
, customer AS (
  SELECT customernumber AS id, {_present('customeremail')} AS email,
         {_ts(_present('dateofbirth'))} AS dateofbirth,
         {_present('familyname')} AS familyname, {_present('givennames')} AS givennames,
         {_present('primaryaddress_addressline')} AS addressline, {_present('primaryaddress_city')} AS city,
         {_present('primaryaddress_federalstate')} AS federalstate,
         {_present('primaryaddress_postalcode')} AS postalcode,
         {_present('primaryaddress_sovereignstate')} AS sovereignstate,
         {_present('primaryaddress_street')} AS street
  FROM (SELECT *, min(drop_folder) OVER (PARTITION BY customernumber) AS first_drop FROM registrations_loaded)
  WHERE drop_folder = first_drop
), customer_set_aside AS (
  SELECT * FROM (SELECT *, min(drop_folder) OVER (PARTITION BY customernumber) AS first_drop FROM registrations_loaded)
  WHERE drop_folder <> first_drop
), login AS (
  SELECT customernumber AS id, site AS website, {_ts('timestamp')} AS timestamp FROM logins_loaded
), registration AS (
  SELECT row_number() OVER (ORDER BY drop_folder, customernumber)::BIGINT AS id, site AS website,
         {_ts('timestamp')} AS dateofregistration, customernumber AS customer_id FROM registrations_loaded
), product AS (
  SELECT row_number() OVER (ORDER BY first_drop, name, type)::BIGINT AS id, name, type FROM (
    SELECT name, type, min(drop_folder) AS first_drop FROM (
      SELECT lower(game) AS name, 'lottery_game' AS type, drop_folder FROM lottery_loaded
      UNION ALL SELECT lower(gamename), 'instant_game', drop_folder FROM instant_games_loaded)
    GROUP BY name, type)
), discount_texts AS (
  SELECT discount, min(drop_folder) AS first_drop FROM (
    SELECT {_present('discount')} AS discount, drop_folder FROM lottery_loaded)
  WHERE discount IS NOT NULL GROUP BY discount
), discount_objects AS (
  SELECT discount, {_DISCOUNT_CAT} AS category FROM discount_texts
  WHERE json_valid(discount) AND json_type(discount) = 'OBJECT'
), discount_parsed AS (
  SELECT discount, category,
    CASE WHEN json_type(discount, '$."' || category || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
         THEN CAST(TRY_CAST(json_extract_string(discount, '$."' || category || '"') AS DOUBLE) AS DECIMAL(18,4)) END AS value,
    CASE WHEN json_type(discount, '$.type') = 'VARCHAR' THEN json_extract_string(discount, '$.type') END AS type
  FROM discount_objects
), discount AS (
  SELECT row_number() OVER (ORDER BY t.first_drop, t.discount)::BIGINT AS id, t.discount,
         p.category, p.value, p.type
  FROM discount_texts t LEFT JOIN discount_parsed p USING (discount)
), lines AS (
  SELECT drop_folder, file_name, line_no,
    CASE WHEN NOT ({_missing('ticketid')} OR {_missing('orderidentifier')} OR {_missing('customernumber')})
         THEN ticketid || orderidentifier || customernumber END AS key,
    lower(game) AS name, 'lottery_game' AS type,
    CASE WHEN regexp_full_match({_trim('betindex')}, '[+-]?[0-9]+') THEN TRY_CAST({_trim('betindex')} AS BIGINT) END AS betindex,
    {_present('currency')} AS currency, {_money('amountincents', True)} AS price,
    {_money('feeamountincents', True)} AS fee, {_present('discount')} AS discount,
    orderidentifier AS order_id, customernumber AS customer_id, {_epoch_local('timestampunix')} AS timestamp,
    site AS website
  FROM lottery_loaded
  UNION ALL
  SELECT drop_folder, file_name, line_no,
    CASE WHEN NOT ({_missing('aggregationkey')} OR {_missing('customernumber')} OR {_missing('ticketexternalid')} OR {_missing('timestamp')})
         THEN aggregationkey || customernumber || ticketexternalid || timestamp END,
    lower(gamename), 'instant_game', NULL::BIGINT, {_present('currency')}, {_money('priceineur', False)},
    {_money('feeineur', False)}, NULL::VARCHAR, ticketexternalid, customernumber, {_ts('timestamp')}, sitetid
  FROM instant_games_loaded
), keyed AS (
  SELECT *, min(CASE WHEN n = 1 THEN drop_folder END) OVER (PARTITION BY key) AS creating FROM (
    SELECT *, count(*) OVER (PARTITION BY key, drop_folder) AS n FROM lines WHERE key IS NOT NULL)
), creating_lines AS (
  SELECT * FROM keyed WHERE n = 1 AND drop_folder = creating
), ticket_set_aside AS (
  SELECT drop_folder, file_name, line_no, key FROM keyed WHERE NOT (n = 1 AND drop_folder = creating)
  UNION ALL SELECT drop_folder, file_name, line_no, key FROM lines WHERE key IS NULL
), ticket AS (
  SELECT c.key AS id, p.id AS product_id, c.betindex, c.currency, c.price, c.fee, d.id AS discount_id
  FROM creating_lines c LEFT JOIN product p ON c.name = p.name AND c.type = p.type
  LEFT JOIN discount d ON c.discount = d.discount
), booking AS (
  SELECT order_id, customer_id, key AS ticket_id, timestamp, website FROM creating_lines
), billing_view AS (
  SELECT t.product_id, p.name, p.type, b.website, b.timestamp AS booking_datetime,
    strftime(b.timestamp, '%Y') AS booking_year, strftime(b.timestamp, '%m') AS booking_month,
    strftime(b.timestamp, '%d') AS booking_day, quarter(b.timestamp)::INTEGER AS booking_quarter,
    t.price + t.fee AS total_price, t.currency
  FROM booking b JOIN ticket t ON b.ticket_id = t.id JOIN product p ON t.product_id = p.id
), activity_view AS (
  SELECT l.id AS customer_id, l.timestamp AS login_datetime, strftime(l.timestamp, '%Y') AS login_year,
    strftime(l.timestamp, '%m') AS login_month, strftime(l.timestamp, '%W') AS login_week,
    strftime(l.timestamp, '%d') AS login_day, quarter(l.timestamp)::INTEGER AS login_quarter, l.website
  FROM login l WHERE l.id IN (SELECT id FROM customer)
), checkout_view AS (
  SELECT b.customer_id, b.order_id, b.timestamp AS booking_datetime, strftime(b.timestamp, '%Y') AS booking_year,
    strftime(b.timestamp, '%m') AS booking_month, strftime(b.timestamp, '%d') AS booking_day,
    quarter(b.timestamp)::INTEGER AS booking_quarter, t.price + t.fee AS total_price, t.currency, b.website
  FROM booking b JOIN ticket t ON b.ticket_id = t.id WHERE b.customer_id IN (SELECT id FROM customer)
)"""

BUILD_CUSTOMER_SQL = WAREHOUSE_CTES + "\nSELECT * FROM customer"
BUILD_DISCOUNT_SQL = WAREHOUSE_CTES + "\nSELECT * FROM discount"
BUILD_LOGIN_SQL = WAREHOUSE_CTES + "\nSELECT * FROM login"
BUILD_REGISTRATION_SQL = WAREHOUSE_CTES + "\nSELECT * FROM registration"
BUILD_PRODUCT_SQL = WAREHOUSE_CTES + "\nSELECT * FROM product"
BUILD_TICKET_SQL = WAREHOUSE_CTES + "\nSELECT * FROM ticket"
BUILD_BOOKING_SQL = WAREHOUSE_CTES + "\nSELECT * FROM booking"
BILLING_VIEW_SQL = WAREHOUSE_CTES + "\nSELECT * FROM billing_view"
ACTIVITY_VIEW_SQL = WAREHOUSE_CTES + "\nSELECT * FROM activity_view"
CHECKOUT_VIEW_SQL = WAREHOUSE_CTES + "\nSELECT * FROM checkout_view"

_Q_BILL = "booking_year || '-Q' || booking_quarter"
_Q_LOGIN = "login_year || '-Q' || login_quarter"


def _billing_sql(dim: str) -> str:
    return WAREHOUSE_CTES + f"""
SELECT {dim}, {_Q_BILL} AS quarter, CAST(sum(total_price) AS DOUBLE) AS total_price
FROM billing_view GROUP BY ALL"""


def _activity_sql(dim: str) -> str:
    return WAREHOUSE_CTES + f"""
SELECT {dim}, {_Q_LOGIN} AS quarter, count(DISTINCT customer_id)::BIGINT AS total_customers,
       count(*)::BIGINT AS logins, sum(coalesce(TRY_CAST(customer_id AS BIGINT), 0))::BIGINT AS customer_id_sum
FROM activity_view GROUP BY ALL"""


BILLING_BY_TYPE_SQL = _billing_sql("type")
BILLING_BY_NAME_SQL = _billing_sql("name")
BILLING_BY_WEBSITE_SQL = _billing_sql("website")
BILLING_BY_BOOKING_MONTH_SQL = _billing_sql("booking_month")
ACTIVE_CUSTOMERS_BY_LOGIN_MONTH_SQL = _activity_sql("login_month")
ACTIVE_CUSTOMERS_BY_LOGIN_DAY_SQL = _activity_sql("login_day")
ACTIVE_CUSTOMERS_BY_LOGIN_WEEK_SQL = _activity_sql("login_week")
ACTIVE_CUSTOMERS_BY_WEBSITE_SQL = _activity_sql("website")

AVG_CUSTOMER_BASKET_SQL = WAREHOUSE_CTES + f"""
SELECT customer_id, {_Q_BILL} AS quarter, CAST(sum(total_price) AS DOUBLE) / count(total_price) AS total_price
FROM checkout_view GROUP BY ALL"""

_MONTHLY = f"""monthly AS (
  SELECT customer_id, booking_year || '-' || booking_month AS year_month,
         CAST(sum(total_price) AS DOUBLE) AS monthly_price
  FROM checkout_view WHERE booking_datetime IS NOT NULL GROUP BY ALL)"""

MONTHLY_DIFF_CUSTOMER_SQL = WAREHOUSE_CTES + f", {_MONTHLY}" + """
SELECT customer_id, year_month, monthly_price,
       monthly_price - lag(monthly_price) OVER (PARTITION BY customer_id ORDER BY year_month) AS monthly_diff
FROM monthly"""

GLOBAL_LAG_DIFF_SQL = WAREHOUSE_CTES + f", {_MONTHLY}" + """
SELECT customer_id, year_month, monthly_price,
       monthly_price - lag(monthly_price) OVER (ORDER BY year_month, customer_id) AS monthly_diff
FROM monthly"""

NEW_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT website, strftime(dateofregistration, '%Y') || '-Q' || quarter(dateofregistration) AS quarter,
       count(*)::BIGINT AS registrations, count(DISTINCT customer_id)::BIGINT AS customers
FROM registration GROUP BY ALL"""

NEW_CUSTOMERS_BY_PERIOD_SQL = WAREHOUSE_CTES + "".join((", grains AS (", " UNION ALL ".join(
    f"SELECT '{grain}' AS grain, strftime(dateofregistration, '{form}') AS period, * FROM registration"
    for grain, form in (("month", "%m"), ("week", "%W"), ("day", "%d"))), ")")) + """
SELECT grain, period, strftime(dateofregistration, '%Y') || '-Q' || quarter(dateofregistration) AS quarter,
       count(*)::BIGINT AS registrations, count(DISTINCT customer_id)::BIGINT AS customers
FROM grains GROUP BY ALL"""

REPORT_SLICE_EQUALS_SQL = WAREHOUSE_CTES + f"""
, r AS (SELECT website, {_Q_BILL} AS quarter, CAST(sum(total_price) AS DOUBLE) AS total_price
        FROM billing_view GROUP BY ALL)
SELECT quarter, coalesce(sum(total_price) FILTER (website = 'websiteD'), 0) AS total_price
FROM r WHERE EXISTS (FROM r WHERE website = 'websiteD') GROUP BY quarter"""

REVENUE_BY_SITE_MONTH_SQL = WAREHOUSE_CTES + """
SELECT website, booking_year || '-' || booking_month AS year_month, count(*)::BIGINT AS bookings,
       CAST(sum(total_price) AS DOUBLE) AS revenue
FROM billing_view GROUP BY ALL"""

REPORT_UNPIVOT_SQL = WAREHOUSE_CTES + f"""
, r AS (SELECT type, {_Q_BILL} AS quarter, CAST(sum(total_price) AS DOUBLE) AS total_price FROM billing_view GROUP BY ALL)
SELECT t.type, q.quarter, coalesce(r.total_price, 0) AS value
FROM (SELECT DISTINCT type FROM r) t, (SELECT DISTINCT quarter FROM r) q
LEFT JOIN r ON r.type IS NOT DISTINCT FROM t.type AND r.quarter IS NOT DISTINCT FROM q.quarter"""

_MONTH_GRID = f"""
, r AS (SELECT login_month, {_Q_LOGIN} AS quarter, count(DISTINCT customer_id)::BIGINT AS total_customers
        FROM activity_view GROUP BY ALL)
, grid AS (
  SELECT m.login_month, q.quarter, coalesce(r.total_customers, 0)::BIGINT AS total_customers
  FROM (SELECT DISTINCT login_month FROM r) m, (SELECT DISTINCT quarter FROM r) q
  LEFT JOIN r ON r.login_month IS NOT DISTINCT FROM m.login_month AND r.quarter IS NOT DISTINCT FROM q.quarter)
, sliced AS (SELECT * FROM grid WHERE TRY_CAST(login_month AS INTEGER) >= 7 AND TRY_CAST(login_month AS INTEGER) < 10)"""

REPORT_SLICE_RANGE_SQL = WAREHOUSE_CTES + _MONTH_GRID + "\nSELECT * FROM sliced"
SLICE_FIRST_ROW_SQL = WAREHOUSE_CTES + _MONTH_GRID + \
    "\nSELECT * FROM sliced WHERE login_month = (SELECT min(login_month) FROM sliced)"

REPORT_PREVIEW_SQL = WAREHOUSE_CTES + f"""
, r AS (SELECT customer_id, {_Q_BILL} AS quarter, CAST(sum(total_price) AS DOUBLE) / count(total_price) AS total_price
        FROM checkout_view GROUP BY ALL)
, firsts AS (SELECT DISTINCT customer_id FROM r ORDER BY customer_id LIMIT 1000)
SELECT c.customer_id, q.quarter, coalesce(r.total_price, 0) AS total_price
FROM firsts c, (SELECT DISTINCT quarter FROM r) q
LEFT JOIN r ON r.customer_id = c.customer_id AND r.quarter IS NOT DISTINCT FROM q.quarter"""

MONTH_NAME_LABELS_SQL = WAREHOUSE_CTES + f"""
SELECT login_month, {_Q_LOGIN} AS quarter, count(DISTINCT customer_id)::BIGINT AS total_customers,
       monthname(make_date(2000, CAST(login_month AS INTEGER), 1)) AS month_name
FROM activity_view WHERE login_month IS NOT NULL GROUP BY ALL"""


# The ten reports in long form, as the end-to-end job returns them.
ETL_END_TO_END_SQL = WAREHOUSE_CTES + f"""
, monthly AS (
  SELECT customer_id, booking_year || '-' || booking_month AS year_month,
         CAST(sum(total_price) AS DOUBLE) AS monthly_price
  FROM checkout_view WHERE booking_datetime IS NOT NULL GROUP BY ALL)
SELECT 'billing_by_type' AS report, type AS member, {_Q_BILL} AS period, CAST(sum(total_price) AS DOUBLE) AS value FROM billing_view GROUP BY ALL
UNION ALL SELECT 'billing_by_name', name, {_Q_BILL}, CAST(sum(total_price) AS DOUBLE) FROM billing_view GROUP BY ALL
UNION ALL SELECT 'billing_by_website', website, {_Q_BILL}, CAST(sum(total_price) AS DOUBLE) FROM billing_view GROUP BY ALL
UNION ALL SELECT 'billing_by_booking_month', booking_month, {_Q_BILL}, CAST(sum(total_price) AS DOUBLE) FROM billing_view GROUP BY ALL
UNION ALL SELECT 'active_customers_by_login_month', login_month, {_Q_LOGIN}, CAST(count(DISTINCT customer_id) AS DOUBLE) FROM activity_view GROUP BY ALL
UNION ALL SELECT 'active_customers_by_login_day', login_day, {_Q_LOGIN}, CAST(count(DISTINCT customer_id) AS DOUBLE) FROM activity_view GROUP BY ALL
UNION ALL SELECT 'active_customers_by_login_week', login_week, {_Q_LOGIN}, CAST(count(DISTINCT customer_id) AS DOUBLE) FROM activity_view GROUP BY ALL
UNION ALL SELECT 'active_customers_by_website', website, {_Q_LOGIN}, CAST(count(DISTINCT customer_id) AS DOUBLE) FROM activity_view GROUP BY ALL
UNION ALL SELECT 'avg_customer_basket', customer_id, {_Q_BILL}, CAST(sum(total_price) AS DOUBLE) / count(total_price) FROM checkout_view GROUP BY ALL
UNION ALL SELECT 'monthly_diff_customer', customer_id, year_month,
       monthly_price - lag(monthly_price) OVER (PARTITION BY customer_id ORDER BY year_month) FROM monthly"""

ETL_RESTART_RECOVERY_SQL = ETL_END_TO_END_SQL

REPORT_CSV_ROUNDTRIP_SQL = WAREHOUSE_CTES + f"""
, r AS (SELECT booking_month, {_Q_BILL} AS quarter, CAST(sum(total_price) AS DOUBLE) AS total_price
        FROM billing_view GROUP BY ALL)
SELECT CAST(m.booking_month AS INTEGER) AS booking_month, q.quarter, coalesce(r.total_price, 0) AS total_price
FROM (SELECT DISTINCT booking_month FROM r) m, (SELECT DISTINCT quarter FROM r WHERE quarter IS NOT NULL) q
LEFT JOIN r ON r.booking_month IS NOT DISTINCT FROM m.booking_month AND r.quarter = q.quarter"""

# -- purchases --------------------------------------------------------------

INSTANT_GAME_MARGIN_SQL = WAREHOUSE_CTES + f"""
, won AS (SELECT c.name, strftime(c.timestamp, '%Y') || '-Q' || quarter(c.timestamp) AS quarter,
                 coalesce(c.price, 0) AS price, coalesce({_money('i.winningsineur', False)}, 0) AS winnings
          FROM creating_lines c JOIN instant_games_loaded i USING (file_name, line_no) WHERE c.type = 'instant_game')
SELECT name, quarter, count(*)::BIGINT AS tickets, sum(price)::DOUBLE AS stakes, sum(winnings)::DOUBLE AS winnings,
       (sum(price) - sum(winnings))::DOUBLE AS margin,
       sum(winnings)::DOUBLE / nullif(sum(price)::DOUBLE, 0) AS payout_ratio
FROM won GROUP BY name, quarter"""

PURCHASE_LOGIN_ATTRIBUTION_SQL = WAREHOUSE_CTES + f"""
, seen AS (SELECT customer_id, login_datetime, min(website) AS website FROM activity_view
           WHERE login_datetime IS NOT NULL GROUP BY ALL)
SELECT {_Q_BILL} AS quarter, s.website AS login_website, c.website AS purchase_website,
       count(*)::BIGINT AS bookings, sum(total_price)::DOUBLE AS revenue
FROM (FROM checkout_view WHERE booking_datetime IS NOT NULL) c
ASOF LEFT JOIN seen s ON c.customer_id = s.customer_id AND c.booking_datetime >= s.login_datetime
GROUP BY ALL"""

GAME_AFFINITY_SQL = WAREHOUSE_CTES + """
, bought AS (SELECT DISTINCT b.customer_id, p.id, p.name FROM booking b JOIN ticket t ON b.ticket_id = t.id
             JOIN product p ON t.product_id = p.id)
, buyers AS (SELECT id, count(*) AS n FROM bought GROUP BY id)
SELECT a.id AS product_a, b.id AS product_b, a.name AS name_a, b.name AS name_b, x.n AS customers_a,
       y.n AS customers_b, count(*)::BIGINT AS customers_both,
       count(*)::DOUBLE * e.n / (x.n::DOUBLE * y.n) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.id < b.id
JOIN buyers x ON x.id = a.id JOIN buyers y ON y.id = b.id
CROSS JOIN (SELECT count(DISTINCT customer_id) AS n FROM bought) e GROUP BY a.id, b.id, a.name, b.name, x.n, y.n, e.n"""

# -- analytics --------------------------------------------------------------

TOP_CUSTOMERS_BY_SPEND_SQL = WAREHOUSE_CTES + f"""
, s AS (SELECT {_Q_BILL} AS quarter, customer_id, CAST(sum(total_price) AS DOUBLE) AS spend
        FROM checkout_view WHERE total_price IS NOT NULL AND {_Q_BILL} IS NOT NULL GROUP BY ALL)
SELECT quarter, rank, customer_id, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY spend DESC, customer_id)::INTEGER AS rank FROM s)
WHERE rank <= 100"""

TOP_GAMES_BY_QUARTER_SQL = WAREHOUSE_CTES + f"""
, s AS (SELECT {_Q_BILL} AS quarter, name, type, CAST(sum(total_price) AS DOUBLE) AS revenue, count(*)::BIGINT AS tickets
        FROM billing_view WHERE total_price IS NOT NULL AND {_Q_BILL} IS NOT NULL GROUP BY ALL)
SELECT quarter, rank, name, type, revenue, tickets FROM (
  SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY revenue DESC, name, type)::INTEGER AS rank FROM s)
WHERE rank <= 5"""

DAILY_ACTIVE_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT CAST(login_datetime AS DATE) AS login_date, website, count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(*)::BIGINT AS logins
FROM activity_view WHERE login_datetime IS NOT NULL GROUP BY ALL"""

AVG_ORDER_VALUE_SQL = WAREHOUSE_CTES + """
, o AS (SELECT customer_id, order_id, sum(total_price) AS order_total, min(booking_datetime) AS t
        FROM checkout_view GROUP BY ALL HAVING min(booking_datetime) IS NOT NULL)
SELECT customer_id, strftime(t, '%Y') || '-Q' || quarter(t) AS quarter, count(*)::BIGINT AS orders,
       CAST(sum(order_total) AS DOUBLE) / count(order_total) AS avg_order_value
FROM o GROUP BY ALL"""

DISCOUNT_USAGE_BY_QUARTER_SQL = WAREHOUSE_CTES + """
SELECT d.category, d.type, strftime(b.timestamp, '%Y') || '-Q' || quarter(b.timestamp) AS quarter,
       count(*)::BIGINT AS tickets, CAST(sum(d.value) AS DECIMAL(28,4)) AS discount_minor,
       CAST(sum(t.price + t.fee) AS DOUBLE) AS billed
FROM booking b JOIN ticket t ON b.ticket_id = t.id JOIN product p ON t.product_id = p.id
JOIN discount d ON t.discount_id = d.id
GROUP BY ALL"""

UNKNOWN_CUSTOMER_ACTIVITY_SQL = WAREHOUSE_CTES + """
SELECT strftime(b.timestamp, '%Y') || '-Q' || quarter(b.timestamp) AS quarter, count(*)::BIGINT AS bookings,
       count(DISTINCT b.customer_id)::BIGINT AS unknown_customers, CAST(sum(t.price + t.fee) AS DOUBLE) AS revenue
FROM booking b JOIN ticket t ON b.ticket_id = t.id JOIN product p ON t.product_id = p.id
WHERE b.customer_id NOT IN (SELECT id FROM customer)
GROUP BY ALL"""

SITE_FUNNEL_BY_QUARTER_SQL = WAREHOUSE_CTES + f"""
, parts AS (
  SELECT website, strftime(dateofregistration, '%Y') || '-Q' || quarter(dateofregistration) AS quarter,
         count(*) AS registrations, NULL::BIGINT AS active_customers, NULL::BIGINT AS buying_customers,
         NULL::DOUBLE AS revenue FROM registration GROUP BY ALL
  UNION ALL SELECT website, {_Q_LOGIN}, NULL, count(DISTINCT customer_id), NULL, NULL FROM activity_view GROUP BY ALL
  UNION ALL SELECT website, {_Q_BILL}, NULL, NULL, count(DISTINCT customer_id), NULL FROM checkout_view GROUP BY ALL
  UNION ALL SELECT website, {_Q_BILL}, NULL, NULL, NULL, CAST(sum(total_price) AS DOUBLE) FROM billing_view GROUP BY ALL)
SELECT website, quarter, coalesce(sum(registrations), 0)::BIGINT AS registrations,
       coalesce(sum(active_customers), 0)::BIGINT AS active_customers,
       coalesce(sum(buying_customers), 0)::BIGINT AS buying_customers, sum(revenue) AS revenue
FROM parts GROUP BY ALL"""

CUSTOMER_360_SQL = WAREHOUSE_CTES + """
, r AS (SELECT customer_id, arg_min(dateofregistration, id) AS registered_at, arg_min(website, id) AS registration_website
        FROM registration GROUP BY customer_id)
, l AS (SELECT customer_id, count(*) AS logins, min(login_datetime) AS first_login, max(login_datetime) AS last_login
        FROM activity_view GROUP BY customer_id)
, s AS (SELECT customer_id, count(*) AS bookings, count(DISTINCT order_id) AS orders,
               CAST(sum(total_price) AS DOUBLE) AS total_spend, max(booking_datetime) AS last_booking
        FROM checkout_view GROUP BY customer_id)
SELECT c.id AS customer_id, r.registered_at, r.registration_website, coalesce(l.logins, 0)::BIGINT AS logins,
       l.first_login, l.last_login, coalesce(s.bookings, 0)::BIGINT AS bookings, coalesce(s.orders, 0)::BIGINT AS orders,
       coalesce(s.total_spend, 0.0) AS total_spend, s.last_booking
FROM customer c LEFT JOIN r ON r.customer_id = c.id LEFT JOIN l ON l.customer_id = c.id
LEFT JOIN s ON s.customer_id = c.id"""

REGISTRATION_COHORT_RETENTION_SQL = WAREHOUSE_CTES + """
, first_reg AS (SELECT customer_id, min(dateofregistration) AS reg FROM registration
                WHERE dateofregistration IS NOT NULL AND customer_id IN (SELECT id FROM customer) GROUP BY customer_id)
, cohorts AS (SELECT customer_id, strftime(reg, '%Y-%m') AS cohort, year(reg) * 12 + month(reg) AS cm FROM first_reg)
, sizes AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY cohort)
, act AS (SELECT c.cohort, CAST(year(a.login_datetime) * 12 + month(a.login_datetime) - c.cm AS INTEGER) AS months_since,
                 count(DISTINCT a.customer_id)::BIGINT AS active_customers
          FROM activity_view a JOIN cohorts c ON a.customer_id = c.customer_id
          WHERE a.login_datetime IS NOT NULL AND year(a.login_datetime) * 12 + month(a.login_datetime) - c.cm >= 0
          GROUP BY ALL)
SELECT act.cohort, act.months_since, sizes.cohort_size, act.active_customers FROM act JOIN sizes USING (cohort)"""

_EVENT_LOTTERY = "CASE WHEN abs(CAST(trunc(" + _decimal("timestampunix") + ") AS BIGINT)) <= 253402300799 THEN " \
    "make_timestamp(CAST(trunc(" + _decimal("timestampunix") + ") AS BIGINT) * 1000000) END"

LATE_ROW_PROFILE_SQL = WAREHOUSE_CTES + f"""
, ev AS (
  SELECT drop_folder, 'logins' AS feed, {_ts('timestamp')} AS e FROM logins_loaded
  UNION ALL SELECT drop_folder, 'registrations', {_ts('timestamp')} FROM registrations_loaded
  UNION ALL SELECT drop_folder, 'instant_games', {_ts('timestamp')} FROM instant_games_loaded
  UNION ALL SELECT drop_folder, 'lottery', {_EVENT_LOTTERY} FROM lottery_loaded)
, w AS (SELECT *, CAST(CAST(regexp_extract(drop_folder, '([^/]*)$', 1) AS DATE) - INTERVAL 7 DAY AS TIMESTAMP) AS ws FROM ev)
SELECT drop_folder, feed, count(*)::BIGINT AS loaded, count(*) FILTER (WHERE e < ws)::BIGINT AS late,
       CAST(max(CASE WHEN e < ws THEN floor(epoch(ws - e) / 86400) END) AS INTEGER) AS max_lateness_days,
       count(*) FILTER (WHERE e IS NULL)::BIGINT AS unparsed
FROM w GROUP BY ALL"""

ORPHAN_CHECK_SQL = WAREHOUSE_CTES + """
SELECT 'login.id->customer.id' AS relation, id AS key_value, count(*)::BIGINT AS rows FROM login
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM customer) GROUP BY id
UNION ALL SELECT 'registration.customer_id->customer.id', customer_id, count(*) FROM registration
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer) GROUP BY customer_id
UNION ALL SELECT 'ticket.product_id->product.id', CAST(product_id AS VARCHAR), count(*) FROM ticket
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product) GROUP BY product_id
UNION ALL SELECT 'ticket.discount_id->discount.id', CAST(discount_id AS VARCHAR), count(*) FROM ticket
  WHERE discount_id IS NOT NULL AND discount_id NOT IN (SELECT id FROM discount) GROUP BY discount_id
UNION ALL SELECT 'booking.customer_id->customer.id', customer_id, count(*) FROM booking
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer) GROUP BY customer_id
UNION ALL SELECT 'booking.ticket_id->ticket.id', ticket_id, count(*) FROM booking
  WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM ticket) GROUP BY ticket_id"""


def _nulls(table: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'null_value' AS violation, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS rows FROM {table}" for c in cols)


CONSTRAINT_CHECK_SQL = WAREHOUSE_CTES + f"""
SELECT * FROM (
  {_nulls('customer', ('email', 'dateofbirth'))}
  UNION ALL {_nulls('discount', ('category', 'value', 'type'))}
  UNION ALL {_nulls('login', ('website', 'timestamp'))}
  UNION ALL {_nulls('registration', ('website', 'dateofregistration', 'customer_id'))}
  UNION ALL {_nulls('product', ('name', 'type'))}
  UNION ALL {_nulls('ticket', ('product_id',))}
  UNION ALL {_nulls('booking', ('order_id', 'customer_id', 'ticket_id', 'timestamp', 'website'))}
  UNION ALL SELECT 'customer', 'id', 'set_aside_key', count(*)::BIGINT FROM customer_set_aside
  UNION ALL SELECT 'ticket', 'id', 'set_aside_key', count(*)::BIGINT FROM ticket_set_aside
  UNION ALL SELECT 'booking', 'ticket_id', 'set_aside_key', count(*)::BIGINT FROM ticket_set_aside
) WHERE rows > 0"""

CUSTOMER_RFM_SCORES_SQL = WAREHOUSE_CTES + """
, base AS (SELECT customer_id, CAST(DATE '2020-01-01' - CAST(max(booking_datetime) AS DATE) AS INTEGER) AS recency_days,
                  count(DISTINCT order_id)::BIGINT AS frequency, CAST(sum(coalesce(total_price, 0)) AS DOUBLE) AS monetary
           FROM checkout_view WHERE booking_datetime IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_id)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_id)::INTEGER AS m_score
FROM base"""

DELETE_SET_NULL_SQL = WAREHOUSE_CTES + """
, dc AS (SELECT DISTINCT old_key FROM master_changes WHERE action = 'delete' AND entity = 'customer'
         AND old_key IN (SELECT id FROM customer))
, dd AS (SELECT id FROM discount WHERE discount IN (SELECT old_key FROM master_changes WHERE action = 'delete' AND entity = 'discount'))
SELECT 'login' AS table_name, 'id' AS column_name, id AS old_value, count(*)::BIGINT AS rows FROM login
  WHERE id IN (SELECT old_key FROM dc) GROUP BY id
UNION ALL SELECT 'registration', 'customer_id', customer_id, count(*) FROM registration
  WHERE customer_id IN (SELECT old_key FROM dc) GROUP BY customer_id
UNION ALL SELECT 'ticket', 'discount_id', CAST(discount_id AS VARCHAR), count(*) FROM ticket
  WHERE discount_id IN (SELECT id FROM dd) GROUP BY discount_id"""

DELETE_CASCADE_SQL = WAREHOUSE_CTES + """
, gp AS (SELECT p.id FROM product p JOIN (SELECT DISTINCT old_key, product_type FROM master_changes
         WHERE action = 'delete' AND entity = 'product') m ON p.name = m.old_key AND p.type = m.product_type)
, gt AS (SELECT id FROM ticket WHERE product_id IN (SELECT id FROM gp))
, gb AS (SELECT * FROM booking WHERE ticket_id IN (SELECT id FROM gt)
         OR customer_id IN (SELECT old_key FROM master_changes WHERE action = 'delete' AND entity = 'customer'
                            AND old_key IN (SELECT id FROM customer)))
SELECT 'product' AS table_name, CAST(id AS VARCHAR) AS key, 1::BIGINT AS rows FROM gp
UNION ALL SELECT 'ticket', id, count(*)::BIGINT FROM gt GROUP BY id
UNION ALL SELECT 'booking', ticket_id, count(*)::BIGINT FROM gb GROUP BY ticket_id"""

HEAVY_HITTER_CUSTOMERS_SQL = WAREHOUSE_CTES + """
, r AS (SELECT strftime(timestamp, '%Y') || '-Q' || quarter(timestamp) AS quarter, id FROM login WHERE timestamp IS NOT NULL)
, c AS (SELECT quarter, id, count(*) AS logins FROM r GROUP BY ALL)
, t AS (SELECT quarter, count(*) AS n FROM r GROUP BY quarter)
SELECT c.quarter, c.id, c.logins::BIGINT AS logins, c.logins / t.n AS share
FROM c JOIN t ON c.quarter IS NOT DISTINCT FROM t.quarter WHERE c.logins * 100 >= t.n"""

RESTAMP_ON_UPDATE_SQL = WAREHOUSE_CTES + """
, m AS (SELECT l.file_name, l.line_no, c.column_name, c.new_value, c.corrected_at, c.correction_id, CASE c.column_name WHEN 'timestamp' THEN l.timestamp WHEN 'site' THEN l.site WHEN 'customernumber' THEN l.customernumber END AS old_value FROM logins_loaded l JOIN corrections c ON c.feed = 'logins' AND c.record_key = l.customernumber AND c.column_name IN ('timestamp', 'site', 'customernumber') UNION ALL SELECT l.file_name, l.line_no, c.column_name, c.new_value, c.corrected_at, c.correction_id, CASE c.column_name WHEN 'timestamp' THEN l.timestamp WHEN 'site' THEN l.site WHEN 'customeremail' THEN l.customeremail WHEN 'dateofbirth' THEN l.dateofbirth WHEN 'familyname' THEN l.familyname WHEN 'givennames' THEN l.givennames WHEN 'primaryaddress_addressline' THEN l.primaryaddress_addressline WHEN 'primaryaddress_city' THEN l.primaryaddress_city WHEN 'primaryaddress_federalstate' THEN l.primaryaddress_federalstate WHEN 'primaryaddress_postalcode' THEN l.primaryaddress_postalcode WHEN 'primaryaddress_sovereignstate' THEN l.primaryaddress_sovereignstate WHEN 'primaryaddress_street' THEN l.primaryaddress_street WHEN 'registrationdate' THEN l.registrationdate WHEN 'customernumber' THEN l.customernumber END AS old_value FROM registrations_loaded l JOIN corrections c ON c.feed = 'registrations' AND c.record_key = l.customernumber AND c.column_name IN ('timestamp', 'site', 'customeremail', 'dateofbirth', 'familyname', 'givennames', 'primaryaddress_addressline', 'primaryaddress_city', 'primaryaddress_federalstate', 'primaryaddress_postalcode', 'primaryaddress_sovereignstate', 'primaryaddress_street', 'registrationdate', 'customernumber') UNION ALL SELECT l.file_name, l.line_no, c.column_name, c.new_value, c.corrected_at, c.correction_id, CASE c.column_name WHEN 'timestamp' THEN l.timestamp WHEN 'sitetid' THEN l.sitetid WHEN 'customernumber' THEN l.customernumber WHEN 'currency' THEN l.currency WHEN 'aggregationkey' THEN l.aggregationkey WHEN 'gamename' THEN l.gamename WHEN 'highfrequencygame' THEN l.highfrequencygame WHEN 'priceineur' THEN l.priceineur WHEN 'feeineur' THEN l.feeineur WHEN 'ticketexternalid' THEN l.ticketexternalid WHEN 'winningsineur' THEN l.winningsineur END AS old_value FROM instant_games_loaded l JOIN corrections c ON c.feed = 'instant_games' AND c.record_key = l.ticketexternalid AND c.column_name IN ('timestamp', 'sitetid', 'customernumber', 'currency', 'aggregationkey', 'gamename', 'highfrequencygame', 'priceineur', 'feeineur', 'ticketexternalid', 'winningsineur') UNION ALL SELECT l.file_name, l.line_no, c.column_name, c.new_value, c.corrected_at, c.correction_id, CASE c.column_name WHEN 'timestampunix' THEN l.timestampunix WHEN 'site' THEN l.site WHEN 'customernumber' THEN l.customernumber WHEN 'currency' THEN l.currency WHEN 'amountincents' THEN l.amountincents WHEN 'feeamountincents' THEN l.feeamountincents WHEN 'game' THEN l.game WHEN 'orderidentifier' THEN l.orderidentifier WHEN 'paymentamountincents' THEN l.paymentamountincents WHEN 'ticketid' THEN l.ticketid WHEN 'betindex' THEN l.betindex WHEN 'discount' THEN l.discount END AS old_value FROM lottery_loaded l JOIN corrections c ON c.feed = 'lottery' AND c.record_key = l.ticketid AND c.column_name IN ('timestampunix', 'site', 'customernumber', 'currency', 'amountincents', 'feeamountincents', 'game', 'orderidentifier', 'paymentamountincents', 'ticketid', 'betindex', 'discount'))
, ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, column_name
                                          ORDER BY corrected_at DESC, correction_id DESC) AS rn,
                     max(corrected_at) OVER (PARTITION BY file_name, line_no) AS audittime FROM m)
SELECT file_name, line_no, column_name, old_value, new_value, audittime FROM ranked WHERE rn = 1"""

QUARANTINE_RELEASE_SQL = WAREHOUSE_CTES + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                                                         ORDER BY reviewed_at DESC, review_id DESC) AS rn_
                            FROM quarantine_reviews) WHERE rn_ = 1),
logins_q AS (SELECT c.*, l.decision, l.reviewed_at, l.review_id FROM logins_checked c
  JOIN latest l ON c.file_name = l.file_name AND c.line_no = l.line_no WHERE c.reject_rule IS NOT NULL),
logins_rel AS (SELECT file_name, line_no, src, row_number() OVER (PARTITION BY timestamp, site, customernumber
    ORDER BY src, reviewed_at, review_id, file_name, line_no) AS rn FROM (
  SELECT file_name, line_no, reviewed_at, review_id, timestamp, site, customernumber, 1 AS src FROM logins_q WHERE decision = 'release'
  UNION ALL SELECT NULL, NULL, NULL, NULL, timestamp, site, customernumber, 0 FROM logins_loaded)),\nregistrations_q AS (SELECT c.*, l.decision, l.reviewed_at, l.review_id FROM registrations_checked c
  JOIN latest l ON c.file_name = l.file_name AND c.line_no = l.line_no WHERE c.reject_rule IS NOT NULL),
registrations_rel AS (SELECT file_name, line_no, src, row_number() OVER (PARTITION BY timestamp, site, customeremail, dateofbirth, familyname, givennames, primaryaddress_addressline, primaryaddress_city, primaryaddress_federalstate, primaryaddress_postalcode, primaryaddress_sovereignstate, primaryaddress_street, registrationdate, customernumber
    ORDER BY src, reviewed_at, review_id, file_name, line_no) AS rn FROM (
  SELECT file_name, line_no, reviewed_at, review_id, timestamp, site, customeremail, dateofbirth, familyname, givennames, primaryaddress_addressline, primaryaddress_city, primaryaddress_federalstate, primaryaddress_postalcode, primaryaddress_sovereignstate, primaryaddress_street, registrationdate, customernumber, 1 AS src FROM registrations_q WHERE decision = 'release'
  UNION ALL SELECT NULL, NULL, NULL, NULL, timestamp, site, customeremail, dateofbirth, familyname, givennames, primaryaddress_addressline, primaryaddress_city, primaryaddress_federalstate, primaryaddress_postalcode, primaryaddress_sovereignstate, primaryaddress_street, registrationdate, customernumber, 0 FROM registrations_loaded)),\ninstant_games_q AS (SELECT c.*, l.decision, l.reviewed_at, l.review_id FROM instant_games_checked c
  JOIN latest l ON c.file_name = l.file_name AND c.line_no = l.line_no WHERE c.reject_rule IS NOT NULL),
instant_games_rel AS (SELECT file_name, line_no, src, row_number() OVER (PARTITION BY timestamp, sitetid, customernumber, currency, aggregationkey, gamename, highfrequencygame, priceineur, feeineur, ticketexternalid, winningsineur
    ORDER BY src, reviewed_at, review_id, file_name, line_no) AS rn FROM (
  SELECT file_name, line_no, reviewed_at, review_id, timestamp, sitetid, customernumber, currency, aggregationkey, gamename, highfrequencygame, priceineur, feeineur, ticketexternalid, winningsineur, 1 AS src FROM instant_games_q WHERE decision = 'release'
  UNION ALL SELECT NULL, NULL, NULL, NULL, timestamp, sitetid, customernumber, currency, aggregationkey, gamename, highfrequencygame, priceineur, feeineur, ticketexternalid, winningsineur, 0 FROM instant_games_loaded)),\nlottery_q AS (SELECT c.*, l.decision, l.reviewed_at, l.review_id FROM lottery_checked c
  JOIN latest l ON c.file_name = l.file_name AND c.line_no = l.line_no WHERE c.reject_rule IS NOT NULL),
lottery_rel AS (SELECT file_name, line_no, src, row_number() OVER (PARTITION BY timestampunix, site, customernumber, currency, amountincents, feeamountincents, game, orderidentifier, paymentamountincents, ticketid, betindex, discount
    ORDER BY src, reviewed_at, review_id, file_name, line_no) AS rn FROM (
  SELECT file_name, line_no, reviewed_at, review_id, timestampunix, site, customernumber, currency, amountincents, feeamountincents, game, orderidentifier, paymentamountincents, ticketid, betindex, discount, 1 AS src FROM lottery_q WHERE decision = 'release'
  UNION ALL SELECT NULL, NULL, NULL, NULL, timestampunix, site, customernumber, currency, amountincents, feeamountincents, game, orderidentifier, paymentamountincents, ticketid, betindex, discount, 0 FROM lottery_loaded))
SELECT q.file_name, q.line_no, 'logins' AS feed, q.reject_rule, q.decision, coalesce(r.src = 1 AND r.rn = 1, false) AS loaded FROM logins_q q LEFT JOIN logins_rel r ON r.file_name = q.file_name AND r.line_no = q.line_no UNION ALL SELECT q.file_name, q.line_no, 'registrations' AS feed, q.reject_rule, q.decision, coalesce(r.src = 1 AND r.rn = 1, false) AS loaded FROM registrations_q q LEFT JOIN registrations_rel r ON r.file_name = q.file_name AND r.line_no = q.line_no UNION ALL SELECT q.file_name, q.line_no, 'instant_games' AS feed, q.reject_rule, q.decision, coalesce(r.src = 1 AND r.rn = 1, false) AS loaded FROM instant_games_q q LEFT JOIN instant_games_rel r ON r.file_name = q.file_name AND r.line_no = q.line_no UNION ALL SELECT q.file_name, q.line_no, 'lottery' AS feed, q.reject_rule, q.decision, coalesce(r.src = 1 AND r.rn = 1, false) AS loaded FROM lottery_q q LEFT JOIN lottery_rel r ON r.file_name = q.file_name AND r.line_no = q.line_no"""

LATE_ARRIVAL_RESTATEMENT_SQL = WAREHOUSE_CTES + """
, per AS (SELECT c.type, strftime(c.timestamp, '%Y') || '-Q' || quarter(c.timestamp) AS quarter, c.drop_folder,
                 sum(c.price + c.fee) AS s, count(*) AS n
          FROM creating_lines c JOIN product p ON c.name = p.name AND c.type = p.type GROUP BY ALL)
, run AS (SELECT *, sum(s) OVER (PARTITION BY type, quarter ORDER BY drop_folder
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                 sum(s) OVER (PARTITION BY type, quarter ORDER BY drop_folder
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
                 coalesce(sum(n) OVER (PARTITION BY type, quarter ORDER BY drop_folder
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_n FROM per)
SELECT drop_folder, type, quarter, CASE WHEN prev_n > 0 THEN CAST(prev AS DOUBLE) END AS previous_total,
       CAST(cum AS DOUBLE) AS new_total
FROM run WHERE prev_n = 0 OR (CASE WHEN prev_n > 0 THEN CAST(prev AS DOUBLE) END) IS DISTINCT FROM CAST(cum AS DOUBLE)"""

# Connected components: every customer reachable through shared link keys
# (a recursive walk with set semantics, so it ends), labelled by the smallest id.
CUSTOMER_IDENTITY_GROUPS_SQL = WAREHOUSE_CTES.replace("WITH manifest AS (", "WITH RECURSIVE manifest AS (", 1) + """
, link_keys AS (
  SELECT id, 'e|' || lower(trim(email)) AS k FROM customer WHERE email IS NOT NULL AND lower(trim(email)) <> ''
  UNION
  SELECT id, 'p|' || lower(trim(familyname)) || '|' || lower(trim(givennames)) || '|' ||
         strftime(dateofbirth, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(dateofbirth) % 1000000 = 0 THEN ''
         ELSE '.' || rtrim(lpad(CAST(microsecond(dateofbirth) % 1000000 AS VARCHAR), 6, '0'), '0') END AS k
  FROM customer WHERE familyname IS NOT NULL AND givennames IS NOT NULL AND dateofbirth IS NOT NULL)
, reach(id, other) AS (
  SELECT id, id FROM link_keys
  UNION
  SELECT r.id, b.id FROM reach r JOIN link_keys a ON a.id = r.other JOIN link_keys b ON b.k = a.k)
, groups AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
, sized AS (SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups)
SELECT id AS customer_id, group_id, group_size::BIGINT AS group_size FROM sized WHERE group_size >= 2"""
