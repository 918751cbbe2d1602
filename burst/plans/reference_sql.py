"""Reference SQL (DuckDB dialect) stating what each exact query returns.

Each constant is an independent, plain-SQL statement of a job's result
over the input tables registered as views under their own names
(request_lines, division_directory, cc_rules, export_lines,
sales_hierarchy).  Tests run
the Spark job and the statement and compare the results as multisets.
The constant for job ``x`` is named ``X_SQL``.
"""

from __future__ import annotations

from burst.plans import params
from burst.schema import TERRITORY_LAYOUT

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
RUN_DATE = params.RUN_DATE.isoformat()


def _day(c: str) -> str:
    """DuckDB expression: the text date column c parsed by the accepted formats, in order."""
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({c} AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part({c}, '/', 3) AS INT), CAST(split_part({c}, '/', 1) AS INT), "
        f"CAST(split_part({c}, '/', 2) AS INT)) AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '\\d{{1,2}}-({_MONTHS})-\\d{{4}}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part({c}, '-', 3) AS INT), "
        f"list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], split_part({c}, '-', 2)), "
        f"CAST(split_part({c}, '-', 1) AS INT)) AS DATE) END)"
    )


def _disp(day_expr: str) -> str:
    return f"strftime({day_expr}, '%d-%b-%Y')"


_DAYS = f"""(SELECT *, {_day('request_date')} AS request_day, {_day('dispatch_date')} AS dispatch_day,
        {_day('delivery_date')} AS delivery_day FROM request_lines)"""

_BUCKET_FLAGS = """
  CASE WHEN request_status IS NOT NULL AND request_status NOT IN ('On hold', 'Request Raised', 'Action pending / In Process') THEN request_id END AS b_dispatched,
  CASE WHEN request_status = 'Action pending / In Process' THEN request_id END AS b_pending,
  CASE WHEN request_status = 'Dispatched & In Transit' THEN request_id END AS b_in_transit,
  CASE WHEN request_status = 'Out of stock' THEN request_id END AS b_out_of_stock,
  CASE WHEN request_status = 'Delivered' THEN request_id END AS b_delivered,
  CASE WHEN request_status = 'Return' THEN request_id END AS b_returned,
  CASE WHEN rto_reason = ' - Incomplete Address' THEN request_id END AS b_incomplete_address,
  CASE WHEN rto_reason = ' - Dr. Non contactable' THEN request_id END AS b_non_contactable,
  CASE WHEN rto_reason = ' - Doctor refused to accept' THEN request_id END AS b_refused"""

_BUCKETS = [
    "dispatched", "pending", "in_transit", "out_of_stock", "delivered", "returned",
    "incomplete_address", "non_contactable", "refused",
]
_BUCKET_COUNTS = ", ".join(f"count(DISTINCT b_{b}) AS {b}" for b in _BUCKETS)
_BUCKET_LIST = ", ".join(_BUCKETS)


def _bucket_sql(keys: str) -> str:
    return f"SELECT {keys}, {_BUCKET_COUNTS} FROM (SELECT *, {_BUCKET_FLAGS} FROM request_lines) GROUP BY {keys}"


BUCKET_COUNTS_SQL = _bucket_sql("division_code") + " HAVING division_code IS NOT NULL"

DISTINCT_COUNTS_SQL = """
SELECT affiliate, division_code, division_name, count(DISTINCT tbm_code) AS tbms,
       count(DISTINCT doctor_code) AS doctors, count(DISTINCT request_id) AS raised
FROM request_lines
WHERE affiliate IS NOT NULL AND division_code IS NOT NULL AND division_name IS NOT NULL
GROUP BY ALL"""

_HEADS = f"""(SELECT h.*, {', '.join(f'coalesce(b.{b}, 0) AS {b}' for b in _BUCKETS)}
  FROM ({DISTINCT_COUNTS_SQL}) h LEFT JOIN ({BUCKET_COUNTS_SQL}) b USING (division_code))"""

ATTACH_COUNTS_SQL = f"SELECT affiliate, division_code, division_name, {_BUCKET_LIST} FROM {_HEADS}"

_MEASURES = ["tbms", "doctors", "raised"] + _BUCKETS

SUBTOTALS_SQL = f"SELECT affiliate, {', '.join(f'CAST(sum({m}) AS BIGINT) AS {m}' for m in _MEASURES)} FROM {_HEADS} GROUP BY affiliate"

DIVISION_SUMMARY_SQL = f"""
WITH heads AS {_HEADS},
rows_ AS (
  SELECT affiliate AS base, affiliate, division_code, division_name, false AS is_total, {', '.join(_MEASURES)} FROM heads
  UNION ALL
  SELECT affiliate, affiliate || ' Total', NULL, NULL, true,
         {', '.join(f'CAST(sum({m}) AS BIGINT)' for m in _MEASURES)} FROM heads GROUP BY affiliate)
SELECT affiliate, division_code, division_name, is_total, {', '.join(_MEASURES)},
       row_number() OVER (ORDER BY base, is_total, division_code, division_name) AS position
FROM rows_"""


def _member_sql(key: str, distinct: dict[str, str], lines: bool = False) -> str:
    cols = ", ".join(f"count(DISTINCT {src}) AS {name}" for name, src in distinct.items())
    if lines:
        cols = "count(*) AS lines, " + cols
    return f"""
SELECT h.*, {', '.join(f'coalesce(b.{b}, 0) AS {b}' for b in _BUCKETS)}
FROM (SELECT {key}, {cols} FROM request_lines WHERE {key} IS NOT NULL GROUP BY {key}) h
LEFT JOIN ({_bucket_sql(key)}) b USING ({key})"""


_MANAGER = {"tbms": "tbm_code", "doctors": "doctor_code", "raised": "request_id"}
ZONE_SUMMARY_SQL = _member_sql("zbm_code", _MANAGER)
AREA_SUMMARY_SQL = _member_sql("abm_code", _MANAGER)
TERRITORY_SUMMARY_SQL = _member_sql("tbm_code", {"doctors": "doctor_code", "raised": "request_id"}, lines=True)

MONTHLY_DIVISION_SUMMARY_SQL = f"""
SELECT division_code, date_trunc('month', request_day)::DATE AS month,
       count(DISTINCT request_id) AS raised, count(DISTINCT doctor_code) AS doctors,
       count(DISTINCT CASE WHEN request_status = 'Delivered' THEN request_id END) AS delivered,
       count(DISTINCT CASE WHEN request_status = 'Return' THEN request_id END) AS returned
FROM {_DAYS} WHERE request_day IS NOT NULL AND division_code IS NOT NULL GROUP BY ALL"""

PARSE_DATES_SQL = f"SELECT row_id, request_day, dispatch_day, delivery_day FROM {_DAYS}"

FORMAT_DATES_SQL = f"""SELECT row_id, {_disp('request_day')} AS request_date_text, {_disp('dispatch_day')} AS dispatch_date_text,
  {_disp('delivery_day')} AS delivery_date_text FROM {_DAYS}"""

FILL_PLACEHOLDERS_SQL = f"""SELECT row_id, {_disp('request_day')} AS request_date_text,
  coalesce({_disp('dispatch_day')}, '-') AS dispatch_date_text, coalesce({_disp('delivery_day')}, '-') AS delivery_date_text,
  coalesce(rto_reason, '-') AS rto_reason, coalesce(invoice_number, '-') AS invoice_number,
  coalesce(docket_number, '-') AS docket_number, coalesce(transporter_name, '-') AS transporter_name FROM {_DAYS}"""

NORMALIZE_KEYS_SQL = """SELECT row_id, tbm_code AS tbm_key, abm_code AS abm_key, zbm_code AS zbm_key,
  CAST(division_code AS VARCHAR) AS division_key FROM request_lines"""


def _usable(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> '' AND {c} <> '0' THEN {c} END"


BLANK_SENTINELS_SQL = f"""SELECT row_id, {_usable('tbm_email')} AS tbm_to, {_usable('abm_email')} AS abm_to,
  {_usable('zbm_email')} AS zbm_cc FROM request_lines"""

_AREA_CELLS = f"""affiliate, division_code, tbm_hq, tbm_name, {_disp('request_day')} AS requested_date, month, request_id,
  doctor_code, sap_customer_code, doctor_name, item_code, sku AS sku_name, requested_quantity, request_status,
  coalesce({_disp('dispatch_day')}, '-') AS dispatch_date, coalesce({_disp('delivery_day')}, '-') AS delivery_date"""

PROJECT_AREA_LAYOUT_SQL = f"""SELECT row_id, {_AREA_CELLS}, coalesce(rto_reason, '-') AS rto_reason,
  coalesce(docket_number, '-') AS docket_number, coalesce(transporter_name, '-') AS transporter_name FROM {_DAYS}"""

PROJECT_DIVISION_LAYOUT_SQL = f"SELECT row_id, {_AREA_CELLS}, rto_reason FROM {_DAYS}"

PROJECT_TERRITORY_LAYOUT_SQL = f"""SELECT row_id, tbm_code, affiliate, {_disp('request_day')} AS requested_date, request_id,
  doctor_code, sap_customer_code, doctor_name, item_code, sku AS sku_name, CAST(requested_quantity AS VARCHAR) AS requested_quantity,
  coalesce(docket_number, '-') AS docket_number, coalesce(transporter_name, '-') AS transporter_name,
  coalesce({_disp('dispatch_day')}, '-') AS dispatch_date, coalesce({_disp('delivery_day')}, '-') AS delivery_date,
  request_status, coalesce(rto_reason, '-') AS rto_reason FROM {_DAYS}"""

FILTER_ADDRESSABLE_SQL = "SELECT row_id, abm_code, abm_email, zbm_email FROM request_lines WHERE abm_email <> '' AND abm_email <> '0'"

PILOT_ALLOW_LIST_SQL = f"""SELECT row_id, tbm_code, request_id FROM request_lines
WHERE tbm_code IN ({', '.join(f"'{c}'" for c in params.PILOT_CODES)})"""

DISPATCHED_LINES_SQL = """SELECT row_id, request_id, request_status FROM request_lines
WHERE request_status IS NOT NULL AND request_status NOT IN ('On hold', 'Request Raised', 'Action pending / In Process')"""

DROPPED_KEY_ROWS_SQL = """
SELECT g AS grouping, CAST(sum(d) AS BIGINT) AS dropped, CAST(count(*) - sum(d) AS BIGINT) AS kept FROM (
  SELECT 'territory' AS g, (tbm_code IS NULL)::INT AS d FROM request_lines
  UNION ALL SELECT 'area', (abm_code IS NULL)::INT FROM request_lines
  UNION ALL SELECT 'division_head', (affiliate IS NULL OR division_code IS NULL OR division_name IS NULL)::INT FROM request_lines
  UNION ALL SELECT 'division_bucket', (division_code IS NULL)::INT FROM request_lines
  UNION ALL SELECT 'request', (request_id IS NULL)::INT FROM request_lines) GROUP BY g"""

DISTINCT_VALUES_SQL = """SELECT affiliate, min(row_id) AS first_row_id, row_number() OVER (ORDER BY min(row_id)) AS rank,
  count(*) AS rows FROM request_lines WHERE affiliate IS NOT NULL GROUP BY affiliate"""

_STANDARD = "('Request Raised', 'Action pending / In Process', 'On hold', 'Dispatched & In Transit', 'Delivered', 'Return', 'Out of stock')"

STATUS_TEXT_PROFILE_SQL = f"""
SELECT request_status, count(*) AS lines, count(DISTINCT request_id) AS requests,
  coalesce(request_status IN {_STANDARD}, false) AS known,
  coalesce(NOT request_status IN {_STANDARD} AND lower(trim(replace(request_status, '&amp;', '&'))) IN
    (SELECT lower(unnest([{_STANDARD[1:-1]}]))), false) AS near
FROM request_lines GROUP BY request_status"""

RTO_REASON_PROFILE_SQL = """
SELECT rto_reason, count(*) AS lines, count(DISTINCT request_id) AS requests,
  CASE rto_reason WHEN ' - Incomplete Address' THEN 'incomplete_address' WHEN ' - Dr. Non contactable' THEN 'non_contactable'
    WHEN ' - Doctor refused to accept' THEN 'refused' END AS bucket,
  coalesce(rto_reason NOT IN (' - Incomplete Address', ' - Dr. Non contactable', ' - Doctor refused to accept')
    AND lower(replace(rto_reason, ' ', '')) IN ('-incompleteaddress', '-dr.noncontactable', '-doctorrefusedtoaccept'), false) AS near
FROM request_lines GROUP BY rto_reason"""

UNPARSEABLE_DATES_SQL = f"""
SELECT col AS "column", raw, count(*) AS lines FROM (
  SELECT 'request_date' AS col, request_date AS raw, request_day AS d FROM {_DAYS}
  UNION ALL SELECT 'dispatch_date', dispatch_date, dispatch_day FROM {_DAYS}
  UNION ALL SELECT 'delivery_date', delivery_date, delivery_day FROM {_DAYS})
WHERE raw IS NOT NULL AND d IS NULL GROUP BY ALL"""

DISPATCH_LEAD_TIMES_SQL = f"""
SELECT division_code, count(dispatch_day - request_day) AS dispatch_lines, avg(dispatch_day - request_day) AS avg_days_to_dispatch,
  max(dispatch_day - request_day) AS max_days_to_dispatch, count(delivery_day - dispatch_day) AS delivery_lines,
  avg(delivery_day - dispatch_day) AS avg_days_to_deliver, max(delivery_day - dispatch_day) AS max_days_to_deliver
FROM {_DAYS} WHERE division_code IS NOT NULL GROUP BY division_code"""

TRANSPORTER_OUTCOMES_SQL = """
SELECT transporter_name, count(DISTINCT request_id) AS shipped,
  count(DISTINCT CASE WHEN request_status = 'Delivered' THEN request_id END) AS delivered,
  count(DISTINCT CASE WHEN request_status = 'Return' THEN request_id END) AS returned,
  CASE WHEN count(DISTINCT request_id) > 0 THEN count(DISTINCT CASE WHEN request_status = 'Return' THEN request_id END)
    / count(DISTINCT request_id) END AS return_share
FROM request_lines WHERE transporter_name IS NOT NULL GROUP BY transporter_name"""

DOCTOR_REACH_BY_MONTH_SQL = f"""
WITH d AS (SELECT date_trunc('month', request_day)::DATE AS month, doctor_code, request_id FROM {_DAYS}
           WHERE request_day IS NOT NULL AND doctor_code IS NOT NULL),
first AS (SELECT doctor_code, min(month) AS month FROM d GROUP BY doctor_code)
SELECT month, count(DISTINCT doctor_code) AS active_doctors,
  (SELECT count(*) FROM first f WHERE f.month = d.month) AS new_doctors, count(DISTINCT request_id) AS requests
FROM d GROUP BY month"""

TOP_DOCTORS_PER_DIVISION_SQL = f"""
SELECT division_code, rank, doctor_code, requests FROM (
  SELECT division_code, doctor_code, count(DISTINCT request_id) AS requests,
    row_number() OVER (PARTITION BY division_code ORDER BY count(DISTINCT request_id) DESC, doctor_code) AS rank
  FROM request_lines WHERE division_code IS NOT NULL AND doctor_code IS NOT NULL AND request_id IS NOT NULL
  GROUP BY division_code, doctor_code) WHERE rank <= {params.TOP_K}"""

TOP_ITEMS_PER_DIVISION_SQL = f"""
SELECT division_code, rank, item_code, quantity, lines FROM (
  SELECT division_code, item_code, CAST(coalesce(sum(requested_quantity), 0) AS BIGINT) AS quantity, count(*) AS lines,
    row_number() OVER (PARTITION BY division_code ORDER BY coalesce(sum(requested_quantity), 0) DESC, count(*) DESC, item_code) AS rank
  FROM request_lines WHERE division_code IS NOT NULL AND item_code IS NOT NULL
  GROUP BY division_code, item_code) WHERE rank <= {params.TOP_K}"""

LARGEST_GROUPS_SQL = f"""
SELECT grouping, rank, group_key, lines, lines / (SELECT count(*) FROM request_lines) AS share FROM (
  SELECT grouping, group_key, count(*) AS lines,
    row_number() OVER (PARTITION BY grouping ORDER BY count(*) DESC, group_key) AS rank
  FROM (SELECT 'territory' AS grouping, tbm_code AS group_key FROM request_lines
        UNION ALL SELECT 'area', abm_code FROM request_lines
        UNION ALL SELECT 'division', CAST(division_code AS VARCHAR) FROM request_lines)
  WHERE group_key IS NOT NULL GROUP BY grouping, group_key) WHERE rank <= {params.LARGEST_K}"""

SAMPLE_VOLUME_BY_ITEM_MONTH_SQL = f"""
SELECT item_code, date_trunc('month', request_day)::DATE AS month, CAST(coalesce(sum(requested_quantity), 0) AS BIGINT) AS quantity,
  count(*) AS lines, count(DISTINCT doctor_code) AS doctors
FROM {_DAYS} WHERE item_code IS NOT NULL AND request_day IS NOT NULL GROUP BY ALL"""

CONFLICTING_MANAGER_ADDRESSES_SQL = """
SELECT level, code, arg_min_null(addr, row_id) AS first_address, count(DISTINCT addr) AS addresses, count(*) AS lines FROM (
  SELECT 'territory' AS level, tbm_code AS code, tbm_email AS addr, row_id FROM request_lines
  UNION ALL SELECT 'area', abm_code, abm_email, row_id FROM request_lines
  UNION ALL SELECT 'zone', zbm_code, zbm_email, row_id FROM request_lines)
WHERE code IS NOT NULL GROUP BY level, code HAVING count(DISTINCT addr) >= 2"""


def _pairs_sql(parent: str, child: str, count_name: str, src: str = "request_lines", extra: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT {parent}, {child}, count(*) AS lines{extra}, count(*) OVER (PARTITION BY {parent}) AS {count_name}
  FROM {src} WHERE {parent} IS NOT NULL AND {child} IS NOT NULL GROUP BY {parent}, {child})
WHERE {count_name} >= 2"""


DOCTORS_SHARING_NAMES_SQL = _pairs_sql(
    "name_key", "doctor_code", "codes",
    src="(SELECT lower(regexp_replace(trim(doctor_name), ' +', ' ', 'g')) AS name_key, doctor_code FROM request_lines "
    "WHERE doctor_name IS NOT NULL)",
)

SAP_CODE_CONFLICTS_SQL = f"""
SELECT 'sap_to_doctor' AS direction, sap_customer_code AS code, doctor_code AS other, lines
FROM ({_pairs_sql('sap_customer_code', 'doctor_code', 'n')})
UNION ALL
SELECT 'doctor_to_sap', doctor_code, sap_customer_code, lines FROM ({_pairs_sql('doctor_code', 'sap_customer_code', 'n')})"""

ITEM_NAME_VARIANTS_SQL = f"SELECT item_code, sku, lines, first_row_id, variants FROM ({_pairs_sql('item_code', 'sku', 'variants', extra=', min(row_id) AS first_row_id')})"

SHARED_TERRITORIES_SQL = _pairs_sql("abm_territory", "abm_code", "managers")

DIVISION_AFFILIATE_CONFLICTS_SQL = _pairs_sql("division_code", "affiliate", "affiliates")

HIERARCHY_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT link, child, parent, count(*) AS lines, count(*) OVER (PARTITION BY link, child) AS parents FROM (
    SELECT 'tbm_abm' AS link, tbm_code AS child, abm_code AS parent FROM request_lines
    UNION ALL SELECT 'abm_zbm', abm_code, zbm_code FROM request_lines
    UNION ALL SELECT 'abm_division', abm_code, CAST(division_code AS VARCHAR) FROM request_lines)
  WHERE child IS NOT NULL AND parent IS NOT NULL GROUP BY link, child, parent)
WHERE parents >= 2"""

DIVISION_NAME_CONFLICTS_SQL = """
WITH n AS (
  SELECT division_code, 'requests' AS source, division_name FROM request_lines
  UNION ALL SELECT division_code, 'directory', division_name FROM division_directory),
c AS (SELECT division_code, source, division_name, count(*) AS rows FROM n
      WHERE division_code IS NOT NULL AND division_name IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE division_code IN (SELECT division_code FROM c GROUP BY 1 HAVING count(DISTINCT division_name) >= 2)"""

REQUEST_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT request_id, unnest(['tbm_code', 'doctor_code', 'request_date']) AS field,
    unnest([count(DISTINCT tbm_code), count(DISTINCT doctor_code), count(DISTINCT request_date)]) AS "values",
    count(*) AS lines
  FROM request_lines WHERE request_id IS NOT NULL GROUP BY request_id)
WHERE "values" >= 2"""

MIXED_STATUS_REQUESTS_SQL = """
SELECT request_id, list_sort(list_distinct(list(request_status))) AS statuses, count(*) AS lines
FROM request_lines WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(DISTINCT request_status) >= 2"""

_ALL_BUT_ROW_ID = """affiliate, division_code, division_name, tbm_hq, tbm_code, tbm_name, tbm_email, abm_code, abm_name,
  abm_territory, abm_email, zbm_code, zbm_email, request_date, month, request_id, doctor_code, sap_customer_code, doctor_name,
  item_code, sku, requested_quantity, request_status, dispatch_date, delivery_date, rto_reason, invoice_number, docket_number,
  transporter_name"""

REPEATED_LINES_SQL = f"""SELECT min(row_id) AS first_row_id, count(*) AS copies, max(row_id) AS last_row_id
FROM request_lines GROUP BY {_ALL_BUT_ROW_ID} HAVING count(*) >= 2"""

DEDUP_REQUEST_LINES_SQL = f"SELECT min(row_id) AS row_id, {_ALL_BUT_ROW_ID}, count(*) AS copies FROM request_lines GROUP BY ALL"

INVALID_ADDRESSES_SQL = """
SELECT source, value, count(*) AS rows FROM (
  SELECT 'tbm_email' AS source, tbm_email AS value FROM request_lines
  UNION ALL SELECT 'abm_email', abm_email FROM request_lines
  UNION ALL SELECT 'zbm_email', zbm_email FROM request_lines
  UNION ALL SELECT 'email', email FROM division_directory)
WHERE value IS NOT NULL AND NOT (
  length(value) - length(replace(value, '@', '')) = 1
  AND regexp_full_match(value, '[^@ \t;]+@[^@ \t;]+\\.[^@ \t;]+'))
GROUP BY source, value"""

_LABEL_MONTH = f"""COALESCE(
  CASE WHEN regexp_full_match(month, '\\d{{4}}-\\d{{2}}') THEN try_cast(month || '-01' AS DATE) END,
  CASE WHEN regexp_full_match(month, '({_MONTHS})-\\d{{2}}') THEN try_cast(printf('20%s-%02d-01', split_part(month, '-', 2),
    list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], split_part(month, '-', 1))) AS DATE) END)"""

MONTH_LABEL_MISMATCH_SQL = f"""
SELECT month, request_month, count(*) AS lines FROM (
  SELECT month, {_LABEL_MONTH} AS label_month, date_trunc('month', request_day)::DATE AS request_month FROM {_DAYS})
WHERE label_month IS NOT NULL AND request_month IS NOT NULL AND label_month <> request_month GROUP BY ALL"""

DATE_ORDER_ANOMALIES_SQL = f"""
SELECT row_id, 'dispatch_before_request' AS anomaly FROM {_DAYS} WHERE dispatch_day < request_day
UNION ALL SELECT row_id, 'delivery_before_dispatch' FROM {_DAYS} WHERE delivery_day < dispatch_day
UNION ALL SELECT row_id, 'after_run_date' FROM {_DAYS}
  WHERE request_day > DATE '{RUN_DATE}' OR dispatch_day > DATE '{RUN_DATE}' OR delivery_day > DATE '{RUN_DATE}'"""

AGING_OPEN_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT request_id, arg_min_null(tbm_code, row_id) AS tbm_code,
    count(*) FILTER (WHERE request_status IN ('Request Raised', 'Action pending / In Process', 'On hold')) AS open_lines,
    min(request_day) AS oldest_request_day, DATE '{RUN_DATE}' - min(request_day) AS age_days
  FROM {_DAYS} WHERE request_id IS NOT NULL GROUP BY request_id)
WHERE open_lines > 0 AND oldest_request_day IS NOT NULL AND age_days >= {params.MIN_AGE_DAYS}"""

STALE_IN_TRANSIT_SQL = f"""
SELECT row_id, request_id, transporter_name, docket_number, dispatch_day, DATE '{RUN_DATE}' - dispatch_day AS days_in_transit
FROM {_DAYS} WHERE request_status = 'Dispatched & In Transit' AND dispatch_day IS NOT NULL
  AND DATE '{RUN_DATE}' - dispatch_day > {params.MAX_TRANSIT_DAYS}"""

LATE_ARRIVING_LINES_SQL = f"""
SELECT row_id, request_day, seen_max, seen_max - request_day AS lag FROM (
  SELECT row_id, request_day, max(request_day) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM {_DAYS})
WHERE request_day IS NOT NULL AND seen_max IS NOT NULL AND seen_max - request_day > {params.LAG_DAYS}"""

DIRECTORY_COVERAGE_SQL = """
WITH l AS (SELECT division_code, count(*) AS lines FROM request_lines WHERE division_code IS NOT NULL GROUP BY 1),
d AS (SELECT division_code, count(*) AS entries, count(email) AS addresses FROM division_directory WHERE division_code IS NOT NULL GROUP BY 1)
SELECT coalesce(l.division_code, d.division_code) AS division_code, coalesce(lines, 0) AS lines, coalesce(addresses, 0) AS addresses,
  CASE WHEN coalesce(lines, 0) > 0 AND coalesce(entries, 0) = 0 THEN 'missing_in_directory'
       WHEN coalesce(lines, 0) > 0 AND coalesce(addresses, 0) = 0 THEN 'no_address'
       WHEN coalesce(lines, 0) = 0 THEN 'no_requests' ELSE 'ok' END AS state
FROM l FULL OUTER JOIN d ON l.division_code = d.division_code"""

CC_RULE_COVERAGE_SQL = """
WITH l AS (SELECT affiliate, count(*) AS lines FROM request_lines WHERE affiliate IS NOT NULL GROUP BY 1)
SELECT coalesce(l.affiliate, r.affiliate) AS affiliate, coalesce(lines, 0) AS lines, r.affiliate IS NOT NULL AS has_rule, r.cc_addr,
  CASE WHEN r.affiliate IS NULL THEN 0 ELSE len(list_filter(list_transform(string_split(coalesce(r.cc_addr, ''), ';'), lambda x: trim(x)), lambda x: x <> '')) END AS cc_count
FROM l FULL OUTER JOIN cc_rules r ON l.affiliate = r.affiliate"""

FIRST_PER_GROUP_SQL = """
SELECT abm_code, min(row_id) AS first_row_id, arg_min_null(abm_email, row_id) AS abm_email,
  arg_min_null(abm_territory, row_id) AS abm_territory, arg_min_null(zbm_email, row_id) AS zbm_email
FROM request_lines WHERE abm_code IS NOT NULL GROUP BY abm_code"""

_REQUEST_COLUMNS = ["row_id"] + [c.strip() for c in _ALL_BUT_ROW_ID.split(",")]
_NUMBER_COLUMNS = ("row_id", "division_code", "requested_quantity")
_UNPIVOTED = " UNION ALL ".join(
    f"SELECT '{c}' AS name, CAST({c} AS VARCHAR) AS value, {str(c not in _NUMBER_COLUMNS).lower()} AS is_text FROM request_lines"
    for c in _REQUEST_COLUMNS
)

COLUMN_PROFILE_SQL = f"""
SELECT name AS "column", count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE is_text AND value = '') AS empties,
  count(*) FILTER (WHERE is_text AND length(value) > 0 AND replace(value, ' ', '') = '') AS blanks,
  count(DISTINCT value) AS distinct_values,
  min(CASE WHEN is_text THEN length(value) END) AS min_length, max(CASE WHEN is_text THEN length(value) END) AS max_length
FROM ({_UNPIVOTED}) GROUP BY name"""

JOIN_ADDRESSES_SQL = """
SELECT division_code, coalesce(string_agg(email, '; ' ORDER BY row_id), '') AS to_addr,
  count(email) AS n_addresses, count(*) - count(email) AS n_null
FROM division_directory WHERE division_code IS NOT NULL GROUP BY division_code"""

LOOKUP_RECIPIENTS_SQL = """
WITH d AS (SELECT division_code, coalesce(string_agg(email, '; ' ORDER BY row_id), '') AS to_addr, count(email) AS recipients,
             arg_min_null(division_name, row_id) AS directory_name
           FROM division_directory WHERE division_code IS NOT NULL GROUP BY division_code)
SELECT c.division_code, d.division_code IS NOT NULL AS in_directory, coalesce(d.to_addr, '') AS to_addr,
  coalesce(d.recipients, 0) AS recipients, d.directory_name
FROM (SELECT DISTINCT division_code FROM request_lines WHERE division_code IS NOT NULL) c LEFT JOIN d USING (division_code)"""

_HEAD_CODES = """(SELECT division_code, min(affiliate) AS affiliate FROM request_lines
  WHERE affiliate IS NOT NULL AND division_code IS NOT NULL AND division_name IS NOT NULL GROUP BY division_code)"""

ROUTE_BY_RULES_SQL = f"""
SELECT h.division_code, h.affiliate, r.cc_addr, '{params.BCC_ADDR}' AS bcc_addr
FROM {_HEAD_CODES} h LEFT JOIN cc_rules r ON r.affiliate = h.affiliate"""

DETAIL_FOR_GROUPS_SQL = f"SELECT row_id, division_code FROM request_lines WHERE division_code IN (SELECT division_code FROM {_HEAD_CODES})"

NEST_ROWS_SQL = """
SELECT tbm_code, list({'row_id': row_id, 'request_id': request_id, 'request_status': request_status} ORDER BY row_id) AS lines,
  count(*) AS n
FROM request_lines WHERE tbm_code IS NOT NULL GROUP BY tbm_code"""


def _esc(e: str) -> str:
    return (f"coalesce(replace(replace(replace(replace(replace(CAST({e} AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#39;'), '')")


_TERRITORY_CELLS = [
    "affiliate", _disp("request_day"), "request_id", "doctor_code", "sap_customer_code", "doctor_name", "item_code", "sku",
    "CAST(requested_quantity AS VARCHAR)", "coalesce(docket_number, '-')", "coalesce(transporter_name, '-')",
    f"coalesce({_disp('dispatch_day')}, '-')", f"coalesce({_disp('delivery_day')}, '-')", "request_status",
    "coalesce(rto_reason, '-')",
]
_TR = "'<tr>' || " + " || ".join(f"'<td>' || {_esc(c)} || '</td>'" for c in _TERRITORY_CELLS) + " || '</tr>'"

_TABLE_ROWS = f"""(SELECT tbm_code, string_agg({_TR}, '' ORDER BY row_id) AS table_rows, count(*) AS n_rows
  FROM {_DAYS} WHERE tbm_code IS NOT NULL GROUP BY tbm_code)"""

RENDER_HTML_SQL = f"SELECT * FROM {_TABLE_ROWS}"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SUBJECT = _lit(f"{params.SUBJECT_PREFIX} as of {RUN_DATE}")


def _usable_sql(c: str) -> str:
    return f"coalesce({c} IS NOT NULL AND {c} <> '' AND {c} <> '0', false)"


_DIGEST_HEADERS = "<tr>" + "".join(f"<th>{label}</th>" for _, _, label in TERRITORY_LAYOUT) + "</tr>"
TERRITORY_DIGEST_SQL = f"""
SELECT 'territory' AS report, DATE '{RUN_DATE}' AS run_date, f.tbm_code AS group_key, f.to_addr,
  CAST(NULL AS VARCHAR) AS cc_addr, CAST(NULL AS VARCHAR) AS bcc_addr, {_lit(params.SENDER)} AS sender, {_SUBJECT} AS subject,
  {_lit(params.DIGEST_HEADER + '<table>' + _DIGEST_HEADERS)} || t.table_rows || {_lit('</table>' + params.DIGEST_FOOTER)} AS html_body,
  CAST(NULL AS VARCHAR) AS attachment_name, t.n_rows AS row_count,
  CASE WHEN {_usable_sql('f.to_addr')} THEN 'send' ELSE 'hold' END AS action,
  CASE WHEN {_usable_sql('f.to_addr')} THEN NULL ELSE 'no_recipient' END AS hold_reason
FROM (SELECT tbm_code, arg_min_null(tbm_email, row_id) AS to_addr FROM request_lines WHERE tbm_code IS NOT NULL GROUP BY 1) f
JOIN {_TABLE_ROWS} t USING (tbm_code)"""


def _safe(e: str) -> str:
    return f"regexp_replace(coalesce({e}, ''), '[^A-Za-z0-9._-]', '_', 'g')"


def _book_name(label: str, key: str) -> str:
    return f"{_safe(label)} || '_' || {_safe(key)} || '_' || substr(sha256(coalesce({key}, '')), 1, 8) || '.xlsx'"


_KEPT = "(SELECT * FROM request_lines WHERE abm_code IS NOT NULL AND abm_email IS NOT NULL AND abm_email <> '' AND abm_email <> '0')"

AREA_REPORT_SQL = f"""
SELECT 'area' AS report, DATE '{RUN_DATE}' AS run_date, abm_code AS group_key,
  arg_min_null(abm_territory, row_id) AS abm_territory, arg_min_null(abm_email, row_id) AS to_addr,
  CASE WHEN {_usable_sql('arg_min_null(zbm_email, row_id)')} THEN arg_min_null(zbm_email, row_id) END AS cc_addr,
  CAST(NULL AS VARCHAR) AS bcc_addr, {_lit(params.SENDER)} AS sender, {_SUBJECT} AS subject, {_lit(params.AREA_BODY)} AS html_body,
  {_book_name('arg_min_null(abm_territory, row_id)', 'abm_code')} AS attachment_name,
  count(*) AS row_count, 'send' AS action, CAST(NULL AS VARCHAR) AS hold_reason
FROM {_KEPT} GROUP BY abm_code"""

SPLIT_LARGE_GROUPS_SQL = f"""
SELECT abm_code AS group_key, row_id,
  CAST(floor((row_number() OVER (PARTITION BY abm_code ORDER BY row_id) - 1) / {params.MAX_ROWS}) + 1 AS BIGINT) AS part,
  CAST(ceil(count(*) OVER (PARTITION BY abm_code) / {params.MAX_ROWS}) AS BIGINT) AS parts
FROM {_KEPT}"""

_AREA_HEADERS = [
    ("affiliate", "AFFILIATE", "affiliate"), ("division_code", "TBM Division", None), ("tbm_hq", "TBM HQ", "tbm_hq"),
    ("tbm_name", "TBM Name", "tbm_name"), ("requested_date", "Requested_Date", _disp("request_day")), ("month", "Month", "month"),
    ("request_id", "Request_ID", "request_id"), ("doctor_code", "Doctor_Code", "doctor_code"),
    ("sap_customer_code", "SAP_Customer_Code", "sap_customer_code"), ("doctor_name", "Doctor_Name", "doctor_name"),
    ("item_code", "Item_Code", "item_code"), ("sku_name", "SKU_Name", "sku"), ("requested_quantity", "Requested_Quantity", None),
    ("request_status", "Request_Status", "request_status"), ("dispatch_date", "Dispatch Date", f"coalesce({_disp('dispatch_day')}, '-')"),
    ("delivery_date", "Delivery Date", f"coalesce({_disp('delivery_day')}, '-')"), ("rto_reason", "Rto Reason", "coalesce(rto_reason, '-')"),
    ("docket_number", "Docket Number", "coalesce(docket_number, '-')"), ("transporter_name", "Transporter Name", "coalesce(transporter_name, '-')"),
]

COLUMN_WIDTHS_SQL = f"""
SELECT abm_code AS group_key, pos AS position, header, 2 + greatest(length(header), coalesce(max(length(cell)), 0)) AS width
FROM (SELECT *, {_day('request_date')} AS request_day, {_day('dispatch_date')} AS dispatch_day, {_day('delivery_date')} AS delivery_day
      FROM {_KEPT}) k,
  LATERAL (SELECT unnest([{', '.join(str(i + 1) for i in range(len(_AREA_HEADERS)))}]) AS pos,
                  unnest([{', '.join(_lit(h) for _, h, _ in _AREA_HEADERS)}]) AS header,
                  unnest([{', '.join('CAST(NULL AS VARCHAR)' if e is None else e for _, _, e in _AREA_HEADERS)}]) AS cell)
GROUP BY abm_code, pos, header"""

HELD_GROUPS_SQL = f"""
SELECT 'territory' AS report, tbm_code AS group_key, 'no_recipient' AS hold_reason, count(*) AS lines
FROM request_lines WHERE tbm_code IS NOT NULL GROUP BY tbm_code HAVING NOT {_usable_sql('arg_min_null(tbm_email, row_id)')}
UNION ALL
SELECT 'division', CAST(h.division_code AS VARCHAR),
  CASE WHEN d.division_code IS NULL THEN 'no_directory_entry' ELSE 'no_recipient' END,
  (SELECT count(*) FROM request_lines r WHERE r.division_code = h.division_code)
FROM {_HEAD_CODES} h LEFT JOIN (SELECT division_code, count(email) AS n FROM division_directory GROUP BY 1) d USING (division_code)
WHERE d.division_code IS NULL OR d.n = 0
UNION ALL
SELECT 'area', abm_code, 'no_recipient', count(*) FROM request_lines WHERE abm_code IS NOT NULL GROUP BY abm_code
HAVING NOT bool_or({_usable_sql('abm_email')})"""

CLEAN_REQUESTS_SQL = f"SELECT * FROM {_DAYS}"

# The streaming summary ends equal to the batch summary over the whole table.
STREAMING_DIVISION_SUMMARY_SQL = DIVISION_SUMMARY_SQL

_SUMMARY_COLUMNS = ["affiliate", "division_code", "division_name"] + _MEASURES
_HEADER_ROW = "<tr>" + "".join(f"<th>{c}</th>" for c in _SUMMARY_COLUMNS) + "</tr>"
_SUMMARY_TR = "'<tr>' || " + " || ".join(f"'<td>' || {_esc(c)} || '</td>'" for c in _SUMMARY_COLUMNS) + " || '</tr>'"

DIVISION_REPORT_SQL = f"""
WITH heads AS {_HEADS},
firsts AS (SELECT division_code, min(affiliate) AS affiliate, first(division_name ORDER BY affiliate, division_name) AS head_name,
             string_agg({_SUMMARY_TR}, '' ORDER BY affiliate, division_name) AS body_rows
           FROM heads GROUP BY division_code),
dir AS (SELECT division_code, coalesce(string_agg(email, '; ' ORDER BY row_id), '') AS to_addr,
          arg_min_null(division_name, row_id) AS directory_name
        FROM division_directory WHERE division_code IS NOT NULL GROUP BY division_code),
counts AS (SELECT division_code, count(*) AS row_count FROM request_lines WHERE division_code IS NOT NULL GROUP BY 1),
j AS (SELECT f.*, d.division_code IS NOT NULL AS in_directory, coalesce(d.to_addr, '') AS to_addr,
        coalesce(d.directory_name, f.head_name) AS name, r.cc_addr, c.row_count
      FROM firsts f LEFT JOIN dir d USING (division_code) LEFT JOIN cc_rules r ON r.affiliate = f.affiliate
      JOIN counts c USING (division_code))
SELECT 'division' AS report, DATE '{RUN_DATE}' AS run_date, CAST(division_code AS VARCHAR) AS group_key, to_addr, cc_addr,
  {_lit(params.BCC_ADDR)} AS bcc_addr, {_lit(params.SENDER)} AS sender, coalesce(name, '') || ': ' || {_SUBJECT} AS subject,
  {_lit(params.DIVISION_HEADER + '<table>' + _HEADER_ROW)} || body_rows || '</table>' AS html_body,
  {_book_name("'division_' || coalesce(name, '')", 'CAST(division_code AS VARCHAR)')} AS attachment_name,
  row_count,
  CASE WHEN NOT in_directory OR to_addr = '' THEN 'hold' ELSE 'draft' END AS action,
  CASE WHEN NOT in_directory THEN 'no_directory_entry' WHEN to_addr = '' THEN 'no_recipient' END AS hold_reason
FROM j"""

_OUTBOX_COLUMNS = ("report, run_date, group_key, to_addr, cc_addr, bcc_addr, sender, subject, html_body, attachment_name, "
                   "row_count, action, hold_reason")

OUTBOX_BUILD_SQL = f"""
SELECT {_OUTBOX_COLUMNS} FROM ({TERRITORY_DIGEST_SQL})
UNION ALL SELECT {_OUTBOX_COLUMNS} FROM ({AREA_REPORT_SQL})
UNION ALL SELECT {_OUTBOX_COLUMNS} FROM ({DIVISION_REPORT_SQL})"""

# A resumed run ends exactly as one complete run.
RESUME_STOPPED_RUN_SQL = OUTBOX_BUILD_SQL

WRITE_RUN_SQL = f"SELECT report, run_date, group_key, attachment_name AS file_name, row_count FROM ({OUTBOX_BUILD_SQL})"

RECIPIENT_AUDIT_SQL = f"""
WITH live AS (SELECT * FROM ({OUTBOX_BUILD_SQL}) WHERE action <> 'hold'),
pairs AS (
  SELECT DISTINCT trim(a) AS address, role, report, group_key FROM (
    SELECT unnest(string_split(coalesce(to_addr, ''), ';')) AS a, 'to' AS role, report, group_key FROM live
    UNION ALL SELECT unnest(string_split(coalesce(cc_addr, ''), ';')), 'cc', report, group_key FROM live)
  WHERE trim(a) <> '')
SELECT address, role, report, group_key, count(*) OVER (PARTITION BY address, role) AS groups FROM pairs"""

# Export files.  Lines in the tables are well-formed CSV apart from blank, short and footer lines, so a
# field is a quoted run ("" inside) or a run without commas and quotes.
_FIELDS = """list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
  lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""

_LABEL_COLUMNS = {
    "affiliate": "affiliate", "division code": "division_code", "division name": "division_name", "tbm hq": "tbm_hq",
    "tbm code": "tbm_code", "tbm name": "tbm_name", "tbm email": "tbm_email", "request date": "request_date", "month": "month",
    "request id": "request_id", "doctor code": "doctor_code", "sap code": "sap_customer_code", "doctor name": "doctor_name",
    "item code": "item_code", "sku name": "sku", "quantity": "requested_quantity", "status": "request_status",
    "dispatch date": "dispatch_date", "delivery date": "delivery_date", "rto reason": "rto_reason", "docket no": "docket_number",
    "transporter": "transporter_name",
}
_LABEL_CASE = "CASE lower(label) " + " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in _LABEL_COLUMNS.items()) + " END"

_HEADER_LABELS = f"""(SELECT file_name, CAST(generate_subscripts(labels, 1) AS BIGINT) AS position, unnest(labels) AS label
  FROM (SELECT file_name, {_FIELDS} AS labels FROM export_lines WHERE line_no = 1))"""

RENAME_EXPORT_HEADERS_SQL = f"""
WITH l AS (SELECT file_name, position, label, {_LABEL_CASE} AS column_name FROM {_HEADER_LABELS}),
std AS (SELECT unnest([{', '.join(_lit(x) for x in _LABEL_COLUMNS)}]) AS key)
SELECT file_name, position, label, column_name, false AS missing FROM l
UNION ALL
SELECT f.file_name, CAST(NULL AS BIGINT), s.label, s.column_name, true
FROM (SELECT DISTINCT file_name FROM l) f CROSS JOIN (SELECT unnest([{', '.join(_lit(x) for x in [
    "Affiliate", "Division Code", "Division Name", "TBM HQ", "TBM Code", "TBM Name", "TBM Email", "Request Date", "Month",
    "Request ID", "Doctor Code", "SAP Code", "Doctor Name", "Item Code", "SKU Name", "Quantity", "Status", "Dispatch Date",
    "Delivery Date", "RTO Reason", "Docket No", "Transporter"])}]) AS label,
    unnest([{', '.join(_lit(v) for v in _LABEL_COLUMNS.values())}]) AS column_name) s
WHERE lower(s.label) NOT IN (SELECT lower(l2.label) FROM l l2 WHERE l2.file_name = f.file_name)"""

_CLASSIFIED = f"""(
  SELECT b.row_id, b.file_name, b.line_no, b.line, b.fields, h.names,
    CASE WHEN b.line = '' THEN 'blank' WHEN h.names IS NOT NULL AND len(b.fields) = len(h.names) THEN 'record' ELSE 'bad' END AS kind
  FROM (SELECT row_id, file_name, line_no, line, {_FIELDS} AS fields FROM export_lines WHERE line_no > 1) b
  LEFT JOIN (SELECT file_name, list_transform({_FIELDS}, lambda label: {_LABEL_CASE}) AS names
             FROM export_lines WHERE line_no = 1) h USING (file_name))"""


def _export_value(col: str) -> str:
    raw = f"CASE WHEN list_position(names, {_lit(col)}) > 0 THEN fields[list_position(names, {_lit(col)})] END"
    val = f"CASE WHEN {raw} NOT IN ('', 'NA', 'N/A', 'null', '#N/A') THEN {raw} END"
    if col in ("division_code", "requested_quantity"):
        return f"CASE WHEN regexp_full_match({val}, '[+-]?[0-9]+') THEN try_cast({val} AS BIGINT) END"
    return val


INGEST_EXPORT_FILES_SQL = f"""SELECT file_name, line_no, {', '.join(f'{_export_value(c)} AS {c}' for c in _LABEL_COLUMNS.values())}
FROM {_CLASSIFIED} WHERE kind = 'record'"""

# The streaming ingest ends with exactly the batch ingest's records.
STREAMING_EXPORT_INGEST_SQL = INGEST_EXPORT_FILES_SQL

EXPORT_FILE_AUDIT_SQL = f"""
WITH f AS (SELECT file_name, min(received_at) AS received_at, count(*) AS lines FROM export_lines GROUP BY 1),
h AS (SELECT file_name, count(DISTINCT {_LABEL_CASE}) AS known, count(*) FILTER (WHERE {_LABEL_CASE} IS NULL) AS extra_labels
      FROM {_HEADER_LABELS} GROUP BY 1),
k AS (SELECT file_name, count(*) FILTER (WHERE kind = 'record') AS records, count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
        count(*) FILTER (WHERE kind = 'bad') AS bad_lines FROM {_CLASSIFIED} GROUP BY 1)
SELECT f.file_name, f.received_at, f.lines, coalesce(h.known, 0) = 22 AS header_ok, coalesce(h.extra_labels, 0) AS extra_labels,
  coalesce(k.records, 0) AS records, coalesce(k.blank_lines, 0) AS blank_lines, coalesce(k.bad_lines, 0) AS bad_lines
FROM f LEFT JOIN h USING (file_name) LEFT JOIN k USING (file_name)"""

_NOT_EXPORTED = ["abm_code", "abm_name", "abm_territory", "abm_email", "zbm_code", "zbm_email", "invoice_number"]
EXPORT_RECORDS_TO_REQUESTS_SQL = f"""
SELECT row_id, {', '.join(f'{_export_value(c)} AS {c}' for c in _LABEL_COLUMNS.values())},
  {', '.join(f'CAST(NULL AS VARCHAR) AS {c}' for c in _NOT_EXPORTED)}
FROM {_CLASSIFIED} WHERE kind = 'record'"""

REPORTS_FROM_EXPORT_FILES_SQL = f"""
WITH request_lines AS MATERIALIZED ({EXPORT_RECORDS_TO_REQUESTS_SQL})
SELECT {_OUTBOX_COLUMNS} FROM ({TERRITORY_DIGEST_SQL}) UNION ALL SELECT {_OUTBOX_COLUMNS} FROM ({DIVISION_REPORT_SQL})"""

_NAMED = {"territory": params.PILOT_CODES, "area": params.PILOT_AREA_CODES, "division": params.PILOT_DIVISION_CODES}
PILOT_RUN_SQL = f"""SELECT * FROM ({OUTBOX_BUILD_SQL}) WHERE (report, group_key) IN (
  {', '.join(f"('{report}', '{code}')" for report, codes in _NAMED.items() for code in codes)})"""

WEEKLY_BACKLOG_SQL = f"""
WITH r AS (
  SELECT division_code, request_id, min(request_day) AS raised_day, min(dispatch_day) AS sent_day,
    bool_or(coalesce(request_status IN ('Request Raised', 'Action pending / In Process', 'On hold'), false)) AS still_open
  FROM {_DAYS} WHERE division_code IS NOT NULL AND request_id IS NOT NULL
  GROUP BY ALL HAVING min(request_day) IS NOT NULL),
w AS (
  SELECT division_code, CAST(unnest(generate_series(date_trunc('week', min(raised_day)), date_trunc('week', DATE '{RUN_DATE}'), INTERVAL 7 DAY)) AS DATE) AS week
  FROM r GROUP BY 1)
SELECT w.division_code, w.week,
  count(*) FILTER (WHERE raised_day BETWEEN week AND week + 6) AS raised,
  count(*) FILTER (WHERE sent_day BETWEEN week AND week + 6) AS dispatched,
  count(*) FILTER (WHERE raised_day <= week + 6 AND (sent_day > week + 6 OR (sent_day IS NULL AND still_open))) AS waiting
FROM w JOIN r USING (division_code) GROUP BY ALL"""

DOUBLE_REQUESTS_SQL = f"""
WITH r AS (SELECT * FROM {_DAYS} WHERE request_id IS NOT NULL),
d AS (SELECT request_id, min(request_day) AS day FROM r GROUP BY 1 HAVING min(request_day) IS NOT NULL),
w AS (SELECT doctor_code, item_code, request_id,
    bool_and(coalesce(request_status IN ('Request Raised', 'Action pending / In Process', 'On hold'), false)) AS can_stop
  FROM r WHERE doctor_code IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(request_id) OVER k AS previous_id, day - lag(day) OVER k AS gap_days
  FROM w JOIN d USING (request_id) WINDOW k AS (PARTITION BY doctor_code, item_code ORDER BY day, request_id))
SELECT doctor_code, item_code, request_id, previous_id, gap_days, can_stop FROM p WHERE gap_days <= {params.REPEAT_DAYS}"""

# The hierarchy entry of each territory manager that counts on a day.
_ENTRY = """(SELECT {row}, arg_max(e, (e.valid_from, e.row_id)) AS e FROM {lines}
  JOIN (SELECT * REPLACE (CAST(valid_from AS DATE) AS valid_from) FROM sales_hierarchy) e ON e.tbm_code = l.tbm_code AND e.valid_from <= {day}
  GROUP BY ALL)"""
_MANAGERS = ["abm_code", "abm_name", "abm_territory", "abm_email", "zbm_code", "zbm_email"]
AREA_REPORT_FROM_EXPORT_FILES_SQL = f"""
WITH exported AS MATERIALIZED ({EXPORT_RECORDS_TO_REQUESTS_SQL}),
entries AS {_ENTRY.format(row='l.row_id', lines='exported l', day=f"coalesce({_day('l.request_date')}, DATE '{RUN_DATE}')")},
request_lines AS MATERIALIZED (
  SELECT x.* REPLACE ({', '.join(f'e.{c} AS {c}' for c in _MANAGERS)}) FROM exported x LEFT JOIN entries USING (row_id))
SELECT * FROM ({AREA_REPORT_SQL})"""

OPEN_REQUESTS_AFTER_MOVES_SQL = f"""
WITH present AS {_ENTRY.format(row='l.tbm_code', lines='(SELECT DISTINCT tbm_code FROM request_lines) l', day=f"DATE '{RUN_DATE}'")}
SELECT request_id, r.tbm_code, r.abm_code AS former_abm, e.abm_code AS present_abm, e.abm_email AS present_email, min(request_day) AS first_day
FROM {_DAYS} r JOIN present p ON p.tbm_code = r.tbm_code
WHERE request_id IS NOT NULL AND r.abm_code IS NOT NULL AND e.abm_code IS DISTINCT FROM r.abm_code
  AND request_status IN ('Request Raised', 'Action pending / In Process', 'On hold', 'Dispatched & In Transit')
GROUP BY ALL"""

_LINKING = "{0} IS NOT NULL AND trim({0}) <> '' AND {0} <> '0'"
MERGE_DOCTOR_ACCOUNTS_SQL = f"""
WITH RECURSIVE d AS MATERIALIZED (
  SELECT *, lower(regexp_replace(trim(doctor_name), ' +', ' ', 'g')) AS name_key FROM request_lines WHERE doctor_code IS NOT NULL),
k AS MATERIALIZED (
  SELECT DISTINCT doctor_code, 'sap' AS kind, sap_customer_code AS v, '' AS w FROM d WHERE {_LINKING.format('sap_customer_code')}
  UNION ALL SELECT DISTINCT doctor_code, 'name', tbm_hq, name_key FROM d WHERE {_LINKING.format('tbm_hq')} AND {_LINKING.format('name_key')}),
links AS MATERIALIZED (SELECT DISTINCT a.doctor_code AS a, b.doctor_code AS b FROM k a JOIN k b USING (kind, v, w) WHERE a.doctor_code <> b.doctor_code),
reach AS (SELECT DISTINCT doctor_code, doctor_code AS other FROM d UNION SELECT r.doctor_code, l.b FROM reach r JOIN links l ON l.a = r.other),
accounts AS MATERIALIZED (SELECT doctor_code, min(other) AS account FROM reach GROUP BY 1)
SELECT doctor_code, account, codes, requests FROM accounts JOIN (
  SELECT account, count(DISTINCT doctor_code) AS codes, count(DISTINCT request_id) AS requests FROM d JOIN accounts USING (doctor_code) GROUP BY 1) USING (account)"""
