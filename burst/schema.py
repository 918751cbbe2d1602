"""Declared schemas and the fixed vocabulary of the status reports.

Everything here is data that the operators take as arguments: column
names and types of the request export, the status and return-reason
texts that define the summary buckets, and the column layouts of the
three reports.  Keeping them in one place lets a team adapt the reports
to another export without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Request export: one row per requested item.  row_id is the export line
# number and stands for file order; every other column may be null.
REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("affiliate", T.StringType()),
    ("division_code", T.LongType()),
    ("division_name", T.StringType()),
    ("tbm_hq", T.StringType()),
    ("tbm_code", T.StringType()),
    ("tbm_name", T.StringType()),
    ("tbm_email", T.StringType()),
    ("abm_code", T.StringType()),
    ("abm_name", T.StringType()),
    ("abm_territory", T.StringType()),
    ("abm_email", T.StringType()),
    ("zbm_code", T.StringType()),
    ("zbm_email", T.StringType()),
    ("request_date", T.StringType()),
    ("month", T.StringType()),
    ("request_id", T.StringType()),
    ("doctor_code", T.StringType()),
    ("sap_customer_code", T.StringType()),
    ("doctor_name", T.StringType()),
    ("item_code", T.StringType()),
    ("sku", T.StringType()),
    ("requested_quantity", T.LongType()),
    ("request_status", T.StringType()),
    ("dispatch_date", T.StringType()),
    ("delivery_date", T.StringType()),
    ("rto_reason", T.StringType()),
    ("invoice_number", T.StringType()),
    ("docket_number", T.StringType()),
    ("transporter_name", T.StringType()),
]
REQUEST_SCHEMA = T.StructType([T.StructField(n, t, n != "row_id") for n, t in REQUEST_FIELDS])
REQUEST_COLUMNS = [n for n, _ in REQUEST_FIELDS]

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("division_code", T.LongType()),
        T.StructField("division_name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

CC_RULES_SCHEMA = T.StructType(
    [T.StructField("affiliate", T.StringType(), False), T.StructField("cc_addr", T.StringType())]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

HIERARCHY_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("tbm_code", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("abm_code", T.StringType()),
        T.StructField("abm_name", T.StringType()),
        T.StructField("abm_territory", T.StringType()),
        T.StructField("abm_email", T.StringType()),
        T.StructField("zbm_code", T.StringType()),
        T.StructField("zbm_email", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "request_lines": REQUEST_SCHEMA,
    "division_directory": DIRECTORY_SCHEMA,
    "cc_rules": CC_RULES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "sales_hierarchy": HIERARCHY_SCHEMA,
}

# The seven standard request statuses, as the export writes them.
STATUS_REQUEST_RAISED = "Request Raised"
STATUS_PENDING = "Action pending / In Process"
STATUS_ON_HOLD = "On hold"
STATUS_IN_TRANSIT = "Dispatched & In Transit"
STATUS_DELIVERED = "Delivered"
STATUS_RETURN = "Return"
STATUS_OUT_OF_STOCK = "Out of stock"
STANDARD_STATUSES = [
    STATUS_REQUEST_RAISED,
    STATUS_PENDING,
    STATUS_ON_HOLD,
    STATUS_IN_TRANSIT,
    STATUS_DELIVERED,
    STATUS_RETURN,
    STATUS_OUT_OF_STOCK,
]
# Statuses that come before dispatch; any other present status counts as dispatched.
PRE_DISPATCH_STATUSES = [STATUS_ON_HOLD, STATUS_REQUEST_RAISED, STATUS_PENDING]

# The three standard return (RTO) reasons; each begins with space, hyphen, space.
RTO_INCOMPLETE_ADDRESS = " - Incomplete Address"
RTO_NON_CONTACTABLE = " - Dr. Non contactable"
RTO_REFUSED = " - Doctor refused to accept"


@dataclass(frozen=True)
class Bucket:
    """A summary bucket: distinct requests whose line meets a predicate.

    kind is 'not_in' (column present and outside values), 'in' (column
    exactly one of values) or 'any' (every line).  Matching is exact: never trimmed or
    re-cased.
    """

    name: str
    column: str
    kind: str
    values: tuple[str, ...]


# The nine buckets of the division summary, in report order.
BUCKETS: list[Bucket] = [
    Bucket("dispatched", "request_status", "not_in", tuple(PRE_DISPATCH_STATUSES)),
    Bucket("pending", "request_status", "in", (STATUS_PENDING,)),
    Bucket("in_transit", "request_status", "in", (STATUS_IN_TRANSIT,)),
    Bucket("out_of_stock", "request_status", "in", (STATUS_OUT_OF_STOCK,)),
    Bucket("delivered", "request_status", "in", (STATUS_DELIVERED,)),
    Bucket("returned", "request_status", "in", (STATUS_RETURN,)),
    Bucket("incomplete_address", "rto_reason", "in", (RTO_INCOMPLETE_ADDRESS,)),
    Bucket("non_contactable", "rto_reason", "in", (RTO_NON_CONTACTABLE,)),
    Bucket("refused", "rto_reason", "in", (RTO_REFUSED,)),
]
BUCKET_NAMES = [b.name for b in BUCKETS]
HEAD_MEASURES = ["tbms", "doctors", "raised"]
SUMMARY_MEASURES = HEAD_MEASURES + BUCKET_NAMES
SUMMARY_KEYS = ["affiliate", "division_code", "division_name"]

# Report layouts: (output column, source column, display header).
# The area workbook has 19 columns; the division workbook the first 17.
AREA_LAYOUT: list[tuple[str, str, str]] = [
    ("affiliate", "affiliate", "AFFILIATE"),
    ("division_code", "division_code", "TBM Division"),
    ("tbm_hq", "tbm_hq", "TBM HQ"),
    ("tbm_name", "tbm_name", "TBM Name"),
    ("requested_date", "request_day", "Requested_Date"),
    ("month", "month", "Month"),
    ("request_id", "request_id", "Request_ID"),
    ("doctor_code", "doctor_code", "Doctor_Code"),
    ("sap_customer_code", "sap_customer_code", "SAP_Customer_Code"),
    ("doctor_name", "doctor_name", "Doctor_Name"),
    ("item_code", "item_code", "Item_Code"),
    ("sku_name", "sku", "SKU_Name"),
    ("requested_quantity", "requested_quantity", "Requested_Quantity"),
    ("request_status", "request_status", "Request_Status"),
    ("dispatch_date", "dispatch_day", "Dispatch Date"),
    ("delivery_date", "delivery_day", "Delivery Date"),
    ("rto_reason", "rto_reason", "Rto Reason"),
    ("docket_number", "docket_number", "Docket Number"),
    ("transporter_name", "transporter_name", "Transporter Name"),
]
DIVISION_LAYOUT = AREA_LAYOUT[:17]
# Cells of the territory digest table, in display order.
TERRITORY_LAYOUT: list[tuple[str, str, str]] = [
    ("affiliate", "affiliate", "Affiliate"),
    ("requested_date", "request_day", "Requested Date"),
    ("request_id", "request_id", "Request ID"),
    ("doctor_code", "doctor_code", "Doctor Code"),
    ("sap_customer_code", "sap_customer_code", "SAP Customer Code"),
    ("doctor_name", "doctor_name", "Doctor Name"),
    ("item_code", "item_code", "Item Code"),
    ("sku_name", "sku", "SKU Name"),
    ("requested_quantity", "requested_quantity", "Requested Quantity"),
    ("docket_number", "docket_number", "Docket Number"),
    ("transporter_name", "transporter_name", "Transporter Name"),
    ("dispatch_date", "dispatch_day", "Dispatch Date"),
    ("delivery_date", "delivery_day", "Delivery Date"),
    ("request_status", "request_status", "Request Status"),
    ("rto_reason", "rto_reason", "Rto Reason"),
]
# Columns each layout shows as '-' when missing.
AREA_PLACEHOLDER_COLUMNS = ["dispatch_date", "delivery_date", "rto_reason", "docket_number", "transporter_name"]
DIVISION_PLACEHOLDER_COLUMNS = ["dispatch_date", "delivery_date"]
TERRITORY_PLACEHOLDER_COLUMNS = ["dispatch_date", "delivery_date", "docket_number", "transporter_name", "rto_reason"]
# Columns written as number cells in workbooks.
NUMBER_CELL_COLUMNS = {"division_code", "requested_quantity"}

# Header labels that the source system gives the request columns in its workbooks and CSV files.
SOURCE_LABELS = {
    "AFFILIATE": "affiliate",
    "TBM Division": "division_code",
    "DIV_NAME": "division_name",
    "TBM HQ": "tbm_hq",
    "Input Sample Request: Created Alias": "tbm_code",
    "Input Sample Request: Created By": "tbm_name",
    "TBM EMAIL_ID": "tbm_email",
    "ABM Emp Code": "abm_code",
    "ABM Name": "abm_name",
    "ABM Terr Code": "abm_territory",
    "ABM EMAIL_ID": "abm_email",
    "ZBM Emp Code": "zbm_code",
    "ZBM EMAIL_ID": "zbm_email",
    "Request Date": "request_date",
    "Date": "request_date",
    "Month": "month",
    "Assigned Request Ids": "request_id",
    "Doctor: Customer Code": "doctor_code",
    "Doctor: SAP Customer Code(New)": "sap_customer_code",
    "Doctor: Account Name": "doctor_name",
    "Item Code": "item_code",
    "SKU": "sku",
    "Requested Quantity": "requested_quantity",
    "Request Status": "request_status",
    "Dispatch Date": "dispatch_date",
    "Delivery Date": "delivery_date",
    "Rto Reason": "rto_reason",
    "Invoice #": "invoice_number",
    "Docket Number": "docket_number",
    "Transporter Name": "transporter_name",
}

# Header labels of the workbook that lists each division's recipients.
RECIPIENT_LABELS = {"Email id": "email", "Division Code": "division_code", "Division Name": "division_name"}

# The 22 standard header labels of the division export files, in order.
STANDARD_EXPORT_LABELS = [
    "Affiliate",
    "Division Code",
    "Division Name",
    "TBM HQ",
    "TBM Code",
    "TBM Name",
    "TBM Email",
    "Request Date",
    "Month",
    "Request ID",
    "Doctor Code",
    "SAP Code",
    "Doctor Name",
    "Item Code",
    "SKU Name",
    "Quantity",
    "Status",
    "Dispatch Date",
    "Delivery Date",
    "RTO Reason",
    "Docket No",
    "Transporter",
]
# Labels whose column name is not simply the lower-cased label with underscores.
EXPORT_LABEL_OVERRIDES = {
    "sap code": "sap_customer_code",
    "sku name": "sku",
    "quantity": "requested_quantity",
    "status": "request_status",
    "docket no": "docket_number",
    "transporter": "transporter_name",
}


def export_column_name(label: str) -> str:
    """Column name for a standard export label (case ignored)."""
    key = label.lower()
    return EXPORT_LABEL_OVERRIDES.get(key, key.replace(" ", "_"))


EXPORT_COLUMNS = [export_column_name(lbl) for lbl in STANDARD_EXPORT_LABELS]
EXPORT_LONG_COLUMNS = {"division_code", "requested_quantity"}
# Field texts that the export writes for a missing value.
EXPORT_NULL_TOKENS = ["", "NA", "N/A", "null", "#N/A"]

# Outbox: one addressed message per report group and run date.
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("to_addr", T.StringType()),
        T.StructField("cc_addr", T.StringType()),
        T.StructField("bcc_addr", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("html_body", T.StringType()),
        T.StructField("attachment_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("hold_reason", T.StringType()),
    ]
)
OUTBOX_COLUMNS = [f.name for f in OUTBOX_SCHEMA.fields]

# Most rows one worksheet can hold below its header row.
SHEET_MAX_DATA_ROWS = 1_048_575
