"""Schema definitions for the billing tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
NUMBER = DoubleType()
INSTANT = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without(schema: StructType, field_name: str) -> StructType:
    return StructType([field for field in schema if field.name != field_name])


REGISTRY = _schema(
    customer_id=ID,
    signup_date=DATE,
    area_code=TEXT,
    is_individual=TEXT,
    segment=TEXT,
    email_domain=TEXT,
    company_size=TEXT,
    postal_prefix=TEXT,
)
MONTHLY_PROFILE = _schema(
    customer_id=ID, ref_month=DATE, prev_income=NUMBER, headcount=NUMBER
)
INVOICES = _schema(
    invoice_id=ID,
    customer_id=ID,
    ref_month=DATE,
    issue_date=DATE,
    due_date=DATE,
    paid_date=DATE,
    amount=NUMBER,
    rate=NUMBER,
)
OPEN_INVOICES = without(INVOICES, "paid_date")
EXPORT_LINES = _schema(line_id=ID, file_kind=TEXT, file_name=TEXT, line_text=TEXT)
BUREAU_SCORES = _schema(invoice_id=ID, scorer=TEXT, score=NUMBER)
PROFILE_UPDATES = _schema(
    update_id=ID,
    customer_id=ID,
    ref_month=DATE,
    prev_income=NUMBER,
    headcount=NUMBER,
    sent_at=INSTANT,
)
PAYMENT_NOTICES = _schema(notice_id=ID, invoice_id=ID, paid_date=DATE, sent_at=INSTANT)

SCHEMAS_BY_TABLE = {
    "registry": REGISTRY,
    "monthly_profile": MONTHLY_PROFILE,
    "invoices": INVOICES,
    "open_invoices": OPEN_INVOICES,
    "export_lines": EXPORT_LINES,
    "bureau_scores": BUREAU_SCORES,
    "profile_updates": PROFILE_UPDATES,
    "payment_notices": PAYMENT_NOTICES,
}

CUSTOMER_MONTH_KEYS = ["customer_id", "ref_month"]
INVOICE_KEYS = ["invoice_id", "customer_id", "ref_month"]
PROFILE_MEASURES = ["prev_income", "headcount"]
# Invoice IDs are assigned at export and are not chronological, so they are only used as a tiebreaker.
TIME_ORDER = ["ref_month", "invoice_id"]
