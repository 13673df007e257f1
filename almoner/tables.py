"""Registry of the raw tables: declared columns and types, keys, widths and references.

Every raw table is flat. Ids are strings, money and hours are doubles, and times
are UTC timestamps. The key of each table is its first column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, I, TS, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType(), T.DateType()


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    # Warehouse column widths in characters, checked by length_violations.
    widths: dict[str, int] = field(default_factory=dict)
    # Whether NULL keys are copied to the error table during ingest.
    key_checked: bool = True

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


ID_WIDTH, CODE_WIDTH, NAME_WIDTH = 36, 50, 100

DONATIONS = Table("donations", (
    ("donation_id", S), ("donor_id", S), ("donor_name", S), ("amount", D), ("currency", S),
    ("region", S), ("donation_method", S), ("project_id", S), ("campaign_id", S),
    ("donation_date", TS), ("file_landed_at", TS), ("source_file", S)),
    key="donation_id", key_checked=False,
    widths={"donation_id": ID_WIDTH, "donor_id": ID_WIDTH, "project_id": ID_WIDTH,
            "campaign_id": ID_WIDTH, "region": CODE_WIDTH, "donor_name": NAME_WIDTH})
PROJECTS = Table("projects", (
    ("project_id", S), ("project_name", S), ("description", S), ("region", S)),
    key="project_id",
    widths={"project_id": ID_WIDTH, "region": CODE_WIDTH, "project_name": NAME_WIDTH})
CAMPAIGNS = Table("campaigns", (
    ("campaign_id", S), ("title", S), ("project_id", S), ("start_date", DT), ("end_date", DT),
    ("target_amount", D)),
    key="campaign_id",
    widths={"campaign_id": ID_WIDTH, "project_id": ID_WIDTH, "title": NAME_WIDTH})
VOLUNTEERS = Table("volunteers", (
    ("volunteer_id", S), ("name", S), ("age", I), ("join_date", DT), ("project", S)),
    key="volunteer_id",
    widths={"volunteer_id": ID_WIDTH, "name": NAME_WIDTH})
VOLUNTEER_SHIFTS = Table("volunteer_shifts", (
    ("shift_id", S), ("volunteer_id", S), ("project_id", S), ("shift_date", DT),
    ("start_time", S), ("end_time", S), ("file_landed_at", TS)),
    key="shift_id", key_checked=False)
BENEFICIARIES = Table("beneficiaries", (
    ("beneficiary_id", S), ("name", S), ("age", I), ("location", S), ("project_id", S),
    ("aid_type", S)),
    key="beneficiary_id",
    widths={"beneficiary_id": ID_WIDTH, "project_id": ID_WIDTH, "aid_type": CODE_WIDTH})
TRANSACTIONS = Table("transactions", (
    ("transaction_id", S), ("donation_id", S), ("payment_provider", S), ("status", S),
    ("transaction_date", TS), ("file_landed_at", TS)),
    key="transaction_id",
    widths={"transaction_id": ID_WIDTH, "donation_id": ID_WIDTH,
            "payment_provider": CODE_WIDTH, "status": CODE_WIDTH})
CRM_DATA = Table("crm_data", (
    ("donor_id", S), ("donor_name", S), ("email", S), ("last_contact_date", TS),
    ("file_landed_at", TS)),
    key="donor_id",
    widths={"donor_id": ID_WIDTH, "donor_name": NAME_WIDTH, "email": NAME_WIDTH})
INBOX_FILES = Table("inbox_files", (
    ("file_id", T.LongType()), ("inbox", S), ("run_no", I), ("file_name", S),
    ("modified_at", TS), ("content", S)),
    key="file_id", key_checked=False)

RAW_TABLES = (DONATIONS, PROJECTS, CAMPAIGNS, VOLUNTEERS, VOLUNTEER_SHIFTS, BENEFICIARIES,
              TRANSACTIONS, CRM_DATA)
EXCHANGE_RATES = Table("exchange_rates", (
    ("currency", S), ("rate_date", T.DateType()), ("usd_rate", T.DoubleType()), ("published_at", TS)),
    key="currency", key_checked=False)
BY_NAME = {t.name: t for t in RAW_TABLES + (INBOX_FILES, EXCHANGE_RATES)}

# Foreign keys checked by foreign_key_violations: (child table, child column, parent table, parent column).
REFERENCES = (
    ("donations", "project_id", "projects", "project_id"),
    ("donations", "campaign_id", "campaigns", "campaign_id"),
    ("campaigns", "project_id", "projects", "project_id"),
    ("beneficiaries", "project_id", "projects", "project_id"),
    ("volunteer_shifts", "project_id", "projects", "project_id"),
    ("volunteer_shifts", "volunteer_id", "volunteers", "volunteer_id"),
    ("transactions", "donation_id", "donations", "donation_id"),
)

# The silver layout of donations renames the gift's own region (the donor's home town) so it
# never clashes with the project's region, and drops the landing file name.
SILVER_DONATION_COLUMNS = ("donation_id", "donor_id", "donor_name", "project_id", "campaign_id",
                           "amount", "donation_date", "currency", "donor_region",
                           "donation_method", "file_landed_at")
SILVER_SHIFT_COLUMNS = ("shift_id", "volunteer_id", "project_id", "shift_date", "start_ts",
                        "end_ts", "shift_duration_hours", "file_landed_at")
