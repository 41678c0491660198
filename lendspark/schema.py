"""Column lists and label sets of the loan export.

These values must match the loan export format and the repayment-status vocabulary used by
the marketplace, so they are stated once here and shared by every job.
"""

from __future__ import annotations

# The 41 text columns of a raw loan record, in export order.
RAW_COLUMNS: tuple[str, ...] = (
    "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate",
    "installment", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "annual_inc", "verification_status", "issue_d", "loan_status", "pymnt_plan", "desc",
    "purpose", "title", "zip_code", "addr_state", "dti", "delinq_2yrs", "earliest_cr_line",
    "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc",
    "out_prncp", "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
    "recoveries", "last_pymnt_d", "last_pymnt_amnt", "application_type",
    "pub_rec_bankruptcies",
)

# The twelve loan-term columns whose raw text forms the natural loan hash, in hash order.
KEY_COLUMNS: tuple[str, ...] = (
    "issue_d", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "annual_inc",
    "zip_code", "dti", "emp_title", "title", "revol_bal",
)

# Text written in place of a NULL key part before hashing (surrogate-key convention).
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Prefix of the two legacy statuses of loans that did not meet the credit policy.
LEGACY_PREFIX = "Does not meet the credit policy. Status:"

FULLY_PAID_STATUSES = ("Fully Paid", LEGACY_PREFIX + "Fully Paid")
DEFAULT_STATUSES = ("Charged Off", LEGACY_PREFIX + "Charged Off")
LATE_STATUSES = ("Late (31-120 days)", "Late (16-30 days)")
GRACE_STATUSES = ("In Grace Period",)
CURRENT_STATUSES = ("Current",)

# The eight loan_status values the mart accepts.
ACCEPTED_STATUSES: tuple[str, ...] = (
    "Fully Paid", "Charged Off", "Current", "Late (31-120 days)", "Late (16-30 days)",
    "In Grace Period", LEGACY_PREFIX + "Fully Paid", LEGACY_PREFIX + "Charged Off",
)

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Delivery-feed bookkeeping columns of loan_drops.
DROP_COLUMNS: tuple[str, ...] = ("drop_id", "file_name", "received_at")

# Staged column names, in output order, with their raw source column.
STAGED_FROM_RAW: tuple[tuple[str, str], ...] = (
    ("member_id", "member_id"),
    ("loan_amount", "loan_amnt"),
    ("funded_amount", "funded_amnt"),
    ("funded_amount_investors", "funded_amnt_inv"),
    ("installment", "installment"),
    ("term_months", "term"),
    ("interest_rate", "int_rate"),
    ("grade", "grade"),
    ("sub_grade", "sub_grade"),
    ("purpose", "purpose"),
    ("title", "title"),
    ("employer_title", "emp_title"),
    ("employment_length_raw", "emp_length"),
    ("home_ownership", "home_ownership"),
    ("annual_income", "annual_inc"),
    ("verification_status", "verification_status"),
    ("state", "addr_state"),
    ("zip_code", "zip_code"),
    ("dti", "dti"),
    ("delinquencies_2yrs", "delinq_2yrs"),
    ("earliest_credit_line_date", "earliest_cr_line"),
    ("inquiries_last_6mths", "inq_last_6mths"),
    ("open_accounts", "open_acc"),
    ("public_records", "pub_rec"),
    ("public_record_bankruptcies", "pub_rec_bankruptcies"),
    ("revolving_balance", "revol_bal"),
    ("revolving_utilization", "revol_util"),
    ("total_accounts", "total_acc"),
    ("loan_status", "loan_status"),
    ("application_type", "application_type"),
    ("issue_date", "issue_d"),
    ("outstanding_principal", "out_prncp"),
    ("total_payment", "total_pymnt"),
    ("total_received_principal", "total_rec_prncp"),
    ("total_received_interest", "total_rec_int"),
    ("total_received_late_fee", "total_rec_late_fee"),
    ("recoveries", "recoveries"),
    ("last_payment_date", "last_pymnt_d"),
    ("last_payment_amount", "last_pymnt_amnt"),
)

DOUBLE_COLUMNS = frozenset({
    "loan_amount", "funded_amount", "funded_amount_investors", "installment", "annual_income",
    "dti", "revolving_balance", "outstanding_principal", "total_payment",
    "total_received_principal", "total_received_interest", "total_received_late_fee",
    "recoveries", "last_payment_amount",
})
PERCENT_COLUMNS = frozenset({"interest_rate", "revolving_utilization"})
INT_COLUMNS = frozenset({
    "delinquencies_2yrs", "inquiries_last_6mths", "open_accounts", "public_records",
    "public_record_bankruptcies", "total_accounts",
})
MONTH_COLUMNS = frozenset({"earliest_credit_line_date", "issue_date", "last_payment_date"})

FACT_COLUMNS: tuple[str, ...] = (
    "loan_id", "borrower_id", "credit_profile_id", "product_id", "issue_date", "loan_amount",
    "funded_amount", "interest_rate", "installment", "outstanding_principal", "total_payment",
    "total_received_principal", "total_received_interest", "recoveries", "is_default",
    "is_fully_paid", "is_late", "is_current", "risk_status",
)
