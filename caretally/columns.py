"""Constants for the column names used throughout the library."""

ROW_SEQ = "row_seq"
ENTERED_AT = "entered_at"

PARTICIPANT = "participant_id"
BIRTH_DATE = "participant_date_of_birth"
AGE_CODE = "participant_funder_age_group_code"
NEED = "participant_ohrs_special_needs"
LANGUAGE = "participant_preferred_language"

CENTRE = "funder_service_code"
SERVICE = "service_name"
ACCOUNT = "funder_statistical_account_code"
STATISTIC = "statistic"
RECIPIENT = "sr_code"

ENROLLMENT = "service_enrollment_id"
STATUS = "service_status"
STATUS_START = "service_status_start_date"
STATUS_END = "service_status_end_date"
DECISION_DATE = "service_decision_date"
REASON = "service_status_reason"
FIRST_CONTACT = "service_first_direct_activity"
WORKER = "service_worker_id"

ACTIVITY_DATE = "activity_date"
ACTIVITY_TYPE = "activity_type"
SETTING = "activity_individual_group"
SESSION = "activity_group_id"
MINUTES = "activity_duration"
UNITS = "activity_count"
STAFF = "activity_worker_count"

GRAIN = "grain"
DATE = "date"
MONTH = "month"
DAYS = "days"
QUARTER_END = "quarter_end"
FISCAL_YEAR = "fiscal_year"
VALUE = "value"
