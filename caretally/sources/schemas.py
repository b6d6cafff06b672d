"""Declared schemas of the input tables in the standard format."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from caretally.columns import ENTERED_AT, ROW_SEQ


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + column.replace("`", "``") + "`"


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class TableSchema:
    """An input table's name, SQL column types and optional columns.

    If ``keeps_extras`` is set, undeclared provider-specific columns are preserved.
    """

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    keeps_extras: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that every file must have."""
        return [name for name in self.types if name not in self.optional]

    def requiring(self, *columns: str) -> "TableSchema":
        """Return a copy of the schema with the given optional columns made required."""
        return replace(
            self, optional=tuple(name for name in self.optional if name not in columns)
        )

    def extras(self, source_columns: Collection[str]) -> list[str]:
        """Return the undeclared source columns to preserve, if ``keeps_extras`` is set."""
        return [
            name
            for name in source_columns
            if self.keeps_extras and name.lower() not in self.types
        ]

    def require_columns(
        self, source_columns: Collection[str], file: str | None = None
    ) -> None:
        """Raise ``MissingColumnError`` unless every required column is present."""
        if missing := ", ".join(
            name for name in self.required if name not in source_columns
        ):
            location = f" in {file}" if file else ""
            raise MissingColumnError(
                f"{self.name} lacks required columns: {missing}{location}"
            )

    def conform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Cast to the declared schema, filling missing optional columns with null.

        Any ``extras`` and ``passthrough_columns`` are kept unchanged.
        """
        source_columns = df.columns
        self.require_columns(source_columns)
        return df.selectExpr(
            *(
                f"CAST({column if column in source_columns else 'NULL'} AS {sql_type}) AS {column}"
                for column, sql_type in self.types.items()
            ),
            *map(
                quoted,
                dict.fromkeys([*self.extras(source_columns), *passthrough_columns]),
            ),
        )


PARTICIPANTS = TableSchema(
    "participants",
    {
        "row_seq": "bigint",
        "participant_id": "string",
        "participant_date_of_birth": "date",
        "participant_ohrs_special_needs": "string",
        "participant_preferred_language": "string",
    },
    optional=(
        ROW_SEQ,
        "participant_ohrs_special_needs",
        "participant_preferred_language",
    ),
)

SERVICES = TableSchema(
    "services",
    {
        "row_seq": "bigint",
        "participant_id": "string",
        "service_enrollment_id": "string",
        "service_id": "string",
        "service_name": "string",
        "funder_service_code": "string",
        "service_status": "string",
        "service_status_start_date": "date",
        "service_decision_date": "date",
        "service_status_reason": "string",
        "participant_funder_age_group_code": "string",
        "service_worker_id": "string",
        "service_first_direct_activity": "date",
        "entered_at": "timestamp",
    },
    optional=(
        ROW_SEQ,
        "service_worker_id",
        "service_first_direct_activity",
        ENTERED_AT,
    ),
)

ACTIVITIES = TableSchema(
    "activities",
    {
        "row_seq": "bigint",
        "participant_id": "string",
        "service_id": "string",
        "service_name": "string",
        "service_sub_service_name": "string",
        "funder_service_code": "string",
        "activity_date": "date",
        "activity_status": "string",
        "activity_type": "string",
        "activity_individual_group": "string",
        "activity_group_id": "string",
        "activity_duration": "double",
        "activity_count": "double",
        "activity_worker_count": "double",
        "activity_assessment": "string",
        "participant_funder_age_group_code": "string",
        "participant_ohrs_special_needs": "string",
        "participant_preferred_language": "string",
        "entered_at": "timestamp",
    },
    optional=(
        ROW_SEQ,
        "activity_assessment",
        "participant_ohrs_special_needs",
        "participant_preferred_language",
        ENTERED_AT,
    ),
)

CENTRE_MAPPING = TableSchema(
    "functional_centre_mapping",
    {
        "funder_service_code": "string",
        "service_id": "string",
        "service_name": "string",
        "service_department": "string",
    },
    optional=("service_department",),
    keeps_extras=True,
)

STATISTICAL_CODES = TableSchema(
    "statistical_codes",
    {
        "funder_service_code": "string",
        "funder_service_name": "string",
        "funder_statistical_account_code": "string",
        "funder_statistical_account_category": "string",
    },
)

FUNDING_TARGETS = TableSchema(
    "funding_targets",
    {
        "row_seq": "bigint",
        "fiscal_year": "int",
        "funder_service_code": "string",
        "funder_target_category": "string",
        "target_value": "double",
    },
)

# Tables exported from the provider's client management system.
EXPORTS = (PARTICIPANTS, SERVICES, ACTIVITIES, CENTRE_MAPPING)
