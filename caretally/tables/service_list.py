"""The dashboard's lookup table: every service with its centre's name, accounts and targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, CENTRE, SERVICE
from caretally.functions.names import display_name, target_category
from caretally.sources.schemas import CENTRE_MAPPING, quoted

CENTRE_NAME = "funder_service_name"
ACCOUNT_CATEGORY = "funder_statistical_account_category"
DEPARTMENT = "service_department"
TARGET_CATEGORY = "funder_target_category"


def get_centre_names(codes: DataFrame) -> DataFrame:
    """Return each centre's distinct raw names, with the display name as ``clean_name``."""
    raw_names = (
        codes.filter(F.isnotnull(CENTRE_NAME)).select(CENTRE, CENTRE_NAME).distinct()
    )
    return raw_names.withColumn("clean_name", display_name(CENTRE_NAME))


def build_service_list(mapping: DataFrame, codes: DataFrame) -> DataFrame:
    """Join each service to its centre's accounts, dropping accounts with a null centre name.

    Provider-specific mapping columns are appended as strings. Any whose name collides with a
    standard column is prefixed with ``mapping_``.
    """
    extra_columns = CENTRE_MAPPING.extras(mapping.columns)
    extra_values = F.array(
        *(F.col(quoted(name)).cast("string") for name in extra_columns)
    )
    mapping = mapping.select(*CENTRE_MAPPING.types, extra_values.alias("extras"))
    accounts = codes.filter(F.isnotnull(CENTRE_NAME)).withColumns(
        {
            CENTRE_NAME: display_name(CENTRE_NAME),
            TARGET_CATEGORY: target_category(F.col(ACCOUNT_CATEGORY)),
        }
    )
    joined = accounts.join(mapping, CENTRE).select(
        CENTRE,
        CENTRE_NAME,
        ACCOUNT,
        ACCOUNT_CATEGORY,
        "service_id",
        SERVICE,
        DEPARTMENT,
        TARGET_CATEGORY,
        F.concat(CENTRE, F.lit("_"), TARGET_CATEGORY).alias("funder_target_key"),
        *(F.col("extras")[index] for index in range(len(extra_columns))),
    )
    output_columns = joined.columns[: len(joined.columns) - len(extra_columns)]
    for name in extra_columns:
        while name.lower() in map(str.lower, output_columns):
            name = f"mapping_{name}"
        output_columns.append(name)
    return joined.toDF(*output_columns)
