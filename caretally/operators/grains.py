"""The grains (aggregation levels) at which statistics are reported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import CENTRE, GRAIN, SERVICE
from caretally.functions.accounts import ORGANIZATION_CENTRE
from caretally.functions.cases import map_by_value

BY_ORGANIZATION = "organization"
BY_CENTRE = "centre"
BY_SERVICE = "service"

CENTRE_AND_SERVICE = (BY_CENTRE, BY_SERVICE)
ALL_GRAINS = (BY_ORGANIZATION, BY_CENTRE, BY_SERVICE)

# The columns that identify the organizational unit a row belongs to.
SCOPE = (GRAIN, CENTRE, SERVICE)

Grains = Sequence[str]


def validate_grains(grains: Grains) -> Grains:
    """Return ``grains``, or raise ValueError if it is empty or contains an unknown grain."""
    if not grains or not set(grains) <= set(ALL_GRAINS):
        raise ValueError(f"grains must be some of {ALL_GRAINS}, not {grains!r}")
    return grains


def explode_grains(df: DataFrame, grains: Grains) -> DataFrame:
    """Explode each row per grain, rolling up finer keys, so that one shuffle serves all grains."""
    grains = validate_grains(grains)
    null_service = F.lit(None).cast("string")
    keys_by_grain = {
        BY_ORGANIZATION: (F.lit(ORGANIZATION_CENTRE), null_service),
        BY_CENTRE: (F.col(CENTRE), null_service),
        BY_SERVICE: (F.col(CENTRE), F.col(SERVICE)),
    }
    grain_expr = F.explode(F.lit(list(grains))) if len(grains) > 1 else F.lit(grains[0])
    return df.withColumn(GRAIN, grain_expr).withColumns(
        {
            column: map_by_value(
                F.col(GRAIN), {grain: keys_by_grain[grain][i] for grain in grains}
            )
            for i, column in enumerate((CENTRE, SERVICE))
        }
    )
