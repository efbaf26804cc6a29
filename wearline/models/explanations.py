"""Feature attribution for linear model predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP, WARNING_LEVEL
from wearline.models.linear import LeastSquares
from wearline.models.training import TrainingSet
from wearline.operators.histories import last_observation
from wearline.operators.profile import summarise_columns
from wearline.operators.readings import unpivot_columns
from wearline.operators.scaling import apply_minmax
from wearline.operators.trajectories import is_warning
from wearline.schema import PREDICTION, RUL, UNIT


def explain_warnings(
    training: TrainingSet,
    in_service: DataFrame,
    level: float = WARNING_LEVEL,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Rank features by descending contribution (``cycles_lost``) for each unit with a warning.

    Contributions are relative to a healthy baseline, the mean of the examples with at least ``cap``
    cycles remaining. They sum to the difference between the baseline's prediction and the unit's.
    """
    model = training.fit(LeastSquares(), "linear")
    healthy = training.examples.filter(F.col(RUL) >= cap)
    baseline = summarise_columns(healthy, model.features, {"healthy": "avg({0})"})
    weights = baseline.join(
        model.terms(in_service.sparkSession), F.expr("column_name = term")
    )

    flagged = model.predict(last_observation(in_service, model.features)).filter(
        is_warning(level)
    )
    unpivoted = unpivot_columns(
        apply_minmax(flagged, model.ranges), model.features, "term", [UNIT, PREDICTION]
    )
    contributions = unpivoted.join(F.broadcast(weights), "term").selectExpr(
        UNIT,
        PREDICTION,
        "term AS feature",
        "coefficient * (healthy - value) AS cycles_lost",
    )
    rank_window = Window.partitionBy(UNIT).orderBy(F.desc("cycles_lost"), "feature")
    return contributions.withColumn("rank_no", F.row_number().over(rank_window))
