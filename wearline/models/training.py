"""Build training sets from run-to-failure readings and fit remaining useful life (RUL) models."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.defaults import BOOSTING_ROUNDS, FOREST_TREES, N_FOLDS, RUL_CAP
from wearline.models.base import Learner
from wearline.models.histogram_trees import Binner
from wearline.models.life import LifeModel
from wearline.models.linear import LeastSquares
from wearline.models.svr import KernelSVR
from wearline.models.trees import BoostingLearner, RandomForest, boosted_trees
from wearline.operators.labels import cap_rul, profile_and_label
from wearline.operators.profile import ChannelProfile, Ranges
from wearline.operators.readings import drop_null_rows
from wearline.operators.scaling import apply_minmax
from wearline.runtime import materialize_as_parquet
from wearline.schema import CHANNELS, READING_KEYS, RUL, UNIT, Keys


def to_examples(
    labelled: DataFrame, ranges: Ranges, keys: Keys = READING_KEYS
) -> DataFrame:
    """Select the keys, features and label, drop rows with nulls, and min-max scale the features."""
    return apply_minmax(
        drop_null_rows(labelled.select(*keys.columns, *ranges, RUL)), ranges
    )


def fold_no(n_folds: int = N_FOLDS, unit_col: str = UNIT) -> Column:
    """Return each row's fold index, derived from its unit ID so that no unit spans two folds."""
    return F.pmod(F.col(unit_col), F.lit(n_folds)).cast("int")


@dataclass(frozen=True)
class TrainingSet:
    """Training ``examples`` from failed units, and the channel ``profile`` used to scale them."""

    examples: DataFrame
    profile: ChannelProfile
    _binner: Binner = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "_binner", Binner(self.examples, self.features))

    @classmethod
    def of(
        cls,
        failed: DataFrame,
        cap: int = RUL_CAP,
        keys: Keys = READING_KEYS,
        channels: tuple[str, ...] = CHANNELS,
    ) -> TrainingSet:
        """Drop constant channels, label with capped RUL, drop rows with nulls and scale."""
        profile, labelled = profile_and_label(failed, keys, channels)
        return cls(
            to_examples(cap_rul(labelled, cap), profile.feature_ranges, keys), profile
        )

    @property
    def features(self) -> list[str]:
        """The feature column names, in schema order."""
        return list(self.profile.live)

    def fit(self, learner: Learner, name: str) -> LifeModel:
        """Train a model on all examples. Tree ensembles fitted on this set share its binned data."""
        if isinstance(learner, RandomForest | BoostingLearner):
            regressor = learner.fit(self.examples, self.features, self._binner)
        else:
            regressor = learner.fit(self.examples, self.features)
        return LifeModel(name, self.profile.feature_ranges, regressor)

    def extended(self, labelled: DataFrame, keys: Keys = READING_KEYS) -> TrainingSet:
        """Return a copy with ``labelled`` readings appended, using the same features and scaling."""
        new_examples = to_examples(labelled, self.profile.feature_ranges, keys)
        return replace(self, examples=self.examples.unionByName(new_examples))

    def staged(self) -> TrainingSet:
        """Return a copy with the examples materialized as Parquet for reuse across fits."""
        return replace(self, examples=materialize_as_parquet(self.examples))

    def split(self) -> tuple[TrainingSet, TrainingSet]:
        """Split by unit into training and validation sets, holding out fold 0."""
        is_validation = fold_no() == 0
        return (
            replace(self, examples=self.examples.filter(~is_validation)),
            replace(self, examples=self.examples.filter(is_validation)),
        )

    def fingerprint(self) -> str:
        """Return a string of row count, content hash and scaling ranges, for change detection."""
        n_rows, digest = self.examples.selectExpr(
            "count(*)", "bit_xor(xxhash64(*))"
        ).first()
        return f"{n_rows} rows, digest {digest}, ranges {self.profile.feature_ranges}"


def fit_linear(failed: DataFrame) -> LifeModel:
    """Fit a least-squares model on run-to-failure readings."""
    return TrainingSet.of(failed).fit(LeastSquares(), "linear")


def standard_candidates(
    trees: int = FOREST_TREES, rounds: int = BOOSTING_ROUNDS
) -> dict[str, Learner]:
    """Return the four learners compared in a study, in leaderboard order."""
    return {
        "linear": LeastSquares(),
        "svr": KernelSVR(),
        "forest": RandomForest(trees),
        "boosted": boosted_trees(rounds),
    }
