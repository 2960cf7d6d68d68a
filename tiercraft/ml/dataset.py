"""Split and scale a feature matrix for training."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.operators.sampling import stratified_folds, stratified_split
from tiercraft.operators.scaling import Scaler
from tiercraft.schema import LABEL, ROW_ID, SEED
from tiercraft.session import limit_codegen_method_size
from tiercraft.storage import materialize


@dataclass(frozen=True)
class Dataset:
    """Labelled rows with ``actual``, ``split_name``, the unscaled feature columns and the scaled ``features``."""

    rows: DataFrame
    scaler: Scaler

    @classmethod
    def prepare(
        cls, matrix: DataFrame, split_ratios: Mapping[str, int], seed: int = SEED
    ) -> "Dataset":
        """Split the labelled rows, stratified by tier, and scale them with a scaler fitted on the train split only."""
        feature_cols = [name for name in matrix.columns if name not in (ROW_ID, LABEL)]
        with limit_codegen_method_size(matrix.sparkSession):
            materialized_df = materialize(matrix.withColumnRenamed(LABEL, "actual"))
        split_df = stratified_split(
            materialized_df, {"split_name": split_ratios}, "actual", seed
        )
        scaler = Scaler.fit(split_df.where("split_name = 'train'"), feature_cols)
        if not scaler.n_rows:
            raise ValueError(f"Cannot train: no row has a {LABEL} of 0, 1 or 2")
        return cls(scaler.assemble(split_df), scaler)

    @property
    def features(self) -> list[str]:
        """Feature names, in the order of the ``features`` array."""
        return self.scaler.features

    def split(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.where(F.col("split_name") == name)

    def folds(self, n_folds: int) -> DataFrame:
        """Return the train split with a stratified ``fold_no`` column."""
        return stratified_folds(self.split("train"), n_folds, "actual")
