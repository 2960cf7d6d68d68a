"""Clean raw profiles to produce the processed table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.operators.encoding import LanguageCodes
from tiercraft.operators.ordering import first_row_per_key
from tiercraft.operators.quantiles import values_at_positions
from tiercraft.operators.reshape import nullify_non_finite, melt
from tiercraft.schema import ACTIVITY_COUNTS, DEVELOPER_ID, ROW_ID
from tiercraft.session import run_concurrently, create_local_dataframe
from tiercraft.storage import materialize

CAP_QUANTILE = 0.99


def is_inactive() -> Column:
    """Match profiles with no commits, no stars and at most one repository. False if any of the three is null."""
    return F.expr(
        "coalesce(total_commits = 0 AND stars_received = 0 AND total_repos <= 1, false)"
    )


def drop_inactive(profiles: DataFrame) -> DataFrame:
    """Filter out inactive profiles."""
    return profiles.where(~is_inactive())


def deduplicate_profiles(profiles: DataFrame, key: str = DEVELOPER_ID) -> DataFrame:
    """Deduplicate profiles by ``key``, keeping the row with the lowest row id."""
    return first_row_per_key(profiles, [key], [ROW_ID])


def compute_upper_caps(
    df: DataFrame,
    columns: Sequence[str] = ACTIVITY_COUNTS,
    quantile: float = CAP_QUANTILE,
) -> dict[str, float | None]:
    """Return the exact quantile of each column, or None for a column without values."""
    quantiles = values_at_positions(melt(df, columns), lambda n: [quantile * (n - 1)])
    return {name: quantiles.get((name,), [None])[0] for name in columns}


def apply_caps(df: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    """Clip each column to its upper cap. Capped columns become doubles; nulls are preserved."""
    limits = {name: F.lit(cap).cast("double") for name, cap in caps.items()}
    return df.withColumns(
        {
            name: F.when(F.col(name) > limit, limit).otherwise(F.col(name))
            for name, limit in limits.items()
        }
    )


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in numeric columns and ``"0"`` in string columns."""
    return df.fillna(0).fillna("0")


@dataclass(frozen=True)
class Cleaning:
    """Cleaning state for one table: the retained rows, and the caps and language codes fitted on them."""

    raw: DataFrame
    survivors: DataFrame
    caps: dict[str, float | None]
    codes: LanguageCodes

    @classmethod
    def of(cls, profiles: DataFrame) -> "Cleaning":
        """Drop inactive and duplicate profiles in one shuffle, then fit caps and language codes on the rest."""
        retained = materialize(
            nullify_non_finite(deduplicate_profiles(drop_inactive(profiles)))
        )
        fitted_params = run_concurrently(
            profiles.sparkSession,
            {
                "caps": lambda: compute_upper_caps(retained),
                "codes": lambda: LanguageCodes.fit(fill_nulls(retained)),
            },
        )
        return cls(profiles, retained, **fitted_params)

    def rows(self) -> DataFrame:
        """Return the retained rows with outliers capped, nulls filled and the language encoded."""
        return self.codes.transform(fill_nulls(apply_caps(self.survivors, self.caps)))

    def report(self) -> DataFrame:
        """Report the number of rows dropped, and of values capped and filled per column."""
        columns = [name for name in self.survivors.columns if name != ROW_ID]
        n_raw, n_inactive = self.raw.agg(
            F.count("*"), F.count_if(is_inactive())
        ).first()
        n_retained, capped_counts, non_null_counts = self.survivors.agg(
            F.count("*"),
            F.array(
                *[
                    F.count_if(F.col(name) > F.lit(cap))
                    for name, cap in self.caps.items()
                ]
            ),
            F.array(*map(F.count, columns)),
        ).first()
        steps = [
            ("inactive", "*", n_inactive, None),
            ("duplicate", "*", n_raw - n_inactive - n_retained, None),
            *[
                ("cap", name, count, cap)
                for (name, cap), count in zip(self.caps.items(), capped_counts)
            ],
            *[
                ("fill", name, n_retained - count, None)
                for name, count in zip(columns, non_null_counts)
            ],
        ]
        schema = "step_name string, column_name string, rows_affected bigint, cap_value double"
        return create_local_dataframe(self.raw.sparkSession, steps, schema)


def fit_cleaned_language_codes(profiles: DataFrame) -> LanguageCodes:
    """Fit the same language codes as ``Cleaning``, scanning only the columns they depend on."""
    return LanguageCodes.fit(fill_nulls(deduplicate_profiles(drop_inactive(profiles))))
