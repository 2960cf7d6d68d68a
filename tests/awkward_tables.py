"""Small synthetic input tables covering nulls, non-finite numbers, ties, duplicates and skewed keys."""

import datetime as dt
import math
import random

from tests.support import write_tables
from tiercraft.schema import PROFILE_COLUMNS, TABLE_TYPES

EDGE_CASE_STRINGS = ["", " ", "0", "nan", "a", "A", " a", "a,b", "a,,a", ","]
EDGE_CASE_STRINGS += ['say "hi"', "x\ny", "x\r\ny", "x\ry", "\\", "é", "𝒳", "\t", "#"]
EDGE_CASE_TIMESTAMPS = [
    dt.datetime(1970, 1, 1),
    dt.datetime(2024, 12, 31, 23, 59, 59, 999999),
    dt.datetime(2025, 1, 1),
    dt.datetime(2025, 6, 30, 23, 59, 59),
    dt.datetime(2025, 7, 1),
    dt.datetime(2025, 10, 2, 23, 59, 59),
    dt.datetime(2025, 10, 3),
    dt.datetime(2025, 12, 31, 23, 59, 59, 999999),
    dt.datetime(2026, 1, 1),
    dt.datetime(2027, 3, 1),
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)

    def random_value(data_type):
        return {
            "bigint": lambda: rng.choice(
                [-3, -2, -1, 0, 0, 0, 1, rng.randrange(50), rng.randrange(10**5)]
            ),
            "int": lambda: rng.choice([-3, -1, 0, 0, 1, 1, 2, 2, 7]),
            "double": lambda: rng.choice(
                [math.nan, math.inf, -math.inf, -0.0, 0.0, -1.0]
                + [rng.gauss(1, 1)] * 12
            ),
            "string": lambda: rng.choice(EDGE_CASE_STRINGS),
            "boolean": lambda: rng.random() < 0.5,
            "timestamp_ntz": lambda: rng.choice(
                [
                    rng.choice(EDGE_CASE_TIMESTAMPS),
                    EDGE_CASE_TIMESTAMPS[2] + dt.timedelta(rng.uniform(0, 365)),
                ]
            ),
            "array<string>": lambda: rng.choices(
                [None, *EDGE_CASE_STRINGS], k=rng.randrange(5)
            ),
        }[data_type]()

    def generate_rows(table_name, n_rows, **generators):
        key_column, *value_columns = TABLE_TYPES[table_name]
        rows = [
            {key_column: i * 3 - 20}
            | {
                col: (
                    None
                    if rng.random() < 0.08
                    else random_value(TABLE_TYPES[table_name][col])
                )
                for col in value_columns
            }
            | {col: generate() for col, generate in generators.items()}
            for i in range(n_rows)
        ]
        return rng.sample(rows, n_rows)

    def one_of(*choices):
        return lambda: rng.choice(choices)

    def with_duplicates(rows):
        return rows + rows[:20] + rows[:1] * (len(rows) // 2)

    def random_timestamp():
        return random_value("timestamp_ntz")

    account_id = one_of(None, 999, *[1] * 15, *range(-20, 50, 3))
    probability = one_of(
        None, math.nan, math.inf, *[0.0, 0.0625, 0.25, 0.5, 0.5, 0.8125, 1.5, -0.25] * 8
    )
    class_probs = {"p0": probability, "p1": probability, "p2": probability}
    models = ("gbm", "mlp", "svm", "logistic", "forest", "SVM", "")
    return write_tables(
        output_dir,
        dev_profiles=generate_rows(
            "dev_profiles",
            400,
            developer_id=lambda: rng.choice(
                [
                    "hot",
                    f"dev_{rng.randrange(900)}",
                    rng.choice([None, *EDGE_CASE_STRINGS]),
                ]
            ),
            profile_type=one_of(
                None, "standard", "Standard", "boundary_0_1", "boundary_1_2"
            ),
            has_blog=one_of(1),
        ),
        external_users=generate_rows(
            "external_users", 150, login=one_of(*EDGE_CASE_STRINGS)
        ),
        model_outputs=with_duplicates(
            [
                row
                for name in models
                for row in generate_rows(
                    "model_outputs", 251, model_name=one_of(name), **class_probs
                )
            ]
        ),
        model_history=generate_rows(
            "model_history", 40, model_name=one_of(*EDGE_CASE_STRINGS)
        ),
        signal_catalog=generate_rows(
            "signal_catalog",
            40,
            signal_name=one_of(
                "row_id",
                "Total_Commits",
                "x`y",
                "language_count",
                "recency_score",
                *PROFILE_COLUMNS,
            ),
            is_engineered=one_of(True, False, False),
        ),
        dev_accounts=generate_rows(
            "dev_accounts",
            30,
            login=one_of(*EDGE_CASE_STRINGS),
            created_at=random_timestamp,
        ),
        dev_repos=generate_rows(
            "dev_repos",
            120,
            owner_id=account_id,
            repo_name=one_of(*EDGE_CASE_STRINGS),
            created_at=random_timestamp,
        ),
        dev_activity=with_duplicates(
            generate_rows(
                "dev_activity",
                900,
                account_id=account_id,
                event_kind=one_of(
                    "commit",
                    "commit",
                    "commit",
                    "Commit",
                    "pr_merged",
                    "issue_closed",
                    "wiki_edit",
                ),
                recorded_at=random_timestamp,
            )
        ),
    )
