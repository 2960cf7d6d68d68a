"""Naive single-machine reference implementations for logic that has no reference SQL query."""

import math
import re
from decimal import Decimal

import numpy as np

from tiercraft.schema import PROFILE_TYPES, REQUIRED_COLUMNS


def parse_csv_line(line):
    """Parse a CSV line into fields, one character at a time. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def parse_value(text, data_type):
    if not text or data_type == "string":
        return text or None
    text = text.strip(" ")
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) or math.isinf(float(text)):
        return None
    if data_type == "double":
        return float(text)
    number = Decimal(text)
    limit = 2 ** (31 if data_type == "int" else 63)
    return int(number) if -limit <= number < limit and number == int(number) else None


def read_upload(upload):
    """Parse an upload and return its missing required columns, typed records and quarantined records."""
    lines = [
        line
        for line in re.split(
            r"\r?\n", (upload["csv_text"] or "").removeprefix("\N{BOM}")
        )
        if line
    ]
    header = (parse_csv_line(lines[0]) or []) if lines else []
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in header]
    valid, quarantined = [], []
    for record_no, line in enumerate([] if missing_columns else lines[1:], 1):
        key = {"file_id": upload["file_id"], "record_no": record_no}
        fields = parse_csv_line(line)
        if fields is None or len(fields) > len(header):
            quarantined.append(key | {"record_text": line})
        else:
            raw_row = dict(reversed(list(zip(header, fields + [""] * len(header)))))
            valid.append(
                key
                | {
                    name: parse_value(raw_row.get(name), dtype)
                    for name, dtype in PROFILE_TYPES.items()
                }
            )
    return missing_columns, valid, quarantined


def get_latest_records(uploads):
    """Return the most recently uploaded record for each developer."""
    latest = {}
    for upload in sorted(
        uploads, key=lambda upload: (upload["sent_at"], upload["file_id"])
    ):
        for record in reversed(read_upload(upload)[1]):
            latest[record["developer_id"]] = record | {"sent_at": upload["sent_at"]}
    return [
        record for developer_id, record in latest.items() if developer_id is not None
    ]


def logistic_probabilities(train_features, train_labels, features):
    """Fit multinomial logistic regression and return class probabilities for ``features``.

    Uses Newton's method to find the exact minimizer of the summed log loss plus half the squared L2 norm of the weights.
    """

    def predict_proba(design, weights):
        scores = np.exp(
            design @ weights.T - (design @ weights.T).max(axis=1, keepdims=True)
        )
        return scores / scores.sum(axis=1, keepdims=True)

    design = np.column_stack([train_features, np.ones(len(train_features))])
    weights = np.zeros((3, design.shape[1]))
    l2_mask = np.tile(np.arange(design.shape[1]) < design.shape[1] - 1, 3)
    for _ in range(40):
        p = predict_proba(design, weights)
        gradient = (
            (p - np.eye(3)[train_labels]).T @ design
        ).ravel() + l2_mask * weights.ravel()
        hessian_blocks = [
            [design.T * (p[:, a] * ((a == b) - p[:, b])) @ design for b in range(3)]
            for a in range(3)
        ]
        weights -= np.linalg.lstsq(
            np.block(hessian_blocks) + np.diag(l2_mask), gradient, rcond=1e-12
        )[0].reshape(3, -1)
    return predict_proba(np.column_stack([features, np.ones(len(features))]), weights)


def best_gini_gain(bins, labels, min_leaf=1):
    """Return the largest row-weighted decrease in Gini impurity across all features and thresholds."""

    def weighted_gini(node_labels):
        return len(node_labels) - (np.bincount(node_labels) ** 2).sum() / len(
            node_labels
        )

    splits = [
        column <= threshold for column in bins.T for threshold in np.unique(column)
    ]
    valid_splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf
    ]
    return max(
        weighted_gini(labels)
        - weighted_gini(labels[left])
        - weighted_gini(labels[~left])
        for left in valid_splits
    )


def boosted_probabilities(
    features, labels, sample_masks, max_depth, min_leaf, learning_rate
):
    """Fit gradient-boosted trees and return class probabilities for the training rows.

    Trees are built sequentially and recursively, with one boosting round per mask in ``sample_masks``.
    """

    def fit_predict_tree(residual, node_mask, in_bag, depth):
        fit_mask, best_gain, best_left = node_mask & in_bag, 1e-9, None
        for left in (
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
            if depth
        ):
            child_residuals = [residual[fit_mask & left], residual[fit_mask & ~left]]
            if min(map(len, child_residuals)) >= min_leaf:
                gain = (
                    sum(r.sum() ** 2 / len(r) for r in child_residuals)
                    - residual[fit_mask].sum() ** 2 / fit_mask.sum()
                )
                best_gain, best_left = (
                    (gain, left) if gain > best_gain + 1e-9 else (best_gain, best_left)
                )
        if best_left is not None:
            return sum(
                fit_predict_tree(residual, node_mask & child, in_bag, depth - 1)
                for child in (best_left, ~best_left)
            )
        abs_residual = np.abs(residual[fit_mask])
        return (
            node_mask
            * learning_rate
            * 2
            / 3
            * residual[fit_mask].sum()
            / (abs_residual * (1 - abs_residual)).sum()
        )

    scores = np.tile(np.log(np.bincount(labels) / len(labels)), (len(labels), 1))
    for in_bag in sample_masks:
        residuals = np.eye(3)[labels] - np.exp(scores) / np.exp(scores).sum(
            axis=1, keepdims=True
        )
        scores += np.column_stack(
            [
                fit_predict_tree(r, np.ones(len(labels), bool), in_bag, max_depth)
                for r in residuals.T
            ]
        )
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
