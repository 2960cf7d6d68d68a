"""Tier classifiers, hyperparameter tuning and model explainability.

An estimator is a frozen dataclass of hyperparameters. Its ``fit`` takes a DataFrame with ``row_id``, the label
``actual`` and a ``features`` array of standardised values. A fitted model's ``transform`` adds ``predicted`` and, if
the model supports them, the tier probabilities ``p0``, ``p1`` and ``p2``.
"""
