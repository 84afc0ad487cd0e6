"""Statistical models. Row-level data stays distributed; only summaries of a size fixed by the model are collected."""


def is_finite_positive(value: str) -> str:
    """Return a SQL predicate that checks ``value`` is positive and finite, so that its logarithm is finite."""
    return f"({value} > 0 AND {value} < double('inf'))"
