"""Prediction output columns: a category and confidence for the top class and, if ``k`` > 1, for each rank."""


def _ranked_column_names(k: int) -> list[tuple[int, str, str]]:
    ranks = [
        (rank, f"top_{rank + 1}_prediction", f"top_{rank + 1}_confidence")
        for rank in range(k)
    ]
    return [(0, "predicted_label", "prediction_confidence"), *(ranks if k > 1 else ())]


def prediction_names(k: int) -> list[str]:
    return [name for _, *names in _ranked_column_names(k) for name in names]


def prediction_schema(k: int) -> str:
    return ", ".join(
        f"{category} bigint, {confidence} double"
        for _, category, confidence in _ranked_column_names(k)
    )


def prediction_columns(
    category_template: str, confidence_template: str, k: int
) -> list[str]:
    """Build select expressions from SQL templates for the category and confidence at the 0-based ``{rank}``."""
    return [
        f"{template.format(rank=rank)} AS {name}"
        for rank, *names in _ranked_column_names(k)
        for template, name in zip((category_template, confidence_template), names)
    ]
