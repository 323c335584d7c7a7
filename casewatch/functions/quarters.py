"""Calendar quarters as consecutive integers, so that window frames and gaps reduce to simple arithmetic."""


def quarter_number(date: str) -> str:
    """Return the date's quarter index, counted from year 0."""
    return f"(year({date}) * 4 + quarter({date}) - 1)"


def quarter_start(quarter_index: str) -> str:
    """Return the first day of the quarter with the given index."""
    return (
        f"make_date(floor(({quarter_index}) / 4), pmod({quarter_index}, 4) * 3 + 1, 1)"
    )
