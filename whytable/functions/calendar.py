"""Calendar bucketing for event timestamps."""


def week_start(timestamp: str) -> str:
    """Return the Monday on or before the timestamp's date."""
    return f"date_sub(date({timestamp}), weekday(date({timestamp})))"
