"""Shorthand factories for raw listing records and landing files."""

from datetime import datetime

from tests.support.tables import make_listing

JAN, FEB, MAR, APR, MAY = (f"2025-{month:02d}-01" for month in range(1, 6))

_RAW_COLUMN_BY_ALIAS = {
    "price": "price_after_discount",
    "reviews": "number_of_reviews",
    "bought": "bought_last_month",
    "stars": "star_rating_percentage",
}


def seen(title: str | None = "a", month: int = 1, **values: object) -> dict:
    """Build a listing crawled on the 6th of ``month`` in 2025, converting numbers to strings."""
    overrides = {
        _RAW_COLUMN_BY_ALIAS.get(name, name): (
            str(value) if isinstance(value, int | float) else value
        )
        for name, value in values.items()
    }
    return make_listing(
        **{
            "title": title,
            "run_timestamp": f"2025-{month:02d}-06 10:00:00",
            **overrides,
        }
    )


def landed(name: str, text: str = "", day: int = 1) -> dict:
    """Build a landing file record last modified on the given day of January 2025."""
    return {
        "file_path": f"data/{name}",
        "modified_at": datetime(2025, 1, day),
        "file_text": text,
    }


def shares(*percentages: int) -> str:
    """Format percentages, ordered from five stars down, as a raw star histogram string."""
    return str({5 - i: f"{percentage}%" for i, percentage in enumerate(percentages)})
