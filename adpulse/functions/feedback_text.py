"""Normalisation of the free-form feedback slot into a status word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schemas import FEEDBACK_STATUSES


# Leading or trailing white space, Unicode separators such as no-break space included.
WHITE_SPACE_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_white_space(text: Column) -> Column:
    """Strip white space of any kind from both ends of the text."""
    return F.regexp_replace(text, WHITE_SPACE_EDGES, "")


def feedback_status(feedback: Column) -> Column:
    """opened/clicked/ignored/unsubscribed, 'comment' for other text, 'none' if empty.

    Case and surrounding white space do not matter.
    """
    norm = F.lower(trim_white_space(feedback))
    return (
        F.when(feedback.isNull() | (norm == F.lit("")), F.lit("none"))
        .when(norm.isin(*FEEDBACK_STATUSES), norm)
        .otherwise(F.lit("comment"))
    )


def is_blank(text: Column) -> Column:
    """True for null text or text that is empty after trimming white space."""
    return text.isNull() | (trim_white_space(text) == F.lit(""))
