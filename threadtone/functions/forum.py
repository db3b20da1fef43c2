"""Column expressions for parsing forum ids, flairs, markers and manual labels."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type prefixes used in link_id and parent_id.
STORY_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"

# Placeholder author name shared by all deleted accounts.
DELETED_AUTHOR = "[deleted]"

# Literal substrings that indicate a quote or sarcasm in a comment.
QUOTE_MARKER = "&gt;"
SARCASM_MARKER = "\\s"
MARKERS = (QUOTE_MARKER, SARCASM_MARKER)

# Flairs recognized as locations: the 50 US states and the District of Columbia.
US_STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "District of Columbia",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)


def strip_id_prefix(column: str) -> Column:
    """Strip the three-character type prefix from a ``link_id`` or ``parent_id``."""
    return F.substr(F.col(column), F.lit(len(STORY_PREFIX) + 1))


def is_top_level(column: str = "parent_id") -> Column:
    """Check whether a comment is a direct reply to its story."""
    return F.col(column).startswith(STORY_PREFIX)


def parent_comment_id(column: str = "parent_id") -> Column:
    """Return the parent comment's id, or null if the parent is not a comment."""
    return F.when(F.col(column).startswith(COMMENT_PREFIX), strip_id_prefix(column))


def is_state(column: str = "state", names: Sequence[str] = US_STATES) -> Column:
    """Check whether a flair exactly matches one of ``names``, including case and whitespace."""
    return F.col(column).isin(*names)


def is_known_author(column: str = "author") -> Column:
    """Check that the author is not the deleted-account placeholder."""
    return F.col(column) != DELETED_AUTHOR


def has_no_markers(column: str = "body", markers: Sequence[str] = MARKERS) -> Column:
    """Check that the raw text is non-null and contains none of the markers."""
    text = F.col(column)
    return reduce(
        and_, (~text.contains(marker) for marker in markers), text.isNotNull()
    )


def stance_target(polarity: str, column: str = "stance") -> Column:
    """Return the binary target: 1 if the label is 1 (for ``pos``) or -1 (for ``neg``), else 0.

    Surrounding spaces, a plus sign and leading zeros are allowed; ``1.0``, words and null give 0.
    """
    sign = {"pos": r"\+?", "neg": "-"}[polarity]
    return F.when(F.col(column).rlike(rf"\A *{sign}0*1 *\z"), 1).otherwise(0)
