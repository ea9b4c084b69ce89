"""Grouping of categories by keywords in their names."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category groups and their keywords, in order of precedence.
CATEGORY_GROUPS = {
    "Fashion": ("cloth", "fashion", "men", "women"),
    "Technology": ("electro", "tech", "mobile", "laptop"),
    "Media": ("book", "fiction", "non-fiction"),
    "Home": ("home", "kitchen", "furniture"),
    "Entertainment": ("toy", "game", "action"),
}
OTHER_GROUP = "Other"


def category_group(
    name_col: str, groups: Mapping[str, Sequence[str]] = CATEGORY_GROUPS
) -> Column:
    """Return the first group with a case-insensitive keyword match in ``name_col``, or ``OTHER_GROUP``.

    Keywords match as substrings, so "Equipment" matches "men" and maps to Fashion.
    """
    matches = [
        F.when(
            F.col(name_col).rlike("(?iu)" + "|".join(map(re.escape, keywords))), group
        )
        for group, keywords in groups.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_GROUP))
