"""Parsing of the skipper/boat and nationality/sail cells.

Words are split on single spaces, so a double space produces an empty word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sailor names with more than two words, used when the caller does not provide a list.
LONG_NAMES = ("Jean Le Cam", "Denis Van Weynbergh")

# Maximum team name length in silver: in words after a two-word sailor name, or in characters
# after a listed long name.
MAX_TEAM_LENGTH = 1000


def _strip_prefix(text: Column | str, prefix: Column | str) -> Column:
    return F.substr(text, F.length(prefix) + 2)


def extract_sailor_name(skipper_boat: Column | str, long_name: Column | str) -> Column:
    """Return the matched ``long_name`` prefix, falling back to the cell's first two words."""
    return F.coalesce(long_name, F.substring_index(skipper_boat, " ", 2), F.lit(""))


def extract_team_name(skipper_boat: Column | str, long_name: Column | str) -> Column:
    """Return the text after the name from :func:`extract_sailor_name`, or an empty string."""
    after_long_name = F.trim(
        F.substring(_strip_prefix(skipper_boat, long_name), 1, MAX_TEAM_LENGTH)
    )
    after_two_words = _strip_prefix(
        skipper_boat, F.substring_index(skipper_boat, " ", 2)
    )
    return F.coalesce(
        after_long_name,
        F.substring_index(after_two_words, " ", MAX_TEAM_LENGTH),
        F.lit(""),
    )


def nation_code(nationality_sail: Column | str) -> Column:
    """Extract the first word of a cell such as ``POR POR 12``, preserving nulls."""
    return F.substring_index(nationality_sail, " ", 1)


def sail_number(nationality_sail: Column | str) -> Column:
    """Return the second and third words of a cell such as ``POR POR 12``, or an empty string."""
    remainder = _strip_prefix(nationality_sail, nation_code(nationality_sail))
    return F.coalesce(F.substring_index(remainder, " ", 2), F.lit(""))
