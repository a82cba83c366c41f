"""Free-text helpers: participant lists, activity verbs and purchase tokens.

All of them are built-in Spark expressions (``split``, ``transform``,
``filter``, ``regexp_*``), so they stay inside whole-stage code generation and
never cross into a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- participant lists -----------------------------------------------------

# One leading '[' and one trailing ']' of a rendered list are removed, then the
# text is split on commas.
_LIST_BRACKETS = r"^\[|\]$"


def participant_list(owed_by: Column) -> Column:
    """The rendered ``owed_by`` text as an array of raw (untrimmed) elements.

    ``''`` gives ``['']`` (one element), NULL gives NULL.
    """
    return F.split(F.regexp_replace(owed_by, _LIST_BRACKETS, ""), ",")


def participants(owed_by: Column) -> Column:
    """Participant names: raw elements with surrounding spaces trimmed."""
    return F.transform(participant_list(owed_by), lambda x: F.trim(x))


# --- activity classification -----------------------------------------------

# Verb classes of the activity log; verbs compare case-sensitively.
VISIT_VERBS = ("opened", "logged")
CREATE_VERBS = ("created",)
MODIFY_VERBS = ("updated", "deleted")

# Parts of the day by hour: 0-11 Morning, 12-17 Afternoon, otherwise Night.
MORNING_END_HOUR = 11
AFTERNOON_END_HOUR = 17


def activity_verb(activity: Column) -> Column:
    """Text before the first space; ``''`` when there is none; NULL for NULL."""
    return F.regexp_extract(activity, r"^([^ ]*) ", 1)


def is_visit(verb: Column) -> Column:
    return F.coalesce(verb.isin(*VISIT_VERBS), F.lit(False))


def is_create(verb: Column) -> Column:
    return F.coalesce(verb.isin(*CREATE_VERBS), F.lit(False))


def is_modification(verb: Column) -> Column:
    return F.coalesce(verb.isin(*MODIFY_VERBS), F.lit(False))


def day_part(ts: Column) -> Column:
    """``Morning``, ``Afternoon`` or ``Night`` from the hour; NULL times are Night."""
    h = F.hour(ts)
    return (
        F.when(h <= MORNING_END_HOUR, F.lit("Morning"))
        .when(h <= AFTERNOON_END_HOUR, F.lit("Afternoon"))
        .otherwise(F.lit("Night"))
    )


def activity_subject(activity: Column) -> Column:
    """The part of an activity naming the entry's items.

    It starts four characters after the first ``for`` (case-sensitive, also
    inside words such as ``before``), or at character 4 when there is none.
    """
    start = F.instr(activity, "for") + F.lit(4)
    return F.substring(activity, start, F.length(activity))


def match_key(text: Column) -> Column:
    """Items as compared between an entry and its activity: spaces trimmed, lower case."""
    return F.lower(F.trim(text))


# --- purchase tokens --------------------------------------------------------

# Item texts split at these separators: , & + / newline, and " and " or
# " with " between single spaces, in any case.
TOKEN_SPLIT = r"(?i)[,&+/\n]| and | with "

# Pieces that are not purchases; shorter ones are dropped for their length.
STOP_WORDS = ("and", "for", "etc", "the", "with", "without")

MIN_TOKEN_LENGTH = 3

# Unicode whitespace as Python's str.strip() sees it (includes \x1c-\x1f).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f\x85]+|[\s\x1c-\x1f\x85]+$"


def unicode_strip(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def item_tokens(items: Column) -> Column:
    """Normalised purchase tokens of an item text, as an array (repeats kept)."""
    pieces = F.transform(F.split(items, TOKEN_SPLIT), lambda p: F.lower(unicode_strip(p)))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(
        pieces,
        lambda t: (F.length(t) >= MIN_TOKEN_LENGTH) & ~F.array_contains(stop, t),
    )


# --- keyword categories -----------------------------------------------------

# Keyword dictionary, in priority order: the first group with any keyword as a
# whole word decides the category, whatever the order of words in the text.
CATEGORY_KEYWORDS = (
    ("groceries", ("maggi", "maggie", "milk", "bread", "egg", "eggs", "aloo", "pyaaz", "onion", "pyaz",
                   "mushroom", "oil", "ginger", "curd", "dahi", "pepper", "tea", "paneer", "salt",
                   "water", "coffee", "grocery", "gro")),
    ("online_groceries", ("zepto", "instamart", "blinkit")),
    ("food_delivery", ("zomato", "swiggy", "eatclub")),
    ("food", ("katyayni", "katiyani")),
    ("food_delivery", ("biryani", "briyani", "sandwich", "dosa", "pizza", "parota")),
    ("fruits", ("banana",)),
    ("transport", ("auto", "cab", "taxi")),
)
DEFAULT_CATEGORY = "other"


def keyword_pattern(words: tuple[str, ...]) -> str:
    return r"(?U)\b(?:" + "|".join(words) + r")\b"


def item_category(token: Column, keywords=CATEGORY_KEYWORDS, default: str = DEFAULT_CATEGORY) -> Column:
    """Category of one token from the keyword dictionary; ``default`` when nothing matches."""
    cleaned = F.lower(token)
    expr = None
    for category, words in keywords:
        cond = cleaned.rlike(keyword_pattern(words))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.when(token.isNull() | (cleaned == ""), F.lit(default)).otherwise(expr.otherwise(F.lit(default)))
