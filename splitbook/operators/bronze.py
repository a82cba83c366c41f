"""Bronze layer: documents rendered as all-text rows.

Bronze keeps the source's text rendering of every value, so later layers can be
rebuilt from it alone:

* NULL, false, ``''`` and an empty list become ``''``; true becomes ``'True'``;
* lists are written as Python literals: ``['a', 'b']``, and the edit history as
  ``[{'items': 'x', 'price': 'y', 'paid_by': 'z', 'edited_at': None}]``, fields in source
  order. Inside them, unprintable characters are escaped and backslashes doubled, and a
  text with an apostrophe but no double quote stands in double quotes;
* then every apostrophe is removed, which leaves ``[a, b]``; nothing is trimmed or re-cased.

Fields bind by name, never by position, and a field the documents lack loads
as ``''``. ``_id`` and ``password`` never reach bronze. Two audit columns,
``created_at`` (load time) and ``created_by`` (loading account), carry one value
per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

# Bronze payload columns, in table order.
BRONZE_USERS = ("admin", "user_created_at", "username")
BRONZE_ENTRIES = (
    "entry_created_at",
    "entry_created_by",
    "date",
    "items",
    "notes",
    "owed_all",
    "owed_by",
    "paid_by",
    "previous_versions",
    "price",
    "updated_at",
)
BRONZE_ACTIVITIES = ("activity", "activity_created_at", "date", "username")

BRONZE_COLUMNS = {"users": BRONZE_USERS, "entries": BRONZE_ENTRIES, "activities": BRONZE_ACTIVITIES}

# Declared text lengths of bronze entries, in characters.
ENTRY_LENGTH_LIMITS = {
    "entry_created_at": 25,
    "entry_created_by": 25,
    "date": 25,
    "items": 100,
    "notes": 250,
    "owed_all": 25,
    "owed_by": 100,
    "paid_by": 25,
    "previous_versions": 2500,
    "price": 25,
    "updated_at": 25,
}

NONE_TEXT = "None"


def _strip_apostrophes(text: Column) -> Column:
    return F.replace(text, F.lit("'"), F.lit(""))


#: Characters that a Python literal escapes, besides the backslash.
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"

#: Texts that stand in a Python literal as they are: printable ASCII without quotes and backslashes.
_PLAIN = r"\A[ !#-&(-\[\]-~]*\z"


def _escaped_character(char: Column) -> Column:
    code = F.ascii(char)  # the code point, beyond ASCII as well
    digits = F.lower(F.hex(code))
    escape = F.when(code < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
    escape = escape.when(code < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
    return F.when(char.rlike(_UNPRINTABLE), escape.otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))).otherwise(char)


def text_literal(text: Column) -> Column:
    """``text`` as a Python string literal."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, escape in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        escaped = F.replace(escaped, F.lit(char), F.lit(escape))
    escaped = F.when(escaped.rlike(_UNPRINTABLE), F.array_join(F.transform(F.split(escaped, ""), _escaped_character), "")).otherwise(escaped)
    in_double = F.contains(text, F.lit("'")) & ~F.contains(text, F.lit('"'))
    return F.when(in_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def _render_scalar(value: Column, dtype) -> Column:
    """Python literal of one value inside a list."""
    if isinstance(dtype, BooleanType):
        return F.when(value.isNull(), F.lit(NONE_TEXT)).when(value, F.lit("True")).otherwise(F.lit("False"))
    if isinstance(dtype, StringType):
        return F.coalesce(text_literal(value), F.lit(NONE_TEXT))
    return F.coalesce(value.cast("string"), F.lit(NONE_TEXT))


def _render_struct(value: Column, dtype: StructType) -> Column:
    parts = []
    for i, field in enumerate(dtype.fields):
        sep = "" if i == 0 else ", "
        parts += [F.lit(f"{sep}'{field.name}': "), _render_scalar(value.getField(field.name), field.dataType)]
    return F.when(value.isNull(), F.lit(NONE_TEXT)).otherwise(F.concat(F.lit("{"), *parts, F.lit("}")))


def render_value(value: Column, dtype) -> Column:
    """Bronze text of a top-level document value (before apostrophe removal)."""
    if isinstance(dtype, BooleanType):
        return F.when(value, F.lit("True")).otherwise(F.lit(""))
    if isinstance(dtype, ArrayType):
        elem = dtype.elementType
        if isinstance(elem, StructType):
            rendered = F.transform(value, lambda v: _render_struct(v, elem))
        else:
            rendered = F.transform(value, lambda v: _render_scalar(v, elem))
        text = F.when(value.isNull() | (F.size(value) == 0), F.lit(""))
        if isinstance(elem, StringType):
            # Most lists hold plain names, which need no look at each one; a null counts as a backslash here.
            plain = F.array_join(value, "", "\\").rlike(_PLAIN)
            text = text.when(plain, F.concat(F.lit("['"), F.array_join(value, "', '"), F.lit("']")))
        return text.otherwise(F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]")))
    if isinstance(dtype, StringType):
        return F.coalesce(value, F.lit(""))
    return F.coalesce(value.cast("string"), F.lit(""))


def render_documents(docs: DataFrame, columns: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """All-text payload columns, bound by name; a missing field is ``''``.

    ``keep`` names columns passed through unrendered (such as ``_id``).
    """
    types = {f.name: f.dataType for f in docs.schema.fields}
    out = [F.col(k) for k in keep]
    for name in columns:
        if name in types:
            out.append(_strip_apostrophes(render_value(F.col(name), types[name])).alias(name))
        else:
            out.append(F.lit("").alias(name))
    return docs.select(*out)


def with_audit(df: DataFrame, loaded_at: Column | None = None, loaded_by: Column | None = None) -> DataFrame:
    """Add ``created_at`` and ``created_by``: load time and loading account."""
    at = loaded_at if loaded_at is not None else F.current_timestamp()
    by = loaded_by if loaded_by is not None else F.expr("current_user()")
    return df.withColumns({"created_at": at.cast("timestamp"), "created_by": by.cast("string")})


def bronze_users(current_members: DataFrame, **audit) -> DataFrame:
    return with_audit(render_documents(current_members, BRONZE_USERS), **audit)


def bronze_entries(current_expenses: DataFrame, **audit) -> DataFrame:
    return with_audit(render_documents(current_expenses, BRONZE_ENTRIES), **audit)


def bronze_activities(current_activities: DataFrame, **audit) -> DataFrame:
    return with_audit(render_documents(current_activities, BRONZE_ACTIVITIES), **audit)


def entry_length_violations(current_expenses: DataFrame, limits: dict[str, int] = ENTRY_LENGTH_LIMITS) -> DataFrame:
    """One row per current entry document and field whose rendered text exceeds its limit.

    Columns: ``_id, field, length``. Lengths count characters (code points)
    after apostrophe removal, with no trimming.
    """
    rendered = render_documents(current_expenses, tuple(limits), keep=("_id",))
    checks = F.array(
        *[
            F.when(F.length(F.col(name)) > F.lit(limit), F.struct(F.lit(name).alias("field"), F.length(F.col(name)).alias("length")))
            for name, limit in limits.items()
        ]
    )
    return (
        rendered.select("_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("v"))
        .select("_id", F.col("v.field").alias("field"), F.col("v.length").cast("int").alias("length"))
    )


def split_by_length(current_expenses: DataFrame, limits: dict[str, int] = ENTRY_LENGTH_LIMITS):
    """Conforming current entry documents and the length violations of the rest.

    Returns ``(conforming_docs, violations)``; a document with any over-long
    field is held back whole.
    """
    violations = entry_length_violations(current_expenses, limits)
    conforming = current_expenses.join(violations.select("_id").distinct(), "_id", "left_anti")
    return conforming, violations
