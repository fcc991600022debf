"""Strict typed parsing of JSON records, in one parse per row.

``from_json`` alone accepts a number where text is declared and cannot tell a
syntax error from a mistyped member.  Here integer members are parsed as
integers (a string "1" or 1.5 raises the corrupt-record flag and leaves that
member NULL while the others survive), and text members are parsed as VARIANT,
so their JSON type can be checked with ``schema_of_variant`` without parsing
the text a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotline import schemas
from ballotline.functions.times import parse_vote_time

CORRUPT = "_corrupt_record"
_PARSED = "__parsed"

# Standard JSON only, and a flag for text that isn't.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

_END = "end of message"

# JSON types a text member may hold: a string, or an explicit null.
_TEXT_KINDS = ["STRING", "VOID"]


def parse_schema(fields: list[str]) -> T.StructType:
    """The ``from_json`` schema: integers typed, everything else as VARIANT."""
    out = []
    for f in fields:
        if f in schemas.INTEGER_FIELDS:
            out.append(T.StructField(f, T.IntegerType(), True))
        else:
            out.append(T.StructField(f, T.VariantType(), True))
    out.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(out)


def one_value(text: Column) -> Column:
    """Whether the text holds exactly one JSON value; parsers alone stop at its end and accept what follows.

    A mark is set after the text, and both are read as a list: the mark is its
    second entry only if the text is one whole value.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    return F.coalesce(F.get_json_object(marked, "$[1]") == _END, F.lit(False))


def with_members(df: DataFrame, text_col: str, fields: list[str], keep: list[str]) -> DataFrame:
    """Parse ``text_col`` as one JSON object and lift the named members.

    Output columns: ``keep``, then one typed column per field, then
    ``corrupt`` and ``unparseable``:

    * a text member needs a JSON string, an integer member a JSON integer in
      range, voting_time a string accepted by :func:`parse_vote_time`;
      anything else is NULL, as are absent members and JSON null;
    * ``corrupt`` is true when the text is not NULL and either does not parse
      as one object or has a member that does not fit;
    * ``unparseable`` is true when the text is not NULL and is empty or not
      one JSON object; such rows keep no member.
    """
    text = F.col(text_col)
    parsed_df = df.select(
        *keep, text.alias("__text"),
        F.from_json(text, parse_schema(fields), PARSE_OPTIONS).alias(_PARSED),
        one_value(text).alias("__one"),
    )
    parsed = F.col(_PARSED)
    text = F.col("__text")
    flagged = parsed[CORRUPT].isNotNull()
    # A syntax error and a mistyped member both set the corrupt-record column;
    # only for those rare rows is the text checked again for being an object.
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    not_object = F.when(flagged, ~is_object).otherwise(F.lit(False))
    unparseable = text.isNotNull() & (parsed.isNull() | ~F.col("__one") | not_object)

    members: list[Column] = []
    any_misfit = F.lit(False)
    for f in fields:
        raw = parsed[f]
        if f in schemas.INTEGER_FIELDS:
            value = raw
        else:
            kind = F.schema_of_variant(raw)
            as_text = F.when(kind == "STRING", F.variant_get(raw, "$", "string"))
            if f == "voting_time":
                value = parse_vote_time(as_text)
                misfit = raw.isNotNull() & (kind != "VOID") & value.isNull()
            else:
                value = as_text
                misfit = raw.isNotNull() & ~kind.isin(*_TEXT_KINDS)
            any_misfit = any_misfit | F.coalesce(misfit, F.lit(False))
        members.append(F.when(~unparseable, value).alias(f))
    corrupt = text.isNotNull() & (parsed.isNull() | flagged | any_misfit | unparseable)
    # The generator keeps later filters above the parse; pushed below, they would parse every text again.
    return parsed_df.select(*keep, F.inline(F.array(F.struct(
        *members, corrupt.alias("corrupt"), unparseable.alias("unparseable")))))
