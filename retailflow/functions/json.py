"""Reading one top-level field of JSON text, as text.

``json_field_text(col, key)`` returns the field the way a JSON ``->>``
operator does: a string value unescaped and untrimmed; a number, boolean,
array or object exactly as it is written; NULL when the text is NULL, is not
valid JSON, is not an object, lacks the key at top level, or holds JSON null.

Spark's JSON readers write numbers, arrays and objects anew (``1.50`` comes
back as ``1.5``).  So for values other than strings, a fold over the text's
tokens, which tracks quotes and depth, finds where the value begins and ends.
Everything runs in the JVM; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped character, a mark that JSON gives a meaning, or a stretch of others.
_TOKEN = r'\\[\s\S]|["{}\[\]:,]|[^\\"{}\[\]:,]+'
_BLANK = " \t\n\r"


def json_field_text(json_text: Column, key: str) -> Column:
    """The text of top-level field ``key`` of ``json_text``; see the module doc."""
    path = "$['" + key.replace("'", "\\'") + "']"
    # Within brackets, text behind the object makes the whole invalid or adds an element.
    whole = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]")))
    single = whole.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    value = F.try_variant_get(F.when(single, F.try_parse_json(json_text)), path, "variant")
    as_text = F.try_variant_get(value, "$", "string")
    is_text = F.schema_of_variant(value) == "STRING"
    return F.when(as_text.isNull() | is_text, as_text).otherwise(F.coalesce(_as_written(json_text, key), as_text))


def _as_written(json_text: Column, key: str) -> Column:
    """The value of top-level field ``key`` of a valid JSON object as it is written there."""

    def step(at: Column, token: Column) -> Column:
        mark = ~at["quoted"]
        opens, closes = mark & token.isin("{", "["), mark & token.isin("}", "]")
        top = mark & (at["depth"] == 1)
        name = F.btrim(F.substring(json_text, at["name"], at["place"] - at["name"]), F.lit(_BLANK))
        found = top & (token == ":") & (name == F.lit(f'"{key}"'))
        ends = top & token.isin(",", "}") & (at["begin"] > 0) & (at["end"] == 0)
        return F.struct(
            (at["place"] + F.length(token)).alias("place"),
            (at["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("depth"),
            (at["quoted"] != (token == '"')).alias("quoted"),
            F.when((top & (token == ",")) | (opens & (at["depth"] == 0)), at["place"] + 1).otherwise(at["name"]).alias("name"),
            F.when(found, at["place"] + 1).otherwise(at["begin"]).alias("begin"),
            F.when(found, 0).when(ends, at["place"]).otherwise(at["end"]).alias("end"),
        )

    start = {"place": F.lit(1), "depth": F.lit(0), "quoted": F.lit(False), "name": F.lit(0), "begin": F.lit(0), "end": F.lit(0)}
    return F.aggregate(
        F.regexp_extract_all(json_text, F.lit(_TOKEN), 0),
        F.struct(*[v.alias(k) for k, v in start.items()]),
        step,
        lambda at: F.when(at["end"] > 0, F.btrim(F.substring(json_text, at["begin"], at["end"] - at["begin"]), F.lit(_BLANK))),
    )
