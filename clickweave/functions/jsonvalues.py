"""Typed access to JSON object text with a declared set of top-level fields.

One parse per value: ``from_json`` into a struct of VARIANT fields keeps a missing
field (SQL NULL) apart from an explicit JSON null (a variant null). The parser stops at the
end of the first value, so the text is parsed inside an outer object whose last field is only
reached if no more than further fields follow the text's own object. Those would not be valid
in an array, so the text must also be the only element of one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _struct_of(fields: Iterable[str], kind: str) -> str:
    # a field that no object has keeps the struct from being empty
    return f"STRUCT<{', '.join(f'{_quote(f)}: {kind}' for f in (*fields, '-'))}>"


def _parsed_alone(text: Column, readings: dict[str, str]) -> tuple[Column, Callable[[Column], Column]]:
    """The outer object, with the text's own object under the name of each reading's type, and the check that it is whole."""
    outer = F.concat(F.lit("{"), *(part for name in readings for part in (F.lit(f'"{name}":'), text, F.lit(","))), F.lit('"end":true}'))
    schema = ", ".join(f"{name} {kind}" for name, kind in readings.items()) + ", end BOOLEAN"
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.from_json(outer, schema, _STRICT), lambda x: x["end"] & alone


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Struct of the named top-level fields as VARIANTs, parsed once; null unless the text is one JSON object."""
    parsed, whole = _parsed_alone(text, {"own": _struct_of(fields, "VARIANT")})
    return F.transform(F.array(parsed), lambda x: F.when(whole(x), x["own"]))[0]


def parse_record(text: Column, text_fields: Sequence[str], other_fields: Sequence[str] = ()) -> Column:
    """Struct telling how a text reads as a record of the given fields; never null.

    ``object``: it is one JSON object. ``present``: it has every text field. ``typed``: each of them holds a string or null.
    ``texts``: their strings, null for any other value. ``others``: the other fields as VARIANTs.
    Variants tell strings from other values, but are slow to read as text, so the texts are parsed as strings beside them.
    """
    parsed, whole = _parsed_alone(text, {"own": _struct_of((*text_fields, *other_fields), "VARIANT"), "texts": _struct_of(text_fields, "STRING")})

    def checked(x: Column) -> Column:
        kinds = F.array(*[F.schema_of_variant(x["own"][f]) for f in text_fields])
        typed = F.forall(kinds, lambda kind: F.coalesce(kind.isin("STRING", "VOID"), F.lit(False)))
        return F.when(whole(x) & x["own"].isNotNull(), F.struct(typed.alias("typed"), x["own"].alias("own"), x["texts"].alias("texts")))

    def record(x: Column) -> Column:
        own, texts = x["own"], x["texts"]
        strings = F.struct(*[F.when(F.schema_of_variant(own[f]) == "STRING", texts[f]).alias(f) for f in text_fields])
        return F.struct(
            x.isNotNull().alias("object"),
            F.coalesce(x["typed"] | F.forall(F.array(*[own[f] for f in text_fields]), lambda v: v.isNotNull()), F.lit(False)).alias("present"),
            F.coalesce(x["typed"], F.lit(False)).alias("typed"),
            F.when(x["typed"], F.struct(*[texts[f].alias(f) for f in text_fields])).otherwise(strings).alias("texts"),
            F.struct(*[own[f].alias(f) for f in other_fields]).alias("others"),
        )

    return F.transform(F.transform(F.array(parsed), checked), record)[0]


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is a JSON object."""
    return text.isNotNull() & parsed.isNotNull()


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array; null when absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def as_string(v: Column) -> Column:
    """The string held by a variant, or null for anything that is not a JSON string."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_int(v: Column) -> Column:
    """The integer held by a variant that is a JSON integer fitting 32 bits; else null."""
    s = F.schema_of_variant(v)
    return F.when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "int"))


def is_int(v: Column) -> Column:
    """True for a present field holding a JSON integer that fits 32 bits."""
    s = F.schema_of_variant(v)
    return v.isNotNull() & s.isin("TINYINT", "SMALLINT", "INT", "BIGINT") & F.try_variant_get(v, "$", "int").isNotNull()
