"""Column expressions for JSON records held as VARIANT.

Every landed line, frame and block body is parsed once into a VARIANT and the
typed columns are read out of it with ``try_variant_get``.  All helpers return
``Column`` objects, so they stay inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space, as a Java regex
# class: ASCII space and controls \t \n \x0b \x0c \r, the separators \x1c-\x1f,
# next line \x85 and every Unicode space separator.
_BLANK_LINE = r"^[\s\x1c-\x1f\x85\p{Z}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or white space only."""
    return _col(text).rlike(_BLANK_LINE)


# Stands after the text inside an array, where only one whole value can be before it.
_END = "\u0003end"


def parse_json(text: Column | str) -> Column:
    """Parse text as exactly one JSON value into a VARIANT; NULL when it is not.

    The parser stops after the first value and ignores what follows.  Read as
    the first of two array elements, a text with more than one value, or with
    anything behind it, loses the mark in second place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"\\u0003end"]')))

    def only_value(p: Column) -> Column:
        whole = vget(p, "$[1]", "string").eqNullSafe(F.lit(_END)) & vget(p, "$[2]").isNull()
        return F.when(whole, vget(p, "$[0]"))

    # The three looks at the pair go through a lambda variable, so the text is parsed once.
    return F.transform(F.array(pair), only_value)[0]


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, computed once per row however often it is used.

    Spark copies the expression behind a column into every filter on it.  It
    never does so across an explode, here of an array with one element.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))


def vget(v: Column | str, path: str, type_: str = "variant") -> Column:
    """Read ``path`` from a VARIANT as ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(_col(v), path, type_)


def vget_text(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as text: strings unquoted, other values as JSON."""
    return vget(v, path, "string")


def vget_long(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as a BIGINT.

    A JSON number or numeric text is rounded half away from zero (12.5 gives 13,
    -2.5 gives -3).  Booleans, objects, arrays, other text and values outside
    the BIGINT range give NULL.  The value goes through its text form so that
    ``true`` is not read as 1.
    """
    text = vget_text(v, path)
    return text.try_cast("decimal(38,0)").try_cast("bigint")


def vget_double(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as a DOUBLE; numeric text is parsed, anything else is NULL."""
    return vget_text(v, path).try_cast("double")


def vget_array(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as ``ARRAY<VARIANT>``; NULL unless it is an array."""
    return vget(v, path, "array<variant>")


def vget_object(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as ``MAP<STRING, VARIANT>``; NULL unless it is an object."""
    return vget(v, path, "map<string,variant>")


def has_key(v: Column | str, key: str) -> Column:
    """True when ``v`` is an object holding ``key``, even when its value is JSON null."""
    return vget(v, f"$[{_quote(key)}]", "variant").isNotNull() & vget_object(v).isNotNull()


def is_object(v: Column | str) -> Column:
    return vget_object(v).isNotNull()


def is_array(v: Column | str) -> Column:
    return vget_array(v).isNotNull()


def _quote(key: str) -> str:
    """A bracketed JSON-path key, for names holding dashes or dots."""
    return '"' + key.replace("\\", "\\\\").replace('"', '\\"') + '"'


def key_path(*keys: str) -> str:
    """Build ``$["a"]["b-c"]`` from plain key names."""
    return "$" + "".join(f"[{_quote(k)}]" for k in keys)


def wrap_raw_text(text: Column | str) -> Column:
    """The object ``{"raw": text}`` as a VARIANT, for frames that are not JSON."""
    return F.to_variant_object(F.struct(_col(text).alias("raw")))


def parse_or_wrap(text: Column | str) -> Column:
    """Parse text as JSON, or wrap it as ``{"raw": text}`` when it is not JSON."""
    return F.coalesce(parse_json(text), wrap_raw_text(text))


def object_keys_shape(v: Column | str) -> Column:
    """The sorted top-level keys of a JSON object joined with ',' ('' when empty)."""
    keys = F.json_object_keys(F.to_json(_col(v)))
    return F.array_join(F.array_sort(keys), ",")


# The pieces of a JSON text: strings, numbers, and what stands between them.
_JSON_PIECES = r'("(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'


def value_digest(v: Column | str) -> Column:
    """SHA-256 of a JSON value by meaning: key order, spacing and the notation of numbers don't matter.

    A VARIANT keeps ``1e2`` as a double, whose text is ``100.0``, and ``100``
    as an integer.  Numbers in a double's notation are rewritten as decimals
    where 38 digits hold them.
    """
    def plain(piece: Column) -> Column:
        number = piece.try_cast("decimal(38,15)")
        same = piece.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$") & (number.cast("double") == piece.try_cast("double"))
        return F.when(same, F.regexp_replace(number.cast("string"), r"\.?0+$", "")).otherwise(piece)

    text = F.to_json(_col(v))
    pieces = F.transform(F.regexp_extract_all(text, F.lit(_JSON_PIECES)), plain)
    return F.sha2(F.when(text.rlike(r"[0-9]\.0|[0-9]E"), F.array_join(pieces, "")).otherwise(text), 256)


def undecoded(rows: DataFrame, record: str, paths: dict[str, str], keep: list[str]) -> DataFrame:
    """Values that are present in ``record`` but left their typed column NULL.

    ``paths`` maps columns of ``rows`` to their places in the VARIANT column
    ``record``.  One row per lost value: the ``keep`` columns, ``column_name``
    and ``raw_value``.  Absent values and JSON nulls are not lost.
    """
    lost = []
    for name, path in paths.items():
        value = vget(record, path)
        lost.append(F.when(value.isNotNull() & ~F.is_variant_null(value) & F.col(name).isNull(),
                           F.struct(F.lit(name).alias("column_name"), value.alias("raw_value"))))
    return rows.select(*keep, F.inline(F.filter(F.array(*lost), lambda x: x.isNotNull())))
