"""Term-level column expressions: namespaces, object identity, value kinds,
escape decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix through the last '#' or '/', else through the last ':', else the
# whole IRI.  Greedy alternatives in one regex evaluate in a single pass.
_NAMESPACE_RE = r"(?s)^(.*[#/]|.*:|.*)"


def namespace_of(iri: Column | str) -> Column:
    """Namespace of an IRI: through its last '#' or '/', else its last ':'."""
    c = F.col(iri) if isinstance(iri, str) else iri
    return F.regexp_extract(c, _NAMESPACE_RE, 1)


def lang_norm(col: str = "o_lang") -> Column:
    """Language tag compared without regard to case."""
    return F.lower(F.col(col))


def object_key() -> Column:
    """Identity of an object term: kind, text, datatype and lower-cased tag.

    Wrapped in a struct so distinct counts keep rows with a null field.
    """
    return F.struct(
        F.col("o_kind").alias("k"), F.col("o").alias("v"),
        F.col("o_datatype").alias("dt"), lang_norm().alias("lang"))


def literal_class() -> Column:
    """Datatype IRI when set, '@' plus the lower-cased tag when tagged, else 'plain'."""
    return (F.when(F.col("o_datatype").isNotNull(), F.col("o_datatype"))
            .when(F.col("o_lang").isNotNull(), F.concat(F.lit("@"), lang_norm()))
            .otherwise(F.lit("plain")))


def value_kind() -> Column:
    """'iri' / 'bnode' for resources; for literals '@lang', the datatype, or 'plain'."""
    return (F.when(F.col("o_kind") != "literal", F.col("o_kind"))
            .when(F.col("o_lang").isNotNull(), F.lit("@lang"))
            .when(F.col("o_datatype").isNotNull(), F.col("o_datatype"))
            .otherwise(F.lit("plain")))


# Escape tokens: \uXXXX, \UXXXXXXXX, a single-character escape, or a run of
# plain text.  Possessive run so long literals do not recurse in the regex.
_TOKEN_RE = r"(?s)(\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]++)"

# Single-character escapes of N-Triples literals and the characters they stand for.
_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f",
          '"': '"', "'": "'", "\\": "\\"}


def _code_point_text(hex_digits: Column) -> Column:
    """The character with the given hexadecimal code point, via UTF-16BE.

    Surrogates and values above U+10FFFF become U+FFFD.
    """
    cp = F.conv(hex_digits, 16, 10).cast("long")
    bmp = F.decode(F.unhex(F.lpad(F.conv(cp, 10, 16), 4, "0")), "UTF-16BE")
    off = cp - F.lit(0x10000)
    hi = F.lpad(F.conv(F.lit(0xD800) + F.shiftright(off, 10), 10, 16), 4, "0")
    lo = F.lpad(F.conv(F.lit(0xDC00) + off.bitwiseAND(0x3FF), 10, 16), 4, "0")
    astral = F.decode(F.unhex(F.concat(hi, lo)), "UTF-16BE")
    return (F.when((cp >= 0xD800) & (cp <= 0xDFFF), F.lit("�"))
            .when(cp > 0x10FFFF, F.lit("�"))
            .when(cp < 0x10000, bmp)
            .otherwise(astral))


def _decode_token(tok: Column) -> Column:
    expr = (F.when(tok.startswith("\\u") & (F.length(tok) == 6), _code_point_text(F.substring(tok, 3, 4)))
            .when(tok.startswith("\\U") & (F.length(tok) == 10), _code_point_text(F.substring(tok, 3, 8))))
    for k, v in _ECHAR.items():
        expr = expr.when(tok == F.lit("\\" + k), F.lit(v))
    return expr.otherwise(tok)


def unescape(raw: Column) -> Column:
    """Decode N-Triples escapes in one left-to-right pass.

    Only values containing a backslash take the (interpreted) token path;
    everything else passes through unchanged inside whole-stage codegen.
    """
    tokens = F.regexp_extract_all(raw, F.lit(_TOKEN_RE), 1)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(raw, "\\") > 0, decoded).otherwise(raw)


def decode_terms(t: DataFrame, columns: Sequence[str] = ("s", "p", "o", "o_datatype")) -> DataFrame:
    """Decode N-Triples escapes in every listed term column of a table.

    For tables whose terms were stored as written (escapes intact), e.g.
    triples split from lines by another tool.  Columns missing from ``t``
    are skipped; all other columns pass through in place.
    """
    todo = [c for c in columns if c in t.columns]
    return t.withColumns({c: unescape(F.col(c)) for c in todo})


def escape_literal(text: Column) -> Column:
    """Escape literal text for N-Triples: backslash, quote, LF and CR."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def format_term(value: Column, kind: Column, datatype: Column | None = None,
                lang: Column | None = None) -> Column:
    """Serialize one term as N-Triples text."""
    lit = F.concat(F.lit('"'), escape_literal(value), F.lit('"'))
    if lang is not None and datatype is not None:
        lit = (F.when(lang.isNotNull(), F.concat(lit, F.lit("@"), lang))
               .when(datatype.isNotNull(), F.concat(lit, F.lit("^^<"), datatype, F.lit(">")))
               .otherwise(lit))
    return (F.when(kind == "iri", F.concat(F.lit("<"), value, F.lit(">")))
            .when(kind == "bnode", value)
            .otherwise(lit))
