"""N-Triples 1.1 line parsing, classification and serialization.

A line is matched once against an anchored regular expression whose named
groups are emitted, separated by line feeds, with ``regexp_replace``.  A raw
line never contains a line feed, so a non-matching line comes back unchanged
and one regex evaluation both validates and splits.  Escapes are decoded only
for terms that contain a backslash, and decoded IRIs are re-checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import format_term, unescape

# IRIREF body: characters other than controls, space and <>"{}|^`\, or \u / \U escapes.
_IRI = r'(?:[^\x00-\x20<>"{}|^`\\]++|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+'
# BLANK_NODE_LABEL: no leading '-' or '.', no trailing '.'; the ranges are the grammar's PN_CHARS.
_PN_U = (r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D"
         r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}")
_PN = _PN_U + r"\-\u00B7\u0300-\u036F\u203F\u2040"
_BNODE = r"_:[" + _PN_U + r"](?:[" + _PN + r".]*[" + _PN + r"])?"
# STRING_LITERAL_QUOTE body; the possessive runs keep 60,000-character literals
# from overflowing the regex stack.
_LIT = r'(?:[^"\\\r\n]++|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+'
_LANG = r"[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"
_WS = r"[ \t]*+"

STATEMENT_RE = (
    r"(?s)^" + _WS
    + r"(?:<(?<si>" + _IRI + r")>|(?<sb>" + _BNODE + r"))" + _WS
    + r"<(?<p>" + _IRI + r")>" + _WS
    + r"(?:(?<oi><" + _IRI + r">)|(?<ob>" + _BNODE + r")|\"(?<ol>" + _LIT + r")\""
    + r"(?:\^\^(?<dt><" + _IRI + r">)|@(?<lang>" + _LANG + r"))?)"
    + _WS + r"\." + _WS + r"(?:#.*?)?\r?\z"
)
# Object and datatype IRIs keep their brackets, which tell an empty IRI from an absent one.
_FIELDS = ["si", "sb", "p", "oi", "ob", "ol", "dt", "lang"]
# Leading line feed marks a match; every group follows on its own "line".
_REPLACEMENT = "".join("\n${" + f + "}" for f in _FIELDS)

BLANK_RE = r"^\s*$"
COMMENT_RE = r"^\s*#"
_ABSOLUTE_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_IRI_FORBIDDEN_RE = r'[\x00-\x20<>"{}|^`\\]'

TRIPLE_COLUMNS = ["s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang"]


def _iri_ok(raw: Column, decoded: Column) -> Column:
    clean = (F.instr(raw, "\\") == 0) | ~decoded.rlike(_IRI_FORBIDDEN_RE)
    return decoded.rlike(_ABSOLUTE_RE) & clean


def _inner(bracketed: Column) -> Column:
    return F.substring(bracketed, F.lit(2), F.length(bracketed) - 2)


def _fields(parts: Column) -> dict[str, Column]:
    return {f: F.element_at(parts, i + 2) for i, f in enumerate(_FIELDS)}


def parse_lines(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Classify and parse every row of ``df[col]``.

    Returns ``keep`` columns plus ``status``, ``reason`` and the triple
    columns.  Blank and comment lines have status 'blank' / 'comment';
    lines the grammar rejects have status 'rejected' and a reason.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != col])
    line = F.col(col)
    matched = F.regexp_replace(line, F.lit(STATEMENT_RE), F.lit(_REPLACEMENT))
    staged = df.select(*keep, line.alias("_line"),
                       F.when(F.startswith(matched, F.lit("\n")), F.split(matched, "\n", -1)).alias("_parts"))
    f = _fields(F.col("_parts"))
    s_iri = unescape(f["si"])
    p_iri = unescape(f["p"])
    o_iri = unescape(_inner(f["oi"]))
    dt = unescape(_inner(f["dt"]))
    is_s_iri = f["sb"] == ""
    o_kind = F.when(f["oi"] != "", "iri").when(f["ob"] != "", "bnode").otherwise("literal")
    decoded = staged.select(
        *keep, "_line", "_parts",
        F.when(is_s_iri, s_iri).otherwise(f["sb"]).alias("s"),
        F.when(is_s_iri, "iri").otherwise("bnode").alias("s_kind"),
        p_iri.alias("p"),
        F.when(o_kind == "iri", o_iri).when(o_kind == "bnode", f["ob"])
         .otherwise(unescape(f["ol"])).alias("o"),
        o_kind.alias("o_kind"),
        F.when(f["dt"] != "", dt).alias("o_datatype"),
        F.when(f["lang"] != "", F.lower(f["lang"])).alias("o_lang"),
        f["si"].alias("_si"), f["oi"].alias("_oi"), f["p"].alias("_p"), f["dt"].alias("_dt"),
    )
    bad_s = is_s_iri & ~_iri_ok(F.col("_si"), F.col("s"))
    bad_p = ~_iri_ok(F.col("_p"), F.col("p"))
    bad_o = (F.col("o_kind") == "iri") & ~_iri_ok(F.col("_oi"), F.col("o"))
    bad_dt = (F.col("_dt") != "") & ~_iri_ok(F.col("_dt"), F.col("o_datatype"))
    is_s_iri = F.col("s_kind") == "iri"
    parsed = F.col("_parts").isNotNull()
    status = (F.when(parsed & ~(bad_s | bad_p | bad_o | bad_dt), F.lit("statement"))
              .when(F.col("_line").rlike(BLANK_RE), F.lit("blank"))
              .when(F.col("_line").rlike(COMMENT_RE), F.lit("comment"))
              .otherwise(F.lit("rejected")))
    reason = (F.when(parsed & bad_s, F.lit("subject IRI is relative or holds a forbidden character"))
              .when(parsed & bad_p, F.lit("predicate IRI is relative or holds a forbidden character"))
              .when(parsed & bad_o, F.lit("object IRI is relative or holds a forbidden character"))
              .when(parsed & bad_dt, F.lit("datatype IRI is relative or holds a forbidden character"))
              .when(~parsed, rejection_reason(F.col("_line"))))
    out = decoded.select(*keep, "_line", status.alias("status"), *TRIPLE_COLUMNS, reason.alias("_reason"))
    ok = F.col("status") == "statement"
    return out.select(
        *keep, F.col("_line").alias(col), "status",
        F.when(F.col("status") == "rejected", F.col("_reason")).alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in TRIPLE_COLUMNS])


def written_terms(line: Column) -> Column:
    """The IRIs and literals of a valid statement: an array of kind, raw (as written) and body (inside the marks)."""
    f = _fields(F.split(F.regexp_replace(line, F.lit(STATEMENT_RE), F.lit(_REPLACEMENT)), "\n", -1))

    def term(kind, raw, body):
        return F.struct(F.lit(kind).alias("kind"), raw.alias("raw"), body.alias("body"))

    def iri(body):
        return term("iri", F.concat(F.lit("<"), body, F.lit(">")), body)

    mark = F.when(f["dt"] != "", F.concat(F.lit("^^"), f["dt"])).when(
        f["lang"] != "", F.concat(F.lit("@"), f["lang"])).otherwise("")
    literal = term("literal", F.concat(F.lit('"'), f["ol"], F.lit('"'), mark), f["ol"])
    return F.array_compact(F.array(
        F.when(f["sb"] == "", iri(f["si"])), iri(f["p"]),
        F.when(f["oi"] != "", iri(_inner(f["oi"]))).when(f["ob"] == "", literal)))


def rejection_reason(line: Column) -> Column:
    """A short human-readable guess at why a line is not a statement."""
    body = F.regexp_replace(line, r"\r\z", "")
    return (F.when(body.rlike(r"^\s*\""), F.lit("literal used as subject"))
            .when(body.rlike(r"^\s*(<[^>]*>|_:\S+)\s*_:"), F.lit("blank node used as predicate"))
            .when(body.rlike(r"\"\^\^<[^>]*>@|\"@[A-Za-z-]+\^\^"), F.lit("literal has both a datatype and a language tag"))
            .when(body.rlike(r"\\[^tbnrf\"'\\uU]"), F.lit("unknown escape sequence"))
            .when(body.rlike(r"(^|[ \t])[A-Za-z][\w-]*:[A-Za-z_]"), F.lit("prefixed name instead of an IRI"))
            .when(body.rlike(r"<[^>]*\s[^>]*>"), F.lit("space inside an IRI"))
            .when(body.rlike(r"^(?:[^\"]*\"(?:[^\"\\]|\\.)*\")*[^\"]*\"(?:[^\"\\]|\\.)*$"), F.lit("unclosed quote"))
            .when(~body.rlike(r"\.\s*(#.*)?$"), F.lit("missing final dot or truncated line"))
            .otherwise(F.lit("not a valid N-Triples statement")))


def parse_ntriples(df: DataFrame, col: str = "line", on_error: str = "raise",
                   keep: list[str] | None = None) -> DataFrame:
    """Turn a column of N-Triples lines into triples rows.

    Blank and comment lines give no row.  ``on_error='raise'`` fails the job
    on the first rejected line; ``'drop'`` skips such lines (list them with
    :func:`rejected_lines`).
    """
    parsed = parse_lines(df, col, keep)
    is_statement = F.col("status") == "statement"
    if on_error == "raise":
        # One predicate, so the optimizer cannot evaluate the statement test
        # first and skip the failure for rejected lines.
        keep_row = (F.when(F.col("status") == "rejected",
                           F.raise_error(F.concat(F.lit("invalid N-Triples line: "), F.col(col))).cast("boolean"))
                    .otherwise(is_statement))
    elif on_error == "drop":
        keep_row = is_statement
    else:
        raise ValueError("on_error must be 'raise' or 'drop'")
    keep_cols = [c for c in parsed.columns if c not in (col, "status", "reason") + tuple(TRIPLE_COLUMNS)]
    return parsed.where(keep_row).select(*keep_cols, *TRIPLE_COLUMNS)


def rejected_lines(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Lines that are neither blank, comments nor valid statements, with a reason."""
    parsed = parse_lines(df, col, keep)
    keep_cols = [c for c in parsed.columns if c not in ("status", "reason") + tuple(TRIPLE_COLUMNS)]
    return parsed.where(F.col("status") == "rejected").select(*keep_cols, "reason")


def to_ntriples(t: DataFrame) -> Column:
    """N-Triples text of each triple (single spaces, final ' .')."""
    return F.concat_ws(
        " ",
        format_term(F.col("s"), F.col("s_kind")),
        format_term(F.col("p"), F.lit("iri")),
        format_term(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")),
        F.lit("."))
