"""Column expressions for the text rules shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure cell counts when, after trimming spaces, it is a plain decimal
# number: optional minus, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# HTML entities decoded in team names: the five that pages use.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str) -> Column:
    """The cell as a double when it reads as a plain decimal, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.cast("double"))


def plain_text(c: Column | str) -> Column:
    """The value as text, with numbers as plain decimals: 0.0005 instead of 5.0E-4."""
    text = _col(c).cast("string")
    decimal = F.regexp_replace(_col(c).cast("double").cast("decimal(38,20)").cast("string"),
                               r"\.?0+$", "")
    return F.when(text.rlike(r"^-?[0-9.]+E-?[0-9]+$"), decimal).otherwise(text)


def is_plain_number(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_DECIMAL), F.lit(False))


def unescape_entities(c: Column | str) -> Column:
    """Decode &lt; &gt; &quot; &#39; and then &amp;, so that '&amp;lt;' stays '&lt;'."""
    out = _col(c)
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def url_path(url: Column | str) -> Column:
    """The path part of an absolute URL ('' when it has none)."""
    return F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def decode_payload(c: Column | str) -> Column:
    r"""Undo the backslash escapes of an embedded payload.

    ``\xNN`` escapes are bytes of UTF-8 text; ``\\`` and ``\'`` are a backslash
    and a quote. The text is rewritten into percent-encoding (escaping any
    literal '%' and '+' first) and then URL-decoded, which turns byte runs
    into UTF-8 characters without garbling them.
    """
    s = _col(c)
    s = F.replace(s, F.lit("%"), F.lit("%25"))
    s = F.replace(s, F.lit("+"), F.lit("%2B"))
    # Pairs of backslashes first, left to right, so that '\\x41' keeps 'x41'.
    s = F.regexp_replace(s, r"\\\\", "%5C")
    s = F.replace(s, F.lit("\\'"), F.lit("%27"))
    s = F.regexp_replace(s, r"\\x([0-9A-Fa-f]{2})", "%$1")
    return F.try_url_decode(s)


def cut_between(c: Column | str, start: str, end: str) -> Column:
    """Text between the first ``start`` and the first ``end``; NULL if either is absent.

    When the first ``end`` comes before the text after ``start``, the result is ''.
    """
    s = _col(c)
    p = F.instr(s, start)
    q = F.instr(s, end)
    begin = p + F.lit(len(start))
    length = F.greatest(q - begin, F.lit(0))
    return F.when((p > 0) & (q > 0), F.substring(s, begin, length))
