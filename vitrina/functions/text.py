"""Column expressions for the shop's text rules: slugs, codes, prices, folding and e-mail keys.

Everything here is a built-in Spark expression (JVM side, inside whole-stage codegen).
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers' JavaScript understands ``\s``: ASCII spaces and controls, the
# no-break space, the Unicode space separators, line/paragraph separators and the BOM.
JS_WHITESPACE = "\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters with diacritics and their base letter, built by rule.

    Every code point of Latin-1 Supplement and Latin Extended-A whose canonical
    decomposition starts with an ASCII letter maps to that letter (``á`` -> ``a``,
    ``ñ`` -> ``n``, ``ü`` -> ``u``).
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0180):
        ch = chr(cp)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower-case and strip accents, so that comparisons ignore case and accents."""
    return F.translate(F.lower(_col(c)), ACCENTED, UNACCENTED)


def text_key(c: Column | str) -> Column:
    """Key under which the shop's database holds two texts for the same: case, accents and
    trailing spaces ignored."""
    return fold(F.rtrim(_col(c)))


def email_key(c: Column | str) -> Column:
    """Key under which two e-mails are the same."""
    return text_key(c)


def email_local_part(c: Column | str) -> Column:
    """Text before the first ``@`` (the whole text when there is none)."""
    return F.substring_index(_col(c), "@", 1)


def slug_v1(c: Column | str) -> Column:
    """Slug of the first catalogue version.

    Lower-case; drop every character but ``a-z``, ``0-9``, ``-`` and white space (accented
    letters vanish); each white-space run becomes ``-``; each ``-`` run becomes one ``-``.
    Dashes at the edges stay.
    """
    kept = F.regexp_replace(F.lower(_col(c)), f"[^a-z0-9{JS_WHITESPACE}-]", "")
    dashed = F.regexp_replace(kept, f"[{JS_WHITESPACE}]+", "-")
    return F.regexp_replace(dashed, "-+", "-")


def name_slug(c: Column | str) -> Column:
    """Slug of the current catalogue: lower-case, keep ``a-z0-9`` and white space only
    (hyphens and accented letters dropped), each white-space run becomes ``-``."""
    kept = F.regexp_replace(F.lower(_col(c)), f"[^a-z0-9{JS_WHITESPACE}]", "")
    return F.regexp_replace(kept, f"[{JS_WHITESPACE}]+", "-")


def slug_v2(name: Column | str, id_: Column | str) -> Column:
    """Product slug of the current catalogue: :func:`name_slug` plus ``-<id>``."""
    return F.concat(name_slug(name), F.lit("-"), _col(id_).cast("string"))


def slug_backfill(name: Column | str, id_: Column | str) -> Column:
    """Slug the catalogue migration writes: plain spaces to ``-`` and ``ñ á ó`` to their
    base letter (lower-case letters only, before lower-casing), lower-case, then ``-<id>``."""
    return F.concat(F.lower(F.translate(_col(name), " ñáó", "-nao")), F.lit("-"),
                    _col(id_).cast("string"))


def sku_code(id_: Column | str) -> Column:
    """``3D-`` and the id, zero-padded to four digits; longer ids are never cut."""
    txt = _col(id_).cast("string")
    return F.concat(F.lit("3D-"), F.when(F.length(txt) < 4, F.lpad(txt, 4, "0")).otherwise(txt))


def markup_price(cost: Column | str, factor: Decimal | str | float = "1.4") -> Column:
    """``cost * factor`` rounded to cents, halves away from zero, in exact decimal."""
    f = Decimal(str(factor))
    return F.round(_col(cost) * F.lit(f), 2).cast("decimal(10,2)")


def flag_text(c: Column | str) -> Column:
    """A flag sent as text is true only for the text ``true``."""
    return _col(c).cast("string") == F.lit("true")


def decimal_text(c: Column | str, scale: int = 2) -> Column:
    """Decimal written with a fixed number of places (``2.5`` -> ``'2.50'``)."""
    return _col(c).cast(f"decimal(38,{scale})").cast("string")
