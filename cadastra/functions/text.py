"""Text normalisation: accent/case folding, NUL scrubbing, slugs, roots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin-1 letters and the base letter each one folds to, position by
# position.  Characters outside this list are kept as they are before
# upper-casing (so 'º', 'ª' survive and 'ß' is left to the case mapping).
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy"

assert len(ACCENTED) == len(UNACCENTED)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c) -> Column:
    """NULL text becomes '' (landed CSV has no NULLs, only empty fields)."""
    return F.coalesce(_col(c), F.lit(""))


def fold(c) -> Column:
    """Accent- and case-folded text; NULL folds to ''.  Whitespace is kept."""
    return F.upper(F.translate(text_or_empty(c), ACCENTED, UNACCENTED))


def fold_query(c) -> Column:
    """Fold applied to user-typed search terms: also strips outer whitespace."""
    return fold(F.trim(text_or_empty(c)))


def fold_text(value: str | None) -> str:
    """Driver-side twin of :func:`fold_query` for literal parameters."""
    table = str.maketrans(ACCENTED, UNACCENTED)
    return (value or "").strip().translate(table).upper()


def scrub_nul(c) -> Column:
    """Remove every U+0000 character; NULL stays NULL."""
    return F.regexp_replace(_col(c), "\u0000", "")


def slugify(c) -> Column:
    """Lower-case slug: runs of characters outside ASCII letters and digits
    become one '_', leading and trailing '_' are dropped."""
    s = F.regexp_replace(_col(c), "[^a-zA-Z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.lower(s)


def root_of_key(c) -> Column:
    """8-character company root from a raw or punctuated id: drop everything
    but ASCII digits and keep the first eight characters."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.substring(digits, 1, 8)


def thousands(c) -> Column:
    """Integer written with '.' as thousands separator: 1234567 -> '1.234.567'."""
    return F.translate(F.format_number(_col(c).cast("double"), 0), ",", ".")
