"""String column expressions; all run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.util import col_of

# The Unicode white-space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# to hair space (U+2000-U+200A), line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
# `trim` alone removes only blanks, so tabs and no-break spaces would survive.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Zero-width boundaries on both sides of every non-letter character, so a
# split yields runs of letters and single non-letters.
_LETTER_RUN_BOUNDARY = r"(?<=\P{L})|(?=\P{L})"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Each run of letters starts upper case, the rest lower case.

    ``NetBanking`` becomes ``Netbanking`` and ``net-banking`` becomes
    ``Net-Banking``. Spark's ``initcap`` alone only splits on spaces, so it is
    used directly only for text of letters and blanks; text without letters is
    unchanged; anything else is split into letter runs first.
    """
    x = col_of(c)
    pieces = F.split(x, _LETTER_RUN_BOUNDARY)
    general = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return (
        F.when(~x.rlike(r"\p{L}"), x)
        .when(~x.rlike(r"[^\p{L} ]"), F.initcap(x))
        .otherwise(general)
    )


def trigram_set(c: Column | str) -> Column:
    """The set of trigrams of a text, as an array of distinct strings.

    The text is lower-cased and split into words of letters and digits; each
    word is padded with two spaces in front and one behind, and every
    3-character substring of a padded word is a trigram.
    """
    words = F.filter(F.split(F.lower(col_of(c)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.length(w) - 2),
            lambda i: F.substring(w, i, 3),
        ),
    )
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(a: Column, b: Column) -> Column:
    """|A intersect B| / |A union B| of two trigram arrays; 0 when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter.cast("double") / union.cast("double"))


def name_slug(c: Column | str) -> Column:
    """A name as a folder name: trimmed, lower-cased, each run of blanks an underscore."""
    return F.regexp_replace(F.lower(trim_ws(c)), r"\s+", "_")
