"""Text helpers: Unicode white-space stripping and URL path pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that count as white space when titles and thumbnail
# pieces are stripped (those for which Python's str.isspace is true): tab,
# LF, VT, FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Index (from 0) of the thumbnail URL piece, split at '/', that names the
# product's category. In https://host/products/images/<category>/file.png the
# pieces are 'https:', '', host, 'products', 'images', <category>, file.
THUMBNAIL_CATEGORY_PIECE = 5


def strip_whitespace(c: Column | str) -> Column:
    """Remove the white-space characters above from both ends; inner text is kept."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def path_pieces(c: Column | str) -> Column:
    """Split at '/', keeping empty pieces (so 'a//b' has three pieces)."""
    return F.split(F.col(c) if isinstance(c, str) else c, "/", -1)


def path_piece(c: Column | str, index: int) -> Column:
    """Piece ``index`` (from 0) of a '/'-separated string, NULL when it is absent."""
    return F.get(path_pieces(c), index)


def thumbnail_category(thumbnail: Column | str) -> Column:
    """The category piece of a thumbnail URL, stripped of white space."""
    return strip_whitespace(path_piece(thumbnail, THUMBNAIL_CATEGORY_PIECE))


def thumbnail_too_short(thumbnail: Column | str) -> Column:
    """True when the thumbnail has no category piece at all (NULL or too few pieces)."""
    t = F.col(thumbnail) if isinstance(thumbnail, str) else thumbnail
    # What precedes a slash is the whole text only when it has no such slash; no piece is built for this.
    return t.isNull() | (F.substring_index(t, "/", THUMBNAIL_CATEGORY_PIECE) == t)


def thumbnail_malformed(thumbnail: Column | str) -> Column:
    """True when a thumbnail yields no category: NULL, too short, or an empty piece."""
    return thumbnail_too_short(thumbnail) | (F.length(thumbnail_category(thumbnail)) == 0)


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(F.col(c) if isinstance(c, str) else c)
