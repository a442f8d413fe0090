"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.settings import NULL_TOKENS

# Characters Python's str.strip() removes: Unicode white space plus the
# ASCII file, group, record and unit separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A zero-width cut before every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space (tabs and Unicode spaces included) at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def title_case(c) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter;
    lower-case every other letter ("sci-fi" gives "Sci-Fi").

    Unlike ``initcap``, which only starts words after spaces, this starts a
    word after any non-letter.  The text is cut before each word start and
    each piece is capitalised.
    """
    pieces = F.split(col_of(c), _WORD_START)

    def capitalise(p):
        first = F.substring(p, 1, 1)
        # Title case of the sharp s is "Ss" (its upper case is "SS").
        head = F.when(first == "ß", F.lit("Ss")).otherwise(F.upper(first))
        return F.concat(head, F.lower(F.substring(p, 2, 1 << 30)))

    return F.array_join(F.transform(pieces, capitalise), "")


def normalize_show_name(c) -> Column:
    """Strip surrounding white space, then title-case."""
    return title_case(strip_space(c))


def null_tokens(c, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens, else the text."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c) -> Column:
    """Null when the text is exactly empty."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c) -> Column:
    """Null for NaN, so that NaN behaves as a missing number."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
