"""Text repairs shared by the cleaning step and the analysts' view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Text that is already title case: capitalised ASCII words separated by single spaces.
_ALREADY_TITLED = r"^[A-Z][a-z]*( [A-Z][a-z]*)*$"


def title_case(col: Column) -> Column:
    """Upper-cases the first letter of each space-separated word and lower-cases the rest.

    Spaces are kept exactly (no trimming, doubled spaces stay), so ``'north '``
    becomes ``'North '``. Values already in title case pass through a
    generated-code regex check; only the rest take the word-by-word path
    (``split``/``transform``), which avoids ``initcap``'s locale-aware start-up.
    """
    words = F.split(F.lower(col), " ", -1)
    titled = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.when(col.rlike(_ALREADY_TITLED), col).when(col.isNotNull(), F.array_join(titled, " "))


def unknown_product(category: Column, suffix: str) -> Column:
    """The placeholder name for a product without one: ``<category><suffix>``; null without a category."""
    return F.concat(category, F.lit(suffix))
