"""Text normalisation as Spark column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters kept besides a-z: the accented letters of Portuguese (and ñ); every other
# character except white space is deleted (not replaced), so "bom,mas" becomes "bommas".
KEPT_LETTERS = "áàâãéèêíïóôõöúçñ"
# Every Unicode blank counts as white space (no-break space included), so it still parts two words.
BLANKS = "\\s\\x{85}\\p{Z}"
DELETE_PATTERN = f"[^a-z{KEPT_LETTERS}{BLANKS}]"
SPLIT_PATTERN = f"[{BLANKS}]+"


def default_stop_words(language: str = "portuguese") -> tuple[str, ...]:
    """The Snowball stop-word list that Spark MLlib loads; needs a running session."""
    return tuple(w for w in StopWordsRemover.loadDefaultStopWords(language) if w)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_tokens(col, stop_words=None, min_len: int = 3) -> Column:
    """Lower-case, delete symbols/digits, split on white space, drop stop words and short tokens."""
    stop = list(default_stop_words() if stop_words is None else stop_words)
    text = F.coalesce(_c(col).cast("string"), F.lit(""))
    kept = F.regexp_replace(F.lower(text), DELETE_PATTERN, "")
    toks = F.split(kept, SPLIT_PATTERN)
    # IN over a literal list is planned as a hash-set lookup (InSet), not a scan of the list.
    if not stop:
        return F.filter(toks, lambda t: F.length(t) >= min_len)
    return F.filter(toks, lambda t: (F.length(t) >= min_len) & ~t.isin(stop))


def clean_text(col, stop_words=None) -> Column:
    """Cleaned text: kept tokens joined by one space ('' when none)."""
    return F.array_join(clean_tokens(col, stop_words), " ")
