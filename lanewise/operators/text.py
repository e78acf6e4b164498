"""Review-text mining: cleaning, n-grams, keyed TF-IDF keywords, dictionary translation, cloud weights.

TF-IDF is a DataFrame query over a long ``(doc, term)`` table; no matrix is materialised.
Keys (for example ``review_score``) run every corpus in one job. Vocabularies are capped
per key with a ranked top-k, which Spark plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.textfx import DELETE_PATTERN, SPLIT_PATTERN, clean_text, default_stop_words

DOC_KEY = ["review_id", "order_id"]
UNTRANSLATED = "[Translation Error]"


def cleaned_reviews(reviews: DataFrame, stop_words=None) -> DataFrame:
    """One row per review: (review_id, order_id, review_score, cleaned, has_message)."""
    return reviews.select(*DOC_KEY, "review_score",
                          clean_text("review_comment_message", stop_words).alias("cleaned"),
                          F.col("review_comment_message").isNotNull().alias("has_message"))


def tokens_of(cleaned: str = "cleaned"):
    return F.filter(F.split(F.col(cleaned), " "), lambda t: t != "")


def ngrams(docs: DataFrame, doc_key=DOC_KEY, max_n: int = 3, cleaned: str = "cleaned") -> DataFrame:
    """Word n-grams (n = 1..max_n) with their start position, one row each.

    Shifted copies of the token array are zipped (t[i], t[i+1], t[i+2]) and exploded once, so the
    tokens are computed once per document, never once per element.
    """
    doc_key = list(doc_key)
    x = docs.select(*doc_key, tokens_of(cleaned).alias("_t"))
    shifted = [F.col("_t")] + [F.slice("_t", k + 1, F.greatest(F.size("_t"), F.lit(0)))
                               for k in range(1, max_n)]
    x = x.select(*doc_key, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "_z"))
    fields = [f"_z.{n}" for n in x.select("_z.*").columns]

    def gram(n):
        parts = [F.col(f) for f in fields[:n]]
        return F.when(parts[-1].isNotNull(), F.struct(F.lit(n).alias("n"), F.concat_ws(" ", *parts).alias("ngram")))
    grams = F.filter(F.array(*[gram(n) for n in range(1, max_n + 1)]), lambda g: g.isNotNull())
    return x.select(*doc_key, F.col("pos").cast("int").alias("pos"), F.explode(grams).alias("_g")) \
        .select(*doc_key, "pos", F.col("_g.n").cast("int").alias("n"), F.col("_g.ngram").alias("ngram"))


def _doc_counts(docs: DataFrame, keys: list[str]):
    """Documents per key; for the keyless corpus a single scalar."""
    if not keys:
        return docs.count()
    return docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_N"))


def tfidf_top_terms(docs: DataFrame, keys=(), doc_key=DOC_KEY, vocab_size: int = 1000, top_n: int = 25,
                    max_n: int = 3) -> DataFrame:
    """Top terms by TF-IDF summed over documents, per key.

    idf = ln((1 + N) / (1 + df)) + 1; each document's tf*idf vector over the capped vocabulary is
    L2-normalised; a term's score is the sum of its normalised weights. Output
    (keys..., rank_no, term, score).
    """
    keys = list(keys)
    dk = [*keys, *doc_key]
    grams = ngrams(docs, dk, max_n)
    tf = grams.groupBy(*dk, "ngram").agg(F.count(F.lit(1)).alias("tf")).withColumnRenamed("ngram", "term")
    stats = tf.groupBy(*keys, "term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    if keys:
        rk = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("total"), F.asc("term")))
        vocab = stats.withColumn("_r", rk).filter(F.col("_r") <= vocab_size).drop("_r")
    else:
        vocab = stats.orderBy(F.desc("total"), F.asc("term")).limit(vocab_size)
    n_docs = _doc_counts(docs, keys)
    if keys:
        vocab = vocab.join(n_docs, keys)
        idf = F.log((1 + F.col("_N")) / (1 + F.col("df"))) + 1
    else:
        idf = F.log(F.lit(1.0 + n_docs) / (1 + F.col("df"))) + 1
    vocab = vocab.select(*keys, "term", idf.alias("idf"))
    # the vocabulary holds at most vocab_size terms per key
    v = F.broadcast(vocab) if not keys else vocab
    w = tf.join(v, [*keys, "term"]).withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*dk)))
    w = w.withColumn("wn", F.col("w") / norm)
    score = w.groupBy(*keys, "term").agg(F.sum("wn").alias("score"))
    rk = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("term")))
    return score.withColumn("rank_no", rk.cast("int")).filter(F.col("rank_no") <= top_n) \
        .select(*keys, "rank_no", "term", "score")


def translate(df: DataFrame, dictionary: DataFrame, term: str, out: str, missing=None) -> DataFrame:
    """Exact dictionary lookup on ``term_pt``; missing or null translation -> ``missing`` or the term."""
    d = dictionary.select(F.col("term_pt").alias("_tp"), F.col("term_en").alias("_te"))
    x = df.join(d, F.col(term) == F.col("_tp"), "left")
    fallback = F.col(term) if missing is None else F.lit(missing)
    return x.withColumn(out, F.coalesce(F.col("_te"), fallback)).drop("_tp", "_te")


def translate_tokens(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every distinct token with its occurrences, whether the dictionary knows it, and its translation."""
    toks = docs.select(F.explode(tokens_of()).alias("token")).groupBy("token") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    d = dictionary.select(F.col("term_pt").alias("token"), F.col("term_en"))
    x = toks.join(d, "token", "left")
    return x.select("token", "occurrences", F.col("term_en").isNotNull().alias("known"),
                    F.coalesce("term_en", "token").alias("translation"))


def cloud_weights(keywords: DataFrame, keys=("review_score",)) -> DataFrame:
    """Weight per display term: the score of the keyword with the largest rank (the last one listed)."""
    keys = list(keys)
    return keywords.groupBy(*keys, F.col("translation_en").alias("display_term")) \
        .agg(F.max_by("tfidf_score", "rank_no").alias("weight"))


# ---- reference SQL -------------------------------------------------------------------------

# Stands in the statements below for the list of stop words, which only a session can load.
STOP_WORDS_MARK = "$stop_words"


def with_stop_words(sql: str) -> str:
    """The statement with the stop words written in."""
    return sql.replace(STOP_WORDS_MARK, ", ".join("'" + w.replace("'", "''") + "'" for w in default_stop_words()))


_CLEAN_CTE = f"""r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT review_id, order_id, review_score, review_comment_message IS NOT NULL AS has_message,
        array_to_string(list_filter(string_split_regex(regexp_replace(lower(coalesce(review_comment_message, '')),
          '{DELETE_PATTERN}', '', 'g'), '{SPLIT_PATTERN}'),
          lambda t: length(t) > 2 AND NOT list_contains([{STOP_WORDS_MARK}], t)), ' ') AS cleaned
      FROM r)"""

CLEAN_TEXT_SQL = f"WITH {_CLEAN_CTE} SELECT review_id, order_id, review_score, cleaned FROM c"

_NGRAM_CTE = f"""{_CLEAN_CTE},
tk AS (SELECT review_id, order_id, review_score, has_message,
              list_filter(string_split(cleaned, ' '), lambda t: t <> '') AS t FROM c),
g AS (SELECT review_id, order_id, review_score, has_message, CAST(i - 1 AS INTEGER) AS pos, CAST(n AS INTEGER) AS n,
             array_to_string(t[i:i + n - 1], ' ') AS ngram
      FROM tk, range(1, 4) nn(n), generate_series(1, len(t)) gi(i) WHERE i + n - 1 <= len(t))"""

NGRAMS_SQL = f"WITH {_NGRAM_CTE} SELECT review_id, order_id, pos, n, ngram FROM g"


def _tfidf_sql(keyed: bool, top_n: int) -> str:
    k = "review_score" if keyed else "1"
    return f"""WITH {_NGRAM_CTE},
docs AS (SELECT {k} AS k, count(*) AS n_docs FROM c WHERE has_message GROUP BY 1),
tf AS (SELECT {k} AS k, review_id, order_id, ngram AS term, count(*) AS tf FROM g WHERE has_message GROUP BY 1, 2, 3, 4),
st AS (SELECT k, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY 1, 2),
vo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY total DESC, term) AS r FROM st) WHERE r <= 1000),
w AS (SELECT tf.k, tf.review_id, tf.order_id, tf.term,
             tf.tf * (ln((1 + docs.n_docs) / (1 + vo.df)) + 1) AS w
      FROM tf JOIN vo ON tf.k = vo.k AND tf.term = vo.term JOIN docs ON docs.k = tf.k),
wn AS (SELECT k, term, w / sqrt(sum(w * w) OVER (PARTITION BY k, review_id, order_id)) AS wn FROM w),
sc AS (SELECT k, term, sum(wn) AS score FROM wn GROUP BY 1, 2),
rk AS (SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY score DESC, term) AS INTEGER) AS rank_no, term, score FROM sc)
"""


TOP_TFIDF_SQL = _tfidf_sql(False, 25) + "SELECT rank_no, term, score FROM rk WHERE rank_no <= 25"

TFIDF_BY_SCORE_SQL = _tfidf_sql(True, 50) + """SELECT k AS review_score, rank_no, term AS keyword_pt, score AS tfidf_score,
       coalesce(d.term_en, term) AS translation_en
FROM rk LEFT JOIN term_dictionary d ON d.term_pt = rk.term WHERE rank_no <= 50"""

CLOUD_WEIGHTS_SQL = _tfidf_sql(True, 50) + """, kw AS (SELECT k AS review_score, rank_no, score AS tfidf_score,
       coalesce(d.term_en, term) AS translation_en
FROM rk LEFT JOIN term_dictionary d ON d.term_pt = rk.term WHERE rank_no <= 50)
SELECT review_score, translation_en AS display_term, arg_max(tfidf_score, rank_no) AS weight
FROM kw GROUP BY 1, 2"""

TRANSLATE_TERMS_SQL = f"""WITH {_CLEAN_CTE},
tk AS (SELECT unnest(list_filter(string_split(cleaned, ' '), lambda t: t <> '')) AS token FROM c),
o AS (SELECT token, count(*) AS occurrences FROM tk GROUP BY 1)
SELECT o.token, o.occurrences, d.term_en IS NOT NULL AS known, coalesce(d.term_en, o.token) AS translation
FROM o LEFT JOIN term_dictionary d ON d.term_pt = o.token"""
