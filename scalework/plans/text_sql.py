"""Reference SQL (DuckDB dialect) for the spam, email and n-gram jobs."""

from __future__ import annotations

DOCS = "SELECT DISTINCT doc_id, label, subject, body FROM emails"
DOC_TOKENS = f"""
docs AS ({DOCS}),
dt AS (SELECT doc_id, label, regexp_extract_all(lower(concat_ws(' ', subject, body)), '[a-z]+') AS toks FROM docs),
occ AS (SELECT doc_id, label, unnest(toks) AS word FROM dt)
"""
SPLIT = f"""
docs AS ({DOCS}),
numbered AS (SELECT doc_id, label, subject, body, row_number() OVER (ORDER BY doc_id) AS pos, count(*) OVER () AS d FROM docs),
split AS (SELECT doc_id, label, subject, body, CASE WHEN pos <= floor(0.8 * d) THEN 'train' ELSE 'test' END AS part FROM numbered),
dt AS (SELECT doc_id, label, part, regexp_extract_all(lower(concat_ws(' ', subject, body)), '[a-z]+') AS toks FROM split),
occ AS (SELECT doc_id, label, part, unnest(toks) AS word FROM dt)
"""

SPAM_ORDERED_SPLIT = f"WITH {SPLIT} SELECT doc_id, label, part FROM split"

SPAM_WORD_COUNT = f"WITH {DOC_TOKENS} SELECT word, CAST(count(*) AS BIGINT) AS count FROM occ GROUP BY word"

SPAM_RAW_TOKEN_COUNT = f"""
WITH docs AS ({DOCS}), t AS (SELECT unnest(string_split(body, ' ')) AS token FROM docs WHERE body IS NOT NULL)
SELECT token, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY token
"""

SPAM_CORPUS_COUNTS = f"""
WITH {DOC_TOKENS}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM emails) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM docs) AS documents,
       (SELECT CAST(count_if(label = 1) AS BIGINT) FROM docs) AS spam_documents,
       (SELECT CAST(count(*) AS BIGINT) FROM occ) AS tokens,
       (SELECT CAST(count(DISTINCT word) AS BIGINT) FROM occ) AS vocabulary
"""

SPAM_CLASS_WORD_COUNTS = f"""
WITH {DOC_TOKENS},
words AS (SELECT DISTINCT word FROM occ),
labels AS (SELECT * FROM (VALUES (0), (1)) v(label)),
c AS (SELECT word, label, count(*) AS n FROM occ GROUP BY ALL)
SELECT w.word, CAST(l.label AS INTEGER) AS label, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM words w CROSS JOIN labels l LEFT JOIN c ON c.word = w.word AND c.label = l.label
"""

SPAM_CLASS_SORTED_COUNTS = f"""
WITH {DOC_TOKENS}, c AS (SELECT label, word, count(*) AS n FROM occ GROUP BY ALL)
SELECT CAST(label AS INTEGER) AS label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INTEGER) AS position,
       word, CAST(n AS BIGINT) AS count
FROM c
"""

SPAM_TOP_WORDS_PER_CLASS = f"""
WITH {DOC_TOKENS}, c AS (SELECT label, word, count(*) AS n FROM occ GROUP BY ALL)
SELECT CAST(label AS INTEGER) AS label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INTEGER) AS position,
       word, CAST(n AS BIGINT) AS count
FROM c QUALIFY position <= 10
"""


def _nb_model(k: float) -> str:
    return f"""
{SPLIT},
train AS (SELECT * FROM occ WHERE part = 'train'),
vocab AS (SELECT DISTINCT word FROM train),
labels AS (SELECT * FROM (VALUES (0), (1)) v(label)),
c AS (SELECT word, label, count(*) AS n FROM train GROUP BY ALL),
nc AS (SELECT l.label, coalesce((SELECT count(*) FROM train t WHERE t.label = l.label), 0) AS n_c FROM labels l),
v AS (SELECT count(*) AS v FROM vocab),
model AS (
  SELECT w.word, CAST(l.label AS INTEGER) AS label, CAST(coalesce(c.n, 0) AS BIGINT) AS count,
         CASE WHEN nc.n_c + {k} * v.v = 0 THEN 0.0 ELSE (coalesce(c.n, 0) + {k}) / (nc.n_c + {k} * v.v) END AS prob
  FROM vocab w CROSS JOIN labels l LEFT JOIN c ON c.word = w.word AND c.label = l.label
  JOIN nc ON nc.label = l.label CROSS JOIN v
),
priors AS (
  SELECT l.label, (SELECT count(*) FROM split s WHERE s.part = 'train' AND s.label = l.label)
         / (SELECT count(*) FROM split s WHERE s.part = 'train') AS prior FROM labels l
)
"""


SPAM_NB_TRAIN = f"WITH {_nb_model(1)} SELECT word, label, count, prob FROM model"
SPAM_NB_TRAIN_UNSMOOTHED = f"WITH {_nb_model(0)} SELECT word, label, count, prob FROM model"


def _classify(k: float) -> str:
    return f"""
WITH {_nb_model(k)},
test_docs AS (SELECT doc_id, label FROM split WHERE part = 'test'),
lp AS (SELECT word, label, CASE WHEN prob = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(prob) END AS lp FROM model),
tok AS (SELECT o.doc_id, l.label AS cls, l.lp FROM occ o JOIN lp l ON l.word = o.word WHERE o.part = 'test'),
s AS (SELECT doc_id, cls, sum(lp) AS s FROM tok GROUP BY ALL),
scores AS (
  SELECT d.doc_id, d.label,
         (SELECT CASE WHEN prior = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(prior) END FROM priors WHERE label = 0)
           + coalesce((SELECT s FROM s WHERE s.doc_id = d.doc_id AND s.cls = 0), 0) AS score_0,
         (SELECT CASE WHEN prior = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(prior) END FROM priors WHERE label = 1)
           + coalesce((SELECT s FROM s WHERE s.doc_id = d.doc_id AND s.cls = 1), 0) AS score_1
  FROM test_docs d
)
SELECT doc_id, label, score_0, score_1, CAST(CASE WHEN score_1 > score_0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM scores
"""


SPAM_NB_CLASSIFY = _classify(1)
SPAM_NB_CLASSIFY_UNSMOOTHED = _classify(0)

SPAM_NB_CONFUSION_MATRIX = f"""
WITH p AS ({SPAM_NB_CLASSIFY}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT CAST(c.label AS INTEGER) AS label, CAST(c.prediction AS INTEGER) AS prediction,
       CAST((SELECT count(*) FROM p WHERE p.label = c.label AND p.prediction = c.prediction) AS BIGINT) AS rows
FROM cells c
"""

SPAM_NB_EVALUATE = f"""
WITH p AS ({SPAM_NB_CLASSIFY}),
c AS (SELECT CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp, CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn,
             CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp, CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn FROM p),
m AS (SELECT *, CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
             CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

SPAM_NB_CLASS_REPORT = f"""
WITH p AS ({SPAM_NB_CLASSIFY}),
k AS (SELECT * FROM (VALUES (0), (1)) v(k)),
per AS (
  SELECT CAST(k.k AS VARCHAR) AS scope,
         (SELECT count_if(label = k.k AND prediction = k.k) FROM p) AS tp,
         (SELECT count_if(label <> k.k AND prediction = k.k) FROM p) AS fp,
         (SELECT count_if(label = k.k AND prediction <> k.k) FROM p) AS fn,
         (SELECT count_if(label <> k.k) FROM p) AS neg,
         (SELECT count_if(label = k.k) FROM p) AS support
  FROM k
),
pm AS (
  SELECT scope, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
         CASE WHEN neg = 0 THEN NULL ELSE fp / neg END AS fpr, support FROM per
),
pf AS (SELECT scope, precision, recall,
              CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1, fpr,
              CAST(support AS BIGINT) AS support FROM pm),
acc AS (SELECT count_if(label = prediction) / count(*) AS a, CAST(count(*) AS BIGINT) AS n FROM p)
SELECT * FROM pf
UNION ALL SELECT 'micro', a, a, a, 1 - a, n FROM acc
UNION ALL SELECT 'weighted',
  sum(precision * support) FILTER (WHERE precision IS NOT NULL) / sum(support) FILTER (WHERE precision IS NOT NULL),
  sum(recall * support) FILTER (WHERE recall IS NOT NULL) / sum(support) FILTER (WHERE recall IS NOT NULL),
  sum(f1 * support) FILTER (WHERE f1 IS NOT NULL) / sum(support) FILTER (WHERE f1 IS NOT NULL),
  sum(fpr * support) FILTER (WHERE fpr IS NOT NULL) / sum(support) FILTER (WHERE fpr IS NOT NULL),
  (SELECT n FROM acc)
FROM pf
"""

SPAM_NB_TOP_WORDS = f"""
WITH {_nb_model(1)},
wide AS (SELECT word, max(prob) FILTER (WHERE label = 0) AS p0, max(prob) FILTER (WHERE label = 1) AS p1 FROM model GROUP BY word),
a AS (SELECT word, CASE WHEN p1 > p0 THEN 1 ELSE 0 END AS label, CASE WHEN p1 > p0 THEN p1 ELSE p0 END AS prob FROM wide)
SELECT CAST(label AS INTEGER) AS label, CAST(row_number() OVER (PARTITION BY label ORDER BY prob DESC, word) AS INTEGER) AS position,
       word, prob
FROM a QUALIFY position <= 10
"""

EMAIL_INVERTED_INDEX = f"""
WITH {DOC_TOKENS}, sets AS (SELECT doc_id, list_distinct(toks) AS s FROM dt)
SELECT unnest(s) AS word, doc_id, CAST(len(s) AS INTEGER) AS doc_words FROM sets WHERE len(s) > 0
"""

EMAIL_DOCUMENT_SIMILARITY = f"""
WITH {DOC_TOKENS},
sets AS (SELECT DISTINCT doc_id, word FROM occ),
sizes AS (SELECT doc_id, count(*) AS m FROM sets GROUP BY doc_id),
pairs AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS shared
          FROM sets a JOIN sets b ON a.word = b.word AND a.doc_id < b.doc_id GROUP BY ALL)
SELECT doc_a, doc_b, CAST(shared AS BIGINT) AS shared, shared / (sa.m + sb.m - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.doc_id = doc_a JOIN sizes sb ON sb.doc_id = doc_b
ORDER BY jaccard DESC, doc_a, doc_b LIMIT 10
"""

EMAIL_WINDOW_PAIRS = f"""
WITH {DOC_TOKENS},
pos AS (SELECT doc_id, toks, generate_subscripts(toks, 1) AS i FROM dt),
p AS (
  SELECT toks[i] AS word, toks[j] AS neighbor
  FROM pos, (SELECT unnest([-2, -1, 1, 2]) AS d) ds, LATERAL (SELECT i + d AS j) jj
  WHERE j >= 1 AND j <= len(toks) AND toks[i] <> toks[j]
)
SELECT word, neighbor, CAST(count(*) AS BIGINT) AS count FROM p GROUP BY ALL
"""

EMAIL_NGRAM_COUNTS = f"""
WITH {DOC_TOKENS},
pos AS (SELECT toks, generate_subscripts(toks, 1) AS i FROM dt),
g AS (SELECT array_to_string(toks[i:i + 4], ' ') AS ngram FROM pos WHERE i + 4 <= len(toks))
SELECT ngram, CAST(count(*) AS BIGINT) AS count FROM g GROUP BY ngram
"""

NGRAM_OCC = """
g AS (SELECT ngram, count, pages_count, books_count, string_split(lower(ngram), ' ') AS toks FROM ngrams),
occ AS (SELECT unnest(toks) AS word, count FROM g)
"""

NGRAM_WEIGHTED_WORD_COUNTS = f"WITH {NGRAM_OCC} SELECT word, CAST(sum(count) AS BIGINT) AS count FROM occ GROUP BY word"

NGRAM_NEXT_WORDS = """
WITH t AS (SELECT string_split(lower(ngram), ' ') AS w, count FROM ngrams),
c AS (
  SELECT array_to_string(w[len(w) - k : len(w) - 1], ' ') AS context, w[len(w)] AS next_word, count
  FROM t, range(1, 5) AS lengths(k) WHERE len(w) > k),
s AS (SELECT context, next_word, CAST(sum(count) AS BIGINT) AS count FROM c GROUP BY ALL)
SELECT context, next_word,
  CAST(row_number() OVER (PARTITION BY context ORDER BY count DESC, next_word) AS INTEGER) AS position,
  count, count / sum(count) OVER (PARTITION BY context) AS probability
FROM s
"""

NGRAM_WORD_EXTREMES = f"""
WITH w AS ({NGRAM_WEIGHTED_WORD_COUNTS}), v AS (SELECT CAST(count(*) AS BIGINT) AS vocabulary FROM w)
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count, v.vocabulary
  FROM w, v QUALIFY position <= 10)
UNION ALL
SELECT * FROM (
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY count ASC, word) AS INTEGER) AS position, word, count, v.vocabulary
  FROM w, v QUALIFY position <= 10)
"""

NGRAM_COOCCURRENCE_PAIRS = """
WITH g AS (SELECT row_number() OVER () AS rid, string_split(lower(ngram), ' ') AS toks FROM ngrams),
t AS (SELECT rid, unnest(toks) AS w FROM g)
SELECT DISTINCT a.w AS word_a, b.w AS word_b FROM t a JOIN t b ON a.rid = b.rid AND a.w < b.w
"""

NGRAM_NEIGHBOR_COUNTS = f"""
WITH p AS ({NGRAM_COOCCURRENCE_PAIRS}), b AS (SELECT word_a AS word FROM p UNION ALL SELECT word_b FROM p)
SELECT word, CAST(count(*) AS BIGINT) AS neighbors FROM b GROUP BY word
"""

NGRAM_NEIGHBOR_EXTREMES = f"""
WITH n AS ({NGRAM_NEIGHBOR_COUNTS})
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY neighbors DESC, word) AS INTEGER) AS position, word, neighbors
  FROM n QUALIFY position <= 10)
UNION ALL
SELECT * FROM (
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY neighbors ASC, word) AS INTEGER) AS position, word, neighbors
  FROM n QUALIFY position <= 10)
"""

STOPWORDS_SQL = ("'the', 'of', 'and', 'a', 'to', 'in', 'is', 'was', 'it', 'for', 'on', 'that', 'with', 'as', 'by', "
                 "'at', 'be', 'this', 'from', 'or', 'an', 'are', 'but', 'not', 'we'")

NGRAM_VOCABULARY = f"""
WITH w AS ({NGRAM_WEIGHTED_WORD_COUNTS}),
r AS (SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
      FROM w WHERE word NOT IN ({STOPWORDS_SQL}))
SELECT word, count, rank, rank > 9000 AS is_basis FROM r WHERE rank <= 10000
"""

NGRAM_STRIPES = f"""
WITH vocab AS ({NGRAM_VOCABULARY}),
g AS (SELECT row_number() OVER () AS rid, string_split(lower(ngram), ' ') AS toks FROM ngrams),
t AS (SELECT DISTINCT rid, unnest(toks) AS w FROM g),
p AS (SELECT DISTINCT a.w AS word, b.w AS feature FROM t a JOIN t b ON a.rid = b.rid AND a.w <> b.w
      WHERE a.w IN (SELECT word FROM vocab) AND b.w IN (SELECT word FROM vocab WHERE is_basis))
SELECT word, list_sort(list(feature)) AS features, CAST(count(*) AS INTEGER) AS size FROM p GROUP BY word
"""

NGRAM_SYNONYMS = f"""
WITH s AS ({NGRAM_STRIPES}),
post AS (SELECT word, unnest(features) AS f, size FROM s),
pairs AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS i, any_value(a.size) AS m, any_value(b.size) AS n
          FROM post a JOIN post b ON a.f = b.f AND a.word < b.word GROUP BY ALL)
SELECT word_a, word_b, CAST(i AS BIGINT) AS shared, i / sqrt(m * n) AS cosine, i / (m + n - i) AS jaccard,
       i / least(m, n) AS overlap, 2 * i / (m + n) AS dice
FROM pairs
"""

NGRAM_SYNONYM_EXTREMES = f"""
WITH p AS (SELECT *, CAST(printf('%.11e', cosine) AS DOUBLE) AS k FROM ({NGRAM_SYNONYMS}))
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY k DESC, word_a, word_b) AS INTEGER) AS position,
         word_a, word_b, shared, cosine, jaccard, overlap, dice FROM p QUALIFY position <= 20)
UNION ALL
SELECT * FROM (
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY k ASC, word_a, word_b) AS INTEGER) AS position,
         word_a, word_b, shared, cosine, jaccard, overlap, dice FROM p QUALIFY position <= 20)
"""

NGRAM_RANKING_OVERLAP = f"""
WITH w AS ({NGRAM_WEIGHTED_WORD_COUNTS}),
a AS (SELECT word FROM w ORDER BY count DESC, word LIMIT 1000),
g AS (SELECT list_distinct(string_split(lower(ngram), ' ')) AS toks FROM ngrams),
r AS (SELECT unnest(toks) AS word FROM g),
rc AS (SELECT word, count(*) AS n FROM r GROUP BY word),
b AS (SELECT word FROM rc ORDER BY n DESC, word LIMIT 1000),
s AS (SELECT count(*) AS shared FROM (SELECT word FROM a INTERSECT SELECT word FROM b))
SELECT CAST((SELECT count(*) FROM a) AS BIGINT) AS a_rows, CAST(shared AS BIGINT) AS shared,
       CASE WHEN (SELECT count(*) FROM a) = 0 THEN NULL ELSE 100.0 * shared / (SELECT count(*) FROM a) END AS overlap_pct
FROM s
"""

NGRAM_GLOBAL_POSITIONS = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, ngram ASC, pages_count DESC, books_count DESC) AS BIGINT) AS position,
       ngram, count, pages_count, books_count
FROM ngrams
"""

NGRAM_DISTINCT_ROWS = "SELECT DISTINCT ngram, count, pages_count, books_count FROM ngrams"

# Rows that share a doc_id are identical copies, so one row per id is a plain DISTINCT.
EMAIL_DOCUMENTS = "SELECT DISTINCT doc_id, label, subject, body FROM emails"

NGRAM_ROWS = "SELECT ngram, count, pages_count, books_count FROM ngrams"

REFERENCE = {
    "email_documents": EMAIL_DOCUMENTS,
    "ngram_rows": NGRAM_ROWS,
    "spam_ordered_split": SPAM_ORDERED_SPLIT,
    "spam_word_count": SPAM_WORD_COUNT,
    "spam_raw_token_count": SPAM_RAW_TOKEN_COUNT,
    "spam_corpus_counts": SPAM_CORPUS_COUNTS,
    "spam_class_word_counts": SPAM_CLASS_WORD_COUNTS,
    "spam_top_words_per_class": SPAM_TOP_WORDS_PER_CLASS,
    "spam_class_sorted_counts": SPAM_CLASS_SORTED_COUNTS,
    "spam_nb_train": SPAM_NB_TRAIN,
    "spam_nb_train_unsmoothed": SPAM_NB_TRAIN_UNSMOOTHED,
    "spam_nb_classify": SPAM_NB_CLASSIFY,
    "spam_nb_classify_unsmoothed": SPAM_NB_CLASSIFY_UNSMOOTHED,
    "spam_nb_confusion_matrix": SPAM_NB_CONFUSION_MATRIX,
    "spam_nb_evaluate": SPAM_NB_EVALUATE,
    "spam_nb_class_report": SPAM_NB_CLASS_REPORT,
    "spam_nb_top_words": SPAM_NB_TOP_WORDS,
    "email_inverted_index": EMAIL_INVERTED_INDEX,
    "email_document_similarity": EMAIL_DOCUMENT_SIMILARITY,
    "email_window_pairs": EMAIL_WINDOW_PAIRS,
    "email_ngram_counts": EMAIL_NGRAM_COUNTS,
    "ngram_weighted_word_counts": NGRAM_WEIGHTED_WORD_COUNTS,
    "ngram_word_extremes": NGRAM_WORD_EXTREMES,
    "ngram_next_words": NGRAM_NEXT_WORDS,
    "ngram_cooccurrence_pairs": NGRAM_COOCCURRENCE_PAIRS,
    "ngram_neighbor_counts": NGRAM_NEIGHBOR_COUNTS,
    "ngram_neighbor_extremes": NGRAM_NEIGHBOR_EXTREMES,
    "ngram_vocabulary": NGRAM_VOCABULARY,
    "ngram_stripes": NGRAM_STRIPES,
    "ngram_synonyms": NGRAM_SYNONYMS,
    "ngram_synonym_extremes": NGRAM_SYNONYM_EXTREMES,
    "ngram_ranking_overlap": NGRAM_RANKING_OVERLAP,
    "ngram_global_positions": NGRAM_GLOBAL_POSITIONS,
    "ngram_distinct_rows": NGRAM_DISTINCT_ROWS,
}
