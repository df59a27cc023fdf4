"""Toxicity scores: boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalework.llm.batches import map_texts
from scalework.session import cut_lineage

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split())
STEM_LENGTHS = (4, 5, 6)
TOXIC_FROM = 0.3  # texts with this score or more count as toxic
_WORDS = re.compile(r"[^\W_]+(?:[@$*!|.\-_]*[^\W_]+)*")
# Look-alikes that hide letters.
_PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i",
                        "*": None, ".": None, "-": None, "_": None})
_ODD_INSIDE = re.compile(r"[0-9@$*!|.\-_]")
FEATURES = ("words", "hits", "hit_rate", "stem_hits", "stem_rate", "near_you", "hidden_hits", "odd_words", "capitals", "marks")


def plain(word: str) -> str:
    """A lower-case word without the signs that obfuscate it."""
    return word.translate(_PLAIN)


def terms(text: str | None) -> list[str]:
    """The distinct words of a text and, marked by "^", their beginnings."""
    words = {plain(w) if _ODD_INSIDE.search(w) else w for w in _WORDS.findall((text or "").lower())}
    return sorted(words | {"^" + w[:n] for w in words for n in STEM_LENGTHS if len(w) > n})


def learn_lexicon(labelled: DataFrame, most: int = 400, least_texts: int = 4, least_odds: float = 12.0) -> set[str]:
    """Words and word beginnings that are typical of toxic texts (columns ``text``, ``toxic``).

    A term belongs if at least ``least_texts`` toxic texts have it and it is
    ``least_odds`` times as frequent in them as in the others. The ``most``
    frequent in toxic texts are taken.
    """
    rows = map_texts(labelled, "toxic", "text", lambda: lambda text: (terms(text),), "terms array<string>")
    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    used = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = (F.col("bad") / max(n.get(1, 0), 1)) / ((F.col("good") + 0.5) / max(n.get(0, 0), 1))
    best = used.filter((F.col("bad") >= least_texts) & (odds >= least_odds)).orderBy(F.desc("bad"), "term").limit(most)
    return {r["term"] for r in best.collect()}


def features(text: str | None, lexicon: set[str]) -> list[float]:
    """The dense features of a text, named in ``FEATURES``; all 0 for an empty one."""
    text = text or ""
    words = _WORDS.findall(text.lower())
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    hits, stems, hidden, odd = [], 0, 0, 0
    for i, word in enumerate(words):
        if not word.isalpha():
            odd += 1
            clear = plain(word)
            hidden += clear in lexicon
            word = clear
        if word in lexicon:
            hits.append(i)
        elif any("^" + word[:k] in lexicon for k in STEM_LENGTHS if len(word) > k):
            stems += 1
            hits.append(i)
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 3) : i + 4]) for i in hits)
    letters = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = text.count("!") + text.count("?")
    return [float(n), float(len(hits)), len(hits) / n, float(stems), stems / n, near / n, float(hidden), odd / n, letters / len(text), marks / n]


def with_features(docs: DataFrame, lexicon: set[str], id_column: str, text_column: str = "text") -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(lexicon)  # at most as many terms as learn_lexicon takes

    def start():
        terms = known.value
        return lambda text: (features(text, terms),)

    return map_texts(docs, id_column, text_column, start, "numbers array<double>").withColumn("features", array_to_vector("numbers")).drop("numbers")


def training_rows(docs: DataFrame, labels: DataFrame, most: int = 20_000, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """At most about ``most`` labelled texts, drawn by a hash of the id: ``id``, ``text`` and ``toxic`` (0 or 1)."""
    known = labels.filter(labels[label_column].isin(0, 1)).select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return cut_lineage(texts.join(F.broadcast(drawn), "id"))  # the drawn labels have a fixed greatest number


def score(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Calibrated probability (``score``, 0 to 1) that each text is toxic, learnt from ``training_rows``.

    Three quarters of the labelled texts train the lexicon and the trees, the
    rest calibrate. Null and empty texts are scored on features of 0. If the
    labels have only one class, its value is every text's score; without any
    labels the score is 0. Rows with a null or repeated id are scored too.
    """
    classes = [r["toxic"] for r in labelled.select("toxic").distinct().collect()]
    if len(classes) < 2:
        return docs.select(docs[id_column], F.lit(float(sum(classes))).alias("score"))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(4))
    train = labelled.filter(fold != 0)
    lexicon = learn_lexicon(train)
    table = cut_lineage(with_features(labelled.withColumn("row", F.struct("id", F.col("toxic").cast("double").alias("label"))), lexicon, "row")
                        .select("row.*", "features").coalesce(labelled.sparkSession.sparkContext.defaultParallelism))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, featuresCol="features", labelCol="label").fit(table.filter(fold != 0))
    chance = vector_to_array("probability")[1]
    held = trees.transform(table.filter(fold == 0)).select("label", chance.alias("chance"))
    steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(held if not held.isEmpty() else trees.transform(table).select("label", chance.alias("chance")))
    scored = trees.transform(with_features(docs, lexicon, id_column, text_column)).select(id_column, chance.alias("chance"))
    return steps.transform(scored).select(id_column, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
