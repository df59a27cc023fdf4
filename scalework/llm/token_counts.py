"""Token counts of whole texts, with a shortcut for words that are single tokens."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from scalework.llm.batches import map_groups
from scalework.llm.word_pieces import WordPieces, single_tokens


@lru_cache(maxsize=1)
def worker_pieces(definition: str, single: frozenset) -> WordPieces:
    """One tokenizer for all tasks of a Python worker."""
    return WordPieces(definition, dict(single))


def count_tokens(docs: DataFrame, definition: str, max_tokens: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it is over ``max_tokens``.

    ``definition`` is the JSON text of a word-piece tokenizer (see
    ``word_pieces``). The vocabulary strings that encode alone as one token
    are found once, here; tasks count matching words directly and merge only
    the rest. Null and empty texts have 0 tokens. Rows with a null or repeated
    id are counted like any other, and other columns are ignored.
    """
    single = docs.sparkSession.sparkContext.broadcast(frozenset(single_tokens(definition).items()))

    def start():
        pieces = worker_pieces(definition, single.value)
        return lambda texts: ((len((text or "").encode()), n, n > max_tokens) for text, n in zip(texts, pieces.count(texts), strict=True))

    return map_groups(docs, id_column, text_column, start, "n_bytes long, n_tokens long, over_limit boolean")
