"""Token counts of whole texts for a sentencepiece model, without encoding any text.

Where no piece of the model reaches over the start of a run of spaces or over a line break, a text's
tokens are the tokens of its pre-tokens.  So each distinct pre-token is encoded once; a document's
count is the sum over its pre-tokens of pieces times frequency.

Word frequencies are steep: a fixed number of the most frequent pre-tokens makes up most of every
text.  Their counts go to all tasks and are summed where the text is read; only the rarer pre-tokens
of a document are joined to the table of all counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.frames import map_texts, read, written

FREQUENT = 200_000
LIMIT = 4096
HELD = 300_000
_PRETOKEN = re.compile(r" *[^ \n]+| +|\n")


def model(path: str):
    """Load a sentencepiece model; it must split texts where the pre-tokens do."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=path)
    pieces = [loaded.id_to_piece(i) for i in range(loaded.vocab_size())]
    if any(re.search("[^▁]▁|.\n|\n.", p) for p in pieces):
        raise ValueError("pieces of this model reach over spaces or line breaks; its texts can't be counted by pre-token")
    if loaded.decode(loaded.encode("a  ｂ ")) != "a  ｂ " or len(loaded.encode("\n")) != 2:
        raise ValueError("this model rewrites texts before it splits them")
    return loaded


def pretokens(text: bytes) -> list[str]:
    """A text in parts that the model encodes on their own; an empty text has none."""
    return _PRETOKEN.findall(" " + text.decode("utf-8", "replace").replace("▁", " ")) if text else []


def pretoken_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``term, times, pieces``: each distinct pre-token of the texts, encoded once."""

    def count(ids: pa.Array, texts: list[bytes]):
        held: Counter = Counter()
        for text in texts:
            held.update(pretokens(text))
            if len(held) > HELD:
                yield {"term": list(held), "times": list(held.values())}
                held = Counter()
        yield {"term": list(held), "times": list(held.values())}

    counts = map_texts(docs, count, "term string, times long").groupBy("term").agg(F.sum("times").alias("times"))

    def encode(batches):
        loaded = model(path)
        for batch in batches:
            terms = batch.column(0)
            ids = loaded.encode(["\n" + t for t in terms.to_pylist()], num_threads=1)  # a line break takes two pieces
            yield pa.RecordBatch.from_arrays([terms, batch.column(1), pa.array([len(i) - 2 for i in ids], pa.int64())], ["term", "times", "pieces"])

    return counts.mapInArrow(encode, "term string, times long, pieces long")


def token_counts(docs: DataFrame, path: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    Tokens are those of the sentencepiece model at ``path``, a file that every executor can read, for
    the whole text without begin or end marks.  A null or empty text has none.  Repeated rows and null
    ids keep their rows; other columns are ignored.
    """
    model(path)
    pieces = written(pretoken_pieces(docs, path), "pretokens")
    top = pieces.orderBy(F.desc("times"), "term").limit(FREQUENT).select("term", "pieces").toArrow()  # FREQUENT rows at most
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(top["term"].to_pylist(), top["pieces"].to_pylist())))

    def rows(ids: pa.Array, texts: list[bytes], numbers):
        known = frequent.value
        out = {c: [] for c in ("row", "doc_id", "n_bytes", "term", "times")}

        def add(*values):
            for column, value in zip(out.values(), values):
                column.append(value)

        for row, doc_id, text in zip(numbers.to_pylist(), ids.to_pylist(), texts):
            total = 0
            for term, times in Counter(pretokens(text)).items():
                if (n := known.get(term)) is None:
                    add(row, None, None, term, times)
                else:
                    total += n * times
            add(row, doc_id, len(text), f"\n{row}", total)  # no pre-token looks like this, so it counts as one piece
            if len(out["row"]) > HELD:
                yield out
                out = {c: [] for c in out}
        yield out

    parts = map_texts(docs, rows, "row long, doc_id long, n_bytes long, term string, times long", numbered=True)
    sums = (parts.join(pieces.select("term", "pieces"), "term", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(F.col("times") * F.coalesce("pieces", F.lit(1))).alias("n_tokens")))
    return sums.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_document_tokens(spark, root: str, folder: str | None = None) -> DataFrame:
    """The token count of every document under ``root``, by the 32k piece model in ``folder`` (default: TOKENIZER_DIR)."""
    return token_counts(read(spark, root, "documents"), os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
