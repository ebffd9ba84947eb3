"""Score texts with two language models trained on the corpus: a byte-level PPM and a word unigram baseline."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import words_and_end
from rollcall.llm.corpus import sanitize_utf8
from rollcall.llm.lexicon import Lexicon, count_units, sum_unit_values
from rollcall.llm.ppm import MAX_ORDER, extract_byte_ngrams, score_ngrams
from rollcall.workspace import materialize


def score_texts(
    docs: DataFrame, held_out: Column, *, order: int = 4, broadcast_bytes: int = 2**24
) -> DataFrame:
    """Train on the rows that aren't `held_out`, and return the log10 probability of every row's text.

    A text is tokenized into ASCII-lowercased words plus an end-of-text token. The result has `doc_id`, `held_out` and:

    - `score`, from a PPM with contexts of up to `order` bytes, which reads each word followed by a single space;
    - `base_score`, from a unigram model that assigns (c + 0.5) / (N + 0.5 (V + 1)) to a token with training count c,
      where N is the number of training tokens and V is the vocabulary size;
    - `n_tokens`, `n_known` (the number of in-vocabulary tokens) and `train_tokens` (N).

    Neither model is pruned. `broadcast_bytes` limits how much of each model is broadcast and does not affect scores.

    Null and empty texts contain only the end-of-text token, and long texts are not truncated. A null `held_out` is
    treated as false. Duplicate rows are each trained on and scored, and null ids pass through. Without training rows,
    all bytes are equally likely and `base_score` is 0. Other columns are ignored, and an empty corpus gives an empty
    result.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def split_ngrams(texts: pa.Array) -> pa.ListArray:
        return extract_byte_ngrams(
            pc.binary_join(words_and_end(texts), pa.scalar(" ", texts.type)), order
        )

    texts = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_utf8().alias("text"),
    )
    word_counts = materialize(count_units(texts, words_and_end, "string"))
    is_known = F.col("n_train") > 0
    train_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum("n_train")), F.count_if(is_known)
    ).first()
    word_values = {
        "n_tokens": F.lit(1.0),
        "n_known": is_known.cast("double"),
        "base_score": F.log10(
            (F.col("n_train") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ),
    }
    lexicons = [
        Lexicon(words_and_end, word_counts.withColumns(word_values), list(word_values)),
        Lexicon(
            split_ngrams,
            score_ngrams(count_units(texts, split_ngrams, "long"), order),
            ["score"],
        ),
    ]
    return sum_unit_values(texts, lexicons, broadcast_bytes).select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
