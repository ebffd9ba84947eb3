"""Count tokens without materializing them, using a tokenizer compiled to a finite-state transducer."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import slice_batches, lengths_to_offsets
from rollcall.llm.corpus import sanitize_utf8, text_or_empty
from rollcall.llm.transducer import Transducer
from rollcall.llm.word_bpe import BETWEEN, WordBpe, check_supported

# Use a prime so that chunks of periodic text start at every phase and their state maps converge in few iterations.
CHUNK_LENGTH = 127


class TokenCounter:
    """Counts the tokens produced by the tokenizer with the given JSON `definition`."""

    def __init__(self, definition: str, max_transitions: int = 1_000_000):
        self._tokenizer = WordBpe(definition)
        self._transducer = Transducer(self._tokenizer.step, BETWEEN, max_transitions)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text in a non-empty sequence.

        Each text's last chunk is padded with spaces, which also terminates its final pre-token.
        """
        inputs = [self._tokenizer.encode(text) for text in texts]
        n_chunks = [len(encoded) // CHUNK_LENGTH + 1 for encoded in inputs]
        padded = "".join(
            encoded.ljust(n * CHUNK_LENGTH) for encoded, n in zip(inputs, n_chunks)
        )
        chunks = np.frombuffer(
            padded.encode("utf-32-le", "surrogatepass"), "<i4"
        ).reshape(-1, CHUNK_LENGTH)
        return np.add.reduceat(
            self._transducer.emitted_per_chunk(chunks),
            lengths_to_offsets(n_chunks)[:-1],
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens`, matching the `tokenizers` library's count.

    The file must define a lowercasing byte-level BPE with end-of-word suffixes, and is read only on the driver. No
    special tokens are added, but each one that appears literally in a text counts as one token.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Rows are counted independently,
    so null ids and duplicate rows pass through. Other columns are ignored, and an empty corpus returns an empty result.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    check_supported(definition)
    # Workers reuse a broadcast value across tasks, so it also caches the transitions each worker has compiled.
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = broadcast_cache.value
        for batch in slice_batches(batches):
            if "counter" not in cache:
                cache["counter"] = TokenCounter(cache["definition"])
            counts = cache["counter"].count(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"), n_bytes, sanitize_utf8().alias("text")
    )
    return texts.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )
