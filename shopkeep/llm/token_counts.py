"""Token counts of whole texts.

Texts are encoded in batches inside an Arrow function that returns lengths only.  A batch
is balanced by bytes, not rows, and every text is split at boundaries that no token
crosses, so that one very long text costs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.pieces import PieceCache, byte_batches, kept_in_worker, split_pieces
from shopkeep.llm.tables import ship_file

BATCH_BYTES = 2 << 20
ENCODE_BYTES = 256 << 10


@kept_in_worker
def _counter(file_name: str) -> PieceCache:
    """Counts the tokens of pieces; made once in each Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(file_name))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(pieces: list[str]) -> list[int]:
        out: list[int] = []
        for part in byte_batches(pa.array(pieces, pa.large_string()), ENCODE_BYTES):
            out += [len(x) for x in tokenizer.encode_batch_fast(part.to_pylist(), add_special_tokens=False)]
        return out

    return PieceCache(count)


def count_batch(texts: pa.Array, counter: PieceCache) -> np.ndarray:
    """The number of tokens of each text."""
    counts = []
    for part in byte_batches(texts, BATCH_BYTES):
        pieces, first = split_pieces(part)
        distinct = pieces.dictionary_encode()
        lengths = np.array(counter(distinct.dictionary.to_pylist()), dtype=np.int64)
        total = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum(lengths[distinct.indices.to_numpy()], out=total[1:])
        counts.append(total[first[1:]] - total[first[:-1]])
    return np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every whole text of ``docs``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library on the machine
    that starts the job; it is shipped to the executors.  No begin, end or padding tokens are
    counted, and nothing is truncated.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row for each row of ``docs``, repeated ids included.  A null text
    counts as empty: 0 bytes and 0 tokens.  Other columns are ignored.
    """
    name = ship_file(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            n_tokens = pa.array(count_batch(texts, _counter(name)))
            n_bytes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
