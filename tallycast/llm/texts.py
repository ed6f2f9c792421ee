"""Helpers for passing whole texts to NumPy code in size-bounded blocks, splitting them into words and hashing them."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.sql import quoted

BATCH_BYTES = 4 << 20
BLOCK_BYTES = 2 << 20
WHOLE_BATCH_BYTES = 2 * BATCH_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or spaces."""
    return F.col(quoted(name))


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(quoted_col(text_col).cast("binary"), F.lit(b""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default batch of 10,000 rows holds tens of megabytes of documents, and intermediate results take several
    times that much memory in every worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive lists of texts totalling about ``block_bytes`` each. Individual texts are never split."""
    block_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // block_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    ):
        yield texts[start:end].to_pylist()


def apply_text_udf(
    text_col: str,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF, producing one value per text. Other columns stay in the JVM."""
    configure_arrow_batch_size(SparkSession.active())

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(apply_in_blocks, return_type)(utf8_bytes(text_col))


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace, keeping punctuation."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Split a text into lowercase runs of Unicode letters and digits."""
    if not text.isascii():
        text = _NON_ASCII_SYMBOL_PATTERN.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return text.lower().translate(_ASCII_SYMBOLS_TO_SPACES).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of ``window_size`` tokens. Cost is independent of the window size."""
    num_windows = max(len(tokens) - window_size + 1, 0)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * np.full(
        num_windows, _INVERSE_HASH_BASE, np.uint64
    ).cumprod()
