"""Encode whole texts as token ids using a tokenizer file from the ``tokenizers`` library.

Plain byte-level BPE has a fast path that produces the same ids. Tokens never span the boundary before a word's
leading space, so each distinct word in a block of texts is encoded only once, using ``tiktoken`` loaded with the
file's vocabulary.
"""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallycast.llm.texts import WHOLE_BATCH_BYTES, apply_text_udf

ID_BYTES = 4

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def token_ids(
    spark: SparkSession, tokenizer_file: str, text_col: str = "text"
) -> Column:
    """Return each text's token ids packed as little-endian uint32, without adding special tokens.

    Null is treated as empty. The tokenizer file is read on the driver and broadcast, so executors do not need it.
    """
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(config_json)
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    if not _is_plain_byte_bpe(config):
        return apply_text_udf(
            text_col,
            lambda texts: _encode_texts(broadcast_tokenizer.value, texts),
            "binary",
        )
    broadcast_word_encoder = spark.sparkContext.broadcast(_build_word_encoder(config))

    def encode(texts: list[bytes]) -> pa.Array:
        try:
            return _encode_distinct_words(*broadcast_word_encoder.value, texts)
        except ValueError:
            # tiktoken's regex engine fails on a run of a million spaces, so fall back to the full tokenizer.
            return _encode_texts(broadcast_tokenizer.value, texts)

    return apply_text_udf(text_col, encode, "binary", WHOLE_BATCH_BYTES)


def _encode_texts(tokenizer: Tokenizer, texts: list[bytes]) -> pa.Array:
    encodings = (
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that the tokenizer only splits on the standard regex and applies byte merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            " " in token["content"],
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    added_tokens = {token["content"] for token in config["added_tokens"]}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        not any(unsupported_options)
        and merge_ids == sorted(merge_ids)
        and len(model["vocab"].keys() - added_tokens) == 256 + len(merge_ids)
    )


def _build_word_encoder(
    config: dict,
) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """Return the encoder, each token's byte length, and a mask of bytes that make a preceding space a safe split."""
    # The vocabulary represents printable bytes as themselves and all other bytes as code points from 256 upwards.
    printable_bytes = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    codepoint_to_byte = {
        256 + index: byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token_text.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token_text, token_id in config["model"]["vocab"].items()
        if token_text not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "file",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    token_lengths = np.zeros(encoding.n_vocab, np.int64)
    for token, token_id in (
        ranks | {text.encode(): token_id for text, token_id in added_tokens.items()}
    ).items():
        token_lengths[token_id] = len(token)
    is_word_start = np.arange(256) > 32
    is_word_start[
        [*_UNICODE_SPACE_LEAD_BYTES, *(text.encode()[0] for text in added_tokens)]
    ] = False
    return encoding, token_lengths, is_word_start


def _encode_distinct_words(
    encoding: tiktoken.Encoding,
    token_lengths: np.ndarray,
    is_word_start: np.ndarray,
    texts: list[bytes],
) -> pa.Array:
    encode = partial(encoding.encode_to_numpy, allowed_special="all")
    encoded_prefixes = []
    remainders = []
    word_offsets = []
    total_bytes = 0
    for text in texts:
        text = text if text.isascii() else text.decode(errors="replace").encode()
        text_bytes = np.frombuffer(text, np.uint8)
        space_positions = np.flatnonzero(text_bytes[:-1] == 32)
        space_positions = space_positions[
            is_word_start[text_bytes[space_positions + 1]]
        ]
        first_split = space_positions[0] if len(space_positions) else len(text)
        encoded_prefixes.append(encode(text[:first_split].decode()).tobytes())
        remainders.append(text[first_split:])
        word_offsets.append(space_positions + (total_bytes - first_split))
        total_bytes += len(text) - first_split

    buffers = [
        None,
        pa.py_buffer(np.concatenate([*word_offsets, [total_bytes]])),
        pa.py_buffer(b"".join(remainders)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), sum(map(len, word_offsets)), buffers
    ).dictionary_encode()
    _, dictionary_offsets, dictionary_data = words.dictionary.buffers()
    dictionary_offsets = np.frombuffer(
        dictionary_offsets, np.int64, len(words.dictionary) + 1
    )
    ids = encode(str(dictionary_data[: dictionary_offsets[-1]], "utf-8"))
    ids_per_word = pa.ListArray.from_arrays(
        np.searchsorted(token_lengths[ids].cumsum(), dictionary_offsets, "right"), ids
    ).take(words.indices)

    text_offsets = ids_per_word.offsets.to_numpy()[
        np.cumsum([0, *map(len, word_offsets)])
    ]
    ids = ids_per_word.values.to_numpy()
    return pa.array(
        [
            prefix + ids[start:end].tobytes()
            for prefix, start, end in zip(
                encoded_prefixes, text_offsets, text_offsets[1:]
            )
        ],
        pa.binary(),
    )
