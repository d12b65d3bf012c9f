"""Encode and decode a corpus with a byte-level BPE tokenizer file.

Each document's token ids are packed into one binary value as little-endian uint32, the format training loaders read.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobdeck.llm.arrays import (
    from_binary,
    from_list_array,
    lengths_to_offsets,
    slice_batches,
    to_binary,
    to_list_array,
)
from jobdeck.llm.merges import MergeTransducer
from jobdeck.llm.runtime import Batches, map_batches
from jobdeck.llm.texts import documents

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 6 << 20
_DECODE_BLOCK_TOKENS = 1 << 16

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_LEVEL_ALPHABET)}

# Normalizers and split pattern used by tokenizers that operate on lowercased words and discard whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_PRETOKENIZER_REGEX = regex.compile(_WORD_PATTERN)

# Visible characters below the combining marks: unchanged by NFC and stable across Unicode versions.
_LATIN_WORD_PATTERN = r"^[\x21-\x7E\xA1-\x{24F}]*$"


class Encoder:
    """BPE encoder that matches the ``tokenizers`` library without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str):
        config = _read_tokenizer_config(tokenizer_path)
        model = config["model"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.transducer = MergeTransducer(
            model["vocab"],
            merges,
            _BYTE_LEVEL_ALPHABET,
            model["end_of_word_suffix"] or "",
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        has_word_normalizers = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS
        self._works_on_words = has_word_normalizers and _WORD_SPLIT in config[
            "pre_tokenizer"
        ].get("pretokenizers", [])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets. Each distinct word is encoded once per call."""
        if self._works_on_words:
            words, word_offsets = from_list_array(pc.ascii_split_whitespace(texts))
            words = words.dictionary_encode()
            encoded = _concat_lists_by_group(
                self._encode_words(words.dictionary).take(words.indices), word_offsets
            )
        else:
            encoded = self._encode_any(texts)
        ids, offsets = from_list_array(encoded)
        return ids.to_numpy().view(TOKEN_ID_DTYPE), offsets

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_latin = pc.and_not(
            pc.match_substring_regex(words, _LATIN_WORD_PATTERN),
            pc.match_substring_regex(words, self._special),
        )
        encoded = [
            self._encode_any(words.filter(pc.invert(is_latin))),
            self._encode_latin(words.filter(is_latin)),
        ]
        return pa.concat_arrays(encoded).take(
            pc.subtract(pc.rank(is_latin, tiebreaker="first"), 1)
        )

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize all words in one call. The pieces cover every byte, so their lengths map them back to words."""
        lowercased = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        pieces = pa.array(_PRETOKENIZER_REGEX.findall(lowercased), pa.large_binary())
        word_ends = np.flatnonzero(
            np.frombuffer(lowercased.encode(), np.uint8) == ord("\n")
        ) - np.arange(len(words))
        return _concat_lists_by_group(
            self._encode_pieces(pieces),
            np.searchsorted(from_binary(pieces)[1], np.append(0, word_ends)),
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        parts_per_text = [list(self._split(text)) for text in texts.to_pylist()]
        parts = [part for text_parts in parts_per_text for part in text_parts]
        is_special = np.array([isinstance(part, int) for part in parts], bool)
        encoded = [
            self._encode_pieces(
                pa.array(
                    [part for part in parts if isinstance(part, bytes)],
                    pa.large_binary(),
                )
            ),
            pa.array(
                [[part] for part in parts if isinstance(part, int)],
                pa.list_(pa.int32()),
            ),
        ]
        ordered_ids = pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_special, kind="stable"))
        )
        return _concat_lists_by_group(
            ordered_ids,
            lengths_to_offsets([len(text_parts) for text_parts in parts_per_text]),
        )

    def _split(self, text: str) -> Iterator[bytes | int]:
        """Yield each pre-tokenized piece as bytes and each special token as its id. Merges never cross pieces."""
        for part in re.split(f"({self._special})", text):
            if part in self._special_ids:
                yield self._special_ids[part]
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                yield from (
                    _token_to_bytes(piece)
                    for piece, _ in self._splitter.pre_tokenize_str(normalized)
                )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        return to_list_array(
            *self.transducer.encode(*from_binary(dict_encoded.dictionary))
        ).take(dict_encoded.indices)


class Decoder:
    """BPE decoder that matches the ``tokenizers`` library with special tokens preserved.

    If the tokenizer file defines no decoder, the raw vocabulary tokens are joined with spaces. With ``readable``,
    tokens are converted to the bytes they represent instead, with a space after each word.
    """

    def __init__(self, tokenizer_path: str, readable: bool = False):
        config = _read_tokenizer_config(tokenizer_path)
        word_suffix = (config["model"]["end_of_word_suffix"] or " ").encode()
        as_bytes = readable or config["decoder"] is not None
        id_to_bytes = {
            token_id: (
                _token_to_bytes(token).replace(word_suffix, b" ")
                if as_bytes
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._separator = b"" if as_bytes else b" "
        self._unknown = max(id_to_bytes) + 1
        lookup_table = [
            self._separator + id_to_bytes[i] if i in id_to_bytes else b""
            for i in range(self._unknown + 1)
        ]
        self._bytes = pa.array(lookup_table, pa.large_binary())

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode blocks of token ids incrementally, yielding only complete characters.

        The state carried between blocks is whether a token has been seen, and up to three bytes of an incomplete
        character. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        pending, skip_bytes = b"", len(self._separator)
        for ids in blocks:
            token_bytes = self._bytes.take(np.minimum(ids, self._unknown))
            if size := token_bytes.total_values_length:
                data = pending + token_bytes.buffers()[2][skip_bytes:size].to_pybytes()
                skip_bytes = 0
                text, consumed = codecs.utf_8_decode(data, "replace", False)
                pending = data[consumed:]
                yield text
        yield pending.decode(errors="replace")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        block_size = _DECODE_BLOCK_TOKENS
        return [
            "".join(
                self.stream(
                    ids[i : min(i + block_size, end)]
                    for i in range(start, end, block_size)
                )
            )
            for start, end in zip(offsets, offsets[1:])
        ]


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text without a shuffle and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text in the same pass. The tokenizer file is
    read on the driver. Null and empty texts produce no tokens, words of any length are processed with a fixed-size
    window, invalid UTF-8 is treated as U+FFFD, and duplicate rows are each encoded. Rows with a null id are
    dropped, other columns are ignored, and empty input produces no rows.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_codec = sc.broadcast(
        (Encoder(tokenizer_path), Decoder(tokenizer_path) if with_decoded else None)
    )

    def encode_batches(batches: Batches) -> Iterator[list]:
        encoder, decoder = broadcast_codec.value
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets),
            }
            for chunk in slice_batches([pa.record_batch(columns)], "ids"):
                decoded = (
                    [decoder.decode(*from_binary(chunk["ids"], TOKEN_ID_DTYPE))]
                    if decoder
                    else []
                )
                yield [*chunk.columns, *decoded]

    texts = documents(docs).select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = "doc_id BIGINT, n_tokens BIGINT, token_ids BINARY" + (
        ", decoded STRING" if with_decoded else ""
    )
    return map_batches(texts, encode_batches, schema)


def decode(
    encoded_df: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` with ``Decoder`` and return ``doc_id`` and ``text``. Null token ids decode to empty text."""
    broadcast_decoder = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder(tokenizer_path, readable)
    )

    def decode_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "ids"):
            yield [
                batch["doc_id"],
                broadcast_decoder.value.decode(
                    *from_binary(batch["ids"], TOKEN_ID_DTYPE)
                ),
            ]

    token_ids_df = encoded_df.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("ids")
    )
    return map_batches(token_ids_df, decode_batches, "doc_id BIGINT, text STRING")


def _read_tokenizer_config(tokenizer_path: str) -> dict:
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        model.get("type", "BPE") != "BPE"
        or has_unsupported_options
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return config


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _concat_lists_by_group(
    lists: pa.ListArray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate consecutive lists into one list per group."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])
