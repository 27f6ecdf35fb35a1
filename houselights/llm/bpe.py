"""Byte-pair encoding and decoding with a pretrained vocabulary, using a segment tree of pair ranks.

The vocabulary is a ``tokenizers`` JSON file, and the output matches that library's.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact
from pyspark.sql.types import StructType

from houselights.llm.texts import encode_utf8
from houselights.llm.word_splitting import WordSplitter, spelled_bytes, to_byte_level

# Entry and word length limits for each worker's token cache, which uses about 70 MB when full.
_MEMO_ENTRIES = 450_000
_MAX_CACHED_WORD_CHARS = 32

_ROWS_PER_BATCH = 256
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


def merge_symbols(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge the leftmost lowest-ranked pair into ``merged_ids[rank]`` until no pair has a rank.

    Leaf i of the segment tree represents the pair starting at symbol i, and packs its rank and i
    into one integer. Each node stores the minimum of its subtree, so the root gives the next merge.
    A merge updates three leaves, so a word of n symbols takes O(n log n) time.
    """
    n_symbols = len(symbols)
    no_rank = len(merged_ids)
    get_rank = ranks.get
    n_leaves = 1 << max(n_symbols - 1, 0).bit_length()
    sentinel = no_rank * n_leaves
    symbols = [*symbols, None]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    tree = [sentinel] * (2 * n_leaves)
    updates = [
        (pos, get_rank(pair, no_rank)) for pos, pair in enumerate(pairwise(symbols))
    ]
    while True:
        for pos, rank in updates:
            node = n_leaves + pos
            min_key = rank * n_leaves + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
        if tree[1] >= sentinel:
            return [symbol for symbol in symbols if symbol is not None]
        rank, pos = divmod(tree[1], n_leaves)
        removed_pos, left, symbol = next_pos[pos], prev_pos[pos], merged_ids[rank]
        right = next_pos[pos] = next_pos[removed_pos]
        symbols[pos], symbols[removed_pos], prev_pos[right] = symbol, None, pos
        # Update the merged pair last: while it is still the minimum, neighbor updates stop early.
        updates = [
            (removed_pos, no_rank),
            (pos, get_rank((symbol, symbols[right]), no_rank)),
        ]
        if pos:
            updates.insert(0, (left, get_rank((symbols[left], symbol), no_rank)))


class _WordTokenCache(dict):
    """Cache of packed token ids per word, computed on first lookup.

    When full, it evicts the newest quarter of its entries, since common words tend to be seen early.
    """

    def __init__(self, model: dict):
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (self._ids[a], self._ids[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self._merged = [self._ids[a + b] for a, b in pairs]

    def __missing__(self, word: str) -> bytes:
        *chars, last_char = to_byte_level(word)
        chars.append(last_char + self._word_end)
        symbols = [self._ids[char] for char in chars if char in self._ids]
        packed_ids = array(
            "i", merge_symbols(symbols, self._ranks, self._merged)
        ).tobytes()
        if len(self) >= _MEMO_ENTRIES:
            for evicted_word in list(islice(reversed(self), _MEMO_ENTRIES // 4)):
                del self[evicted_word]
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = packed_ids
        return packed_ids


def _check_supported(config: dict) -> None:
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
        or (config["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, with or without word ends."
        )


class Codec:
    """BPE encoder and decoder for a single vocabulary."""

    def __init__(self, config: dict):
        self._splitter = WordSplitter(config)
        self._words = _WordTokenCache(config["model"])
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, the output is the raw vocabulary tokens joined by spaces.
        self._joint, to_bytes = (
            (b"", spelled_bytes) if config["decoder"] else (b" ", str.encode)
        )
        pieces = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._pieces = np.array(
            [pieces.get(token_id) for token_id in range(max(pieces) + 1)], object
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens are recognized, but none are added."""
        ids = array("i")
        for part in self._at_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids.frombytes(
                    b"".join(map(self._words.__getitem__, self._splitter.words(part)))
                )
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Unknown ids are skipped."""
        ids = np.asarray(ids, np.int64)
        pieces = self._pieces[ids[(ids >= 0) & (ids < len(self._pieces))]].tolist()
        return self._joint.join(filter(None, pieces)).decode(errors="replace")


def _broadcast_codec(spark: SparkSession, vocabulary_path: str) -> Callable[[], Codec]:
    """Broadcast a vocabulary and return a getter that builds and caches one codec per worker."""
    with open(vocabulary_path, encoding="utf-8") as file:
        config = json.load(file)
    _check_supported(config)
    broadcast = spark.sparkContext.broadcast({"config": config})

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["config"])
        return broadcast.value["codec"]

    return get_codec


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(offset, _ROWS_PER_BATCH)


def encode(
    documents: DataFrame,
    vocabulary_path: str,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, without a shuffle, padding or truncation.

    The vocabulary file is read on the driver. `with_decoded` adds a ``decoded`` column, computed
    in the same pass, with the text that :func:`decode` would return for the ids.

    Null and empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Duplicate rows
    and null ids are preserved, other columns are dropped, and empty input gives empty output.
    """
    get_codec = _broadcast_codec(documents.sparkSession, vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in _split_batches(batches):
            ids = [
                codec.encode(text.as_py().decode(errors="replace"))
                for text in batch["text"]
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": pa.array(ids, pa.list_(pa.int32())),
            }
            if with_decoded:
                columns["decoded"] = [codec.decode(tokens) for tokens in ids]
            yield pa.record_batch(columns)

    texts_df = documents.select(id_col, encode_utf8(text_col)).toDF("doc_id", "text")
    added_fields = StructType.fromDDL(
        "token_ids array<int>" + ", decoded string" * with_decoded
    )
    return texts_df.mapInArrow(
        encode_batches, StructType([texts_df.schema["doc_id"], *added_fields])
    )


def decode(
    encoded_df: DataFrame,
    vocabulary_path: str,
    id_col: str = "doc_id",
    tokens_col: str = "token_ids",
) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` text. Null arrays count as empty; null tokens are skipped."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, vocabulary_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in _split_batches(batches):
            texts = [codec.decode(ids.as_py() or ()) for ids in batch["token_ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    tokens_df = encoded_df.select(id_col, array_compact(tokens_col)).toDF(
        "doc_id", "token_ids"
    )
    schema = StructType([tokens_df.schema["doc_id"]]).add("decoded", "string")
    return tokens_df.mapInArrow(decode_batches, schema)
