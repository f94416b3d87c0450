"""Encode and decode text with byte-level byte pair encoding (BPE)."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from tollgauge.llm.columns import make_struct, with_struct_fields
from tollgauge.llm.workers import apply_arrow_udf, text_bytes

# Byte-level BPE pre-tokenization pattern, with placeholders for the letter, number and whitespace classes.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# The letters and numbers assigned after Unicode 16. The tokenizers library splits them like punctuation.
RECENT_CHARACTERS = (
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)

MAX_CACHED_WORDS = 690_000
MAX_CACHED_LENGTH = 32
NO_SYMBOL = -1


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes use code points from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _compile_word_pattern() -> re.Pattern[str]:
    """Compile `WORD_PATTERN` for the Basic Multilingual Plane, where `re` tests a character class in one lookup."""
    bmp_chars = "".join(map(chr, range(0x10000)))
    runs_by_class = {
        name: regex.findall(f"{pattern}+", bmp_chars)
        for name, pattern in CHARACTER_CLASSES.items()
    }
    ranges = {
        name: "".join(f"{run[0]}-{run[-1]}" for run in runs)
        for name, runs in runs_by_class.items()
    }
    return re.compile(WORD_PATTERN.format(**ranges))


def _get_placeholder_char(rare: regex.Match) -> str:
    """Return an ASCII placeholder in the same character class as the match."""
    return "x" if rare["letter"] else "0" if rare["number"] else "#"


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class BytePairCodec:
    """A byte-level BPE tokenizer that loads the tokenizers library's JSON format and produces the same token ids.

    Special tokens in the input are encoded as their own ids. No tokens are added, and there is no padding or
    truncation.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        # Merge ranks, indexed by left and then right token id. The last entry is for `NO_SYMBOL`.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        self.merged_ids = []
        for rank, (left, right) in enumerate(pairs):
            self.ranks[vocab[left]][vocab[right]] = rank
            self.merged_ids.append(vocab[left + right])
        self.byte_ids = [
            vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)
        ]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.strings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.words = _compile_word_pattern()
        non_bmp_pattern = r"(?=[^\x00-\uFFFF])(?:(?P<letter>\p{L})|(?P<number>\p{N})|.)"
        self.rare = regex.compile(
            rf"[^\x00-\u0557](?<={RECENT_CHARACTERS}|{non_bmp_pattern})"
        )
        self.cache: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a word and return its token ids. The lowest rank merges first, leftmost on ties.

        Symbols form a doubly linked list, and a heap holds the rank and position of each candidate pair, packed into
        one integer. An entry is skipped as stale if the pair at its position has changed since it was pushed.
        """
        ranks = self.ranks
        merged_ids = self.merged_ids
        length = len(word)
        # Both ends of the list point to a trailing sentinel, which never merges.
        symbols = [*map(self.byte_ids.__getitem__, word), NO_SYMBOL]
        prev_pos = [*range(-1, length)]
        next_pos = [*range(1, length + 2)]
        heap = [
            rank * length + pos
            for pos in range(length - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry // length, entry % length
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            left = prev_pos[pos]
            merged_id = merged_ids[rank]
            right = next_pos[second_pos]
            symbols[pos], symbols[second_pos] = merged_id, NO_SYMBOL
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged_id)) is not None:
                heappush(heap, rank * length + left)
            if (rank := ranks[merged_id].get(symbols[right])) is not None:
                heappush(heap, rank * length + pos)
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Invalid bytes are replaced with U+FFFD."""
        packed = []
        for part in self.specials.split(text.decode(errors="replace")):
            if part in self.special_ids:
                packed.append(array("i", [self.special_ids[part]]).tobytes())
            else:
                packed += [
                    self.cache.get(word) or self._packed_ids(word)
                    for word in self._split(part)
                ]
        return np.frombuffer(b"".join(packed), np.intc)

    def decode(self, token_ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        id_array = np.asarray(token_ids, np.int64)
        tokens = self.strings.take(
            id_array[(id_array >= 0) & (id_array < len(self.strings))]
        )
        # Arrow stores the selected values contiguously in the array's last buffer.
        return bytes(tokens.buffers()[-1])[: tokens.total_values_length].decode(
            errors="replace"
        )

    def _split(self, text: str) -> list[str]:
        masked_text, num_replaced = self.rare.subn(_get_placeholder_char, text)
        if num_replaced:
            return [
                text[match.start() : match.end()]
                for match in self.words.finditer(masked_text)
            ]
        return self.words.findall(text)

    def _packed_ids(self, word: str) -> bytes:
        """Encode a word and cache its packed ids. A full cache keeps its older half, as frequent words appear early."""
        packed = array("i", self.merge(word.encode())).tobytes()
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self.cache) >= MAX_CACHED_WORDS:
                self.cache = dict(islice(self.cache.items(), MAX_CACHED_WORDS // 2))
            self.cache[word] = packed
        return packed


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` by encoding each row's full `text` independently. Null or empty text yields an empty array."""
    return with_struct_fields(
        docs,
        make_struct(
            token_ids=apply_arrow_udf(codec.encode, "array<int>", text_bytes())
        ),
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `decoded` by decoding `token_ids`. A null array yields an empty string; null and unknown ids are skipped."""
    token_ids = array_compact(coalesce("token_ids", F.array()))
    return with_struct_fields(
        df, make_struct(decoded=apply_arrow_udf(codec.decode, "string", token_ids))
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one UDF, using one Python process per task instead of two."""

    def round_trip(text: bytes) -> tuple[np.ndarray, str]:
        token_ids = codec.encode(text)
        return token_ids, codec.decode(token_ids.tolist())

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            round_trip, "token_ids array<int>, decoded string", text_bytes()
        ),
    )
