"""Byte-level BPE encoding and decoding of documents, using a token rank file."""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.llm import arrays
from waybill.llm.batches import with_arrow_columns
from waybill.llm.corpus import sanitized_text
from waybill.llm.transducers import MergeTransducer, Utf8StreamDecoder
from waybill.llm.word_cache import SPLIT_PATTERN, WordCache

TOKENS_PER_CHUNK = 8192

# Letters and digits added after Unicode 16, which tiktoken still treats as symbols.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
_RECENT_RANGES = regex.sub(
    "[0-9A-F]+", lambda match: chr(int(match[0], 16)), RECENT_CODE_POINTS
)
_RECENT_CODE_POINT_PATTERN = regex.compile(f"[{''.join(_RECENT_RANGES.split())}]")


def pretokenize(text: str) -> list[str]:
    """Split ``text`` into ``SPLIT_PATTERN`` matches, using Unicode 16 letter and digit classes."""
    if text.isascii() or not _RECENT_CODE_POINT_PATTERN.search(text):
        return _PRETOKEN_PATTERN.findall(text)
    return [
        text[match.start() : match.end()]
        for match in _PRETOKEN_PATTERN.finditer(
            _RECENT_CODE_POINT_PATTERN.sub("?", text)
        )
    ]


class BytePairCodec:
    """A BPE vocabulary and its compiled merges. Each Python worker extends its own transducer."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._transducer = MergeTransducer(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [tokens.get(i, replacement) for i in range(self._unknown + 1)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a codec from a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @cached_property
    def _cache(self) -> WordCache:
        def encode_words(words: list[str]) -> list[int]:
            pretokens = (
                pretoken.encode() for word in words for pretoken in pretokenize(word)
            )
            return self._transducer.encode(pretokens)

        return WordCache(encode_words, pc.binary_length(self._tokens).to_numpy())

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts into lists of token ids."""
        return self._cache.encode(texts)

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of token ids incrementally, buffering characters split across chunks."""
        decoder = Utf8StreamDecoder()
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            tokens = self._tokens.take(
                np.where(ids < 0, self._unknown, ids.clip(max=self._unknown))
            )
            yield decoder.feed(arrays.to_utf8_bytes(tokens)[0].tobytes())
        yield decoder.finish()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists into texts."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = arrays.sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )

        def decode_row(ids: np.ndarray) -> str:
            starts = range(0, len(ids), TOKENS_PER_CHUNK)
            return "".join(
                self.decode_stream(ids[i : i + TOKENS_PER_CHUNK] for i in starts)
            )

        return pa.array(map(decode_row, np.split(flat_ids, offsets[1:-1])), pa.string())


def encode_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Encode the full ``text`` as ``token_ids``, retaining the columns in ``keep`` (default: all).

    With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass. Null or empty
    text produces no ids, and special token names are encoded as ordinary text. Rows are encoded
    independently, in linear time and without a shuffle. Output columns replace input columns of
    the same name.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)] if round_trip else [ids]

    new_cols_ddl = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_arrow_columns(
        documents, sanitized_text(), encode_batch, new_cols_ddl, keep
    )


def decode_documents(
    encoded_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, retaining the columns in ``keep`` (default: all).

    A null or empty list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes
    decode to U+FFFD. An existing ``decoded`` column is replaced.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)
    return with_arrow_columns(
        encoded_df,
        col("token_ids"),
        lambda ids: [broadcast_codec.value.decode(ids)],
        "decoded string",
        keep,
    )
