"""Load tokenizers from vocabulary files: ``.json`` (Hugging Face) or ``.model`` (SentencePiece)."""

import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from importlib import metadata
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tierlake.llm.arrays import lengths_to_offsets, rebatch_by_size, concat_ranges
from tierlake.llm.words import Words

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Words from each character class, used to check whether a tokenizer is whitespace-sensitive.
_PROBE_WORDS = ("the", "Word", "it's", "'s", "42", "x.", "(?!", "\u0301e", "ΟΔΟΣ", "語")
_SEPARATOR = "~"
_WORDS_PER_CALL = 256
_REMEMBERED_IDS = 4_000_000
# Splitting a batch into words takes several times as much memory as the raw text.
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with the tasks so that executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a vocabulary file, resolving relative paths against ``TOKENIZER_DIR`` if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(
                f"a vocabulary file must end in one of {list(_LIBRARIES)}: {path}"
            )
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    def version(self) -> str:
        """Return a digest of the file, library and library version, which determine the ids."""
        library_version = f"{self.library} {metadata.version(self.library)} ".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def load(self) -> "_Tokenizer":
        """Load the tokenizer. It does not add special tokens, truncate or pad."""
        return (_JsonTokenizer if self.library == "tokenizers" else _SentencePiece)(
            self.content
        )


EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]
"""A record batch, its flattened token ids (little-endian uint32), and each text's offset."""


class DocumentEncoder:
    """Tokenizes the ``text`` of a task's rows in order, appending ``end_id`` to each document."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, end_id: int
    ) -> None:
        self._vocabulary = vocabulary
        self._end_id = end_id
        # Each Python worker reuses its copy of a broadcast across the tasks of a stage, so this
        # serves as a per-worker cache for the tokenizer and the words it has already encoded.
        self._per_worker = spark.sparkContext.broadcast([])

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        tokenizer_cache = self._per_worker.value
        if not tokenizer_cache:
            tokenizer_cache.append(self._vocabulary.load())
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            for sub_batch, ids, offsets in tokenizer_cache[0].encode_batch(batch):
                terminated_ids = np.insert(ids, offsets[1:], self._end_id)
                yield sub_batch, terminated_ids, offsets + np.arange(len(offsets))


class _Tokenizer:
    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        raise NotImplementedError

    def normalize(self, text: str) -> str:
        """Normalize the text. Texts with the same normalized form have the same token ids."""
        raise NotImplementedError

    def encode_batch(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        """Encode a batch's texts, yielding one sub-batch at a time."""
        for sub_batch in rebatch_by_size([batch]):
            ids, lengths = _flatten_token_ids(
                self.encode(sub_batch["text"].to_pylist())
            )
            yield sub_batch, ids, lengths_to_offsets(lengths)


class _SentencePiece(_Tokenizer):
    def __init__(self, content: bytes) -> None:
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [self._processor.encode(text) for text in texts]

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text)


class _JsonTokenizer(_Tokenizer):
    def __init__(self, content: bytes) -> None:
        import tokenizers

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        self._by_word = self._ignores_white_space()
        self._known = pa.array([], pa.string()), *_flatten_token_ids([])

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def normalize(self, text: str) -> str:
        # Added tokens are matched first, so normalizing could create or break a match.
        if self._tokenizer.normalizer is None or any(
            token in text for token in self._added
        ):
            return f"verbatim {text}"
        return f"normal {self._tokenizer.normalizer.normalize_str(text)}"

    def encode_batch(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        """Encode a batch, reusing cached word encodings if whitespace is only a delimiter.

        The cache is bounded and keeps the earliest words seen, which include the frequent ones.
        """
        if not self._by_word:
            yield from super().encode_batch(batch)
            return
        cached_words, *cached_encodings = self._known
        parts, word_arrays = [], [cached_words]
        for sub_batch in rebatch_by_size([batch]):
            words = Words(sub_batch["text"])
            parts.append((sub_batch, words.offsets))
            word_arrays.append(words.strings())
        chunks = pa.chunked_array(word_arrays).dictionary_encode().chunks or [
            cached_words.dictionary_encode()
        ]
        distinct_words = chunks[0].dictionary
        remaining = np.concatenate([chunk.indices.to_numpy() for chunk in chunks])[
            len(cached_words) :
        ]
        del word_arrays, chunks
        pa.default_memory_pool().release_unused()
        ids, lengths = map(
            np.concatenate,
            zip(
                cached_encodings,
                self._encode_words(distinct_words[len(cached_words) :]),
            ),
        )
        token_offsets = lengths_to_offsets(lengths)
        n_cached = np.searchsorted(token_offsets, _REMEMBERED_IDS, side="right") - 1
        self._known = (
            distinct_words[:n_cached],
            ids[: token_offsets[n_cached]],
            lengths[:n_cached],
        )
        for sub_batch, offsets in parts:
            word_idx = remaining[: offsets[-1]]
            remaining = remaining[offsets[-1] :]
            counts = lengths.take(word_idx)
            yield sub_batch, ids.take(
                concat_ranges(token_offsets.take(word_idx), counts)
            ), lengths_to_offsets(counts)[offsets]

    def _ignores_white_space(self) -> bool:
        probes = list(product(_PROBE_WORDS, (*" \t\n\v\f\r", " \n "), _PROBE_WORDS))
        ids_by_word = dict(zip(_PROBE_WORDS, self.encode(_PROBE_WORDS)))
        pair_ids = self.encode(
            [f"{sep}{first}{sep}{second}{sep}" for first, sep, second in probes]
        )
        return (
            pair_ids
            == [ids_by_word[first] + ids_by_word[second] for first, _, second in probes]
            and len(self.encode([_SEPARATOR])[0]) == 1
            and all(token.split() == [token] for token in self._added)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited groups to amortize the per-call overhead."""
        [[separator_id]] = self.encode([_SEPARATOR])
        encodings = [_flatten_token_ids([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            group = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = np.array(
                self.encode([f" {_SEPARATOR} ".join([*group, ""])])[0], "<u4"
            )
            word_ends = np.flatnonzero(ids == separator_id)
            if len(word_ends) == len(group):
                encodings.append(
                    (ids[ids != separator_id], np.diff(word_ends, prepend=-1) - 1)
                )
            else:
                encodings.append(_flatten_token_ids(self.encode(group)))
        ids, lengths = map(np.concatenate, zip(*encodings))
        return ids, lengths


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
        map(len, id_lists), np.int64
    )
