"""Compute token byte offsets for two vocabularies and group tokens at their common boundaries.

The offsets reported by the libraries are coarse. ``tokenizers`` counts characters, so tokens that
split a character each span all of it; SentencePiece gives an empty span to all but the last byte
of a byte fallback. Exact offsets are used as is, and the rest are refined using the tokens' decoded
byte lengths.

Neither vocabulary merges across the start of a word, so each distinct word is tokenized once.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierseries.llm.bpe import DEFAULT_VOCABULARY, expand_values
from tierseries.llm.ragged import Ragged, dictionary_encode_pieces, prefix_sums

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

_SPACE = ord(" ")
_SPACE_MARKER = "\u2581"
_WORDS_PER_CALL = 32
_CHUNK_BYTES = 2**18
_CHUNK_WORDS = 2**15

# Non-ASCII characters that may share a token with a following space, keyed by their last two bytes.
_UNICODE_WHITESPACE = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    _SPACE_MARKER,
]
_IS_WHITESPACE_SUFFIX = np.zeros(2**16, bool)
_IS_WHITESPACE_SUFFIX[
    [int.from_bytes(char.encode()[-2:]) for char in _UNICODE_WHITESPACE]
] = True


class CoarseSpans(NamedTuple):
    """Token ids of concatenated texts, their end byte offsets, and whether each offset is exact."""

    ids: np.ndarray
    ends: np.ndarray
    is_firm: np.ndarray

    def refined_ends(self, token_lengths: np.ndarray) -> np.ndarray:
        """Return end offsets, recomputing inexact ones as the last exact end plus decoded bytes."""
        decoded_ends = token_lengths[self.ids].cumsum()
        corrections = np.append(0, (self.ends - decoded_ends)[self.is_firm])
        ends = decoded_ends + corrections[self.is_firm.cumsum()]
        return np.minimum.accumulate(ends[::-1])[::-1]


class ByteLevelVocabulary:
    """A byte-level vocabulary loaded from a ``tokenizers`` file, with special tokens disabled."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
            "use_regex", True
        ):
            raise ValueError(
                f"{path} is not a byte-level vocabulary that splits at words"
            )
        disabled_options = dict.fromkeys(("post_processor", "truncation", "padding"))
        self._definition = json.dumps(config | disabled_options | {"added_tokens": []})

        alphabet = set(ByteLevel.alphabet())
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
        )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        decoded = [
            id_to_token.get(i, "").translate(byte_decoder)
            for i in range(max(id_to_token) + 1)
        ]
        self.spellings = Ragged.from_texts(
            pa.array([token.encode("latin-1") for token in decoded])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def spans(self, texts: Ragged) -> CoarseSpans:
        """Tokenize texts. An end is exact unless the next token starts in the same character."""
        strings = (str(text.data, "utf-8") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        char_to_byte = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )
        text_offsets = char_to_byte.searchsorted(texts.bounds[:-1])
        ids, starts, ends = _concat_encodings(
            ((enc.ids, enc.offsets) for enc in encodings), text_offsets
        )
        return CoarseSpans(
            ids, char_to_byte[ends], ends <= np.append(starts[1:], ends[-1:])
        )


class PieceVocabulary:
    """A SentencePiece model that prepends a space to each text and uses byte fallback."""

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._model)
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError(f"{path} has pieces that reach across words")
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for i, piece in enumerate(pieces)
        ]
        self.spellings = Ragged.from_texts(pa.array(decoded))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def spans(self, texts: Ragged) -> CoarseSpans:
        """Tokenize texts without their leading space, which the model adds back. An end is exact
        unless the token's span is empty."""
        stripped = (text[1:].tobytes() for text in texts)
        encodings = (
            self._processor.encode(text, return_type="offset_mapping")
            for text in stripped
        )
        text_offsets = texts.bounds[:-1] + 1
        ids, starts, ends = _concat_encodings(
            ((enc["ids"], enc["offsets"]) for enc in encodings), text_offsets
        )
        return CoarseSpans(ids, ends, starts < ends)


class TokenizerPair:
    """Byte-level tokenizer A and SentencePiece tokenizer B, from ``$TOKENIZER_DIR`` by default."""

    def __init__(self, a_path: str | None = None, b_path: str | None = None):
        self.a = ByteLevelVocabulary(a_path or _default_path(DEFAULT_VOCABULARY))
        self.b = PieceVocabulary(b_path or _default_path(DEFAULT_PIECE_MODEL))

    def align(self, texts: Ragged) -> Iterator[pa.Array]:
        """Yield each text's list of ``(end, a_ids, b_ids)`` groups, in batches of texts."""
        word_ids, dictionary = dictionary_encode_pieces(
            map(_split_words, texts.parts(_CHUNK_BYTES))
        )
        words = Ragged.from_texts(dictionary)
        group_chunks, mismatch_chunks = zip(
            *map(self._align_words, [*words.parts(_CHUNK_BYTES)] or [words])
        )
        word_groups = pa.concat_arrays(group_chunks)
        is_mismatch = np.concatenate(mismatch_chunks)
        for chunk in word_ids.parts(_CHUNK_WORDS):
            has_mismatch = Ragged(is_mismatch[chunk.values], chunk.bounds).sums()
            chunk = chunk.keep(np.repeat(~has_mismatch, chunk.lengths()))
            groups = word_groups.take(chunk.values)
            bounds = groups.offsets.to_numpy()[chunk.bounds]
            n_bytes, a_ids, b_ids = groups.values.flatten()
            byte_offsets = prefix_sums(n_bytes.to_numpy())
            ends = byte_offsets[1:] - np.repeat(
                byte_offsets[bounds[:-1]] + 1, np.diff(bounds)
            )
            fields = {"end": ends.astype(np.int32), "a_ids": a_ids, "b_ids": b_ids}
            yield pa.ListArray.from_arrays(
                bounds, pa.record_batch(fields).to_struct_array()
            )

    def _align_words(self, words: Ragged) -> tuple[pa.Array, np.ndarray]:
        """Return each word's groups, with byte lengths, and whether it fails either round trip."""
        batches = _batch_words(words)
        is_mismatch = np.zeros(len(words), bool)
        tokens = {}
        is_boundary = np.ones(len(words.values) + 1, bool)
        for name, vocabulary in {"a_ids": self.a, "b_ids": self.b}.items():
            spans = vocabulary.spans(batches)
            ends = spans.refined_ends(vocabulary.spellings.lengths())
            decoded = expand_values(
                _split_tokens_at(words.bounds, spans.ids, ends), vocabulary.spellings
            )
            is_mismatch |= np.asarray(
                pc.not_equal(decoded.to_binary(), words.to_binary())
            )
            is_boundary &= np.bincount(ends, minlength=len(is_boundary)) > 0
            tokens[name] = spans.ids, ends
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        id_columns = {
            name: _split_tokens_at(boundaries, *encoding).to_lists()
            for name, encoding in tokens.items()
        }
        groups = pa.record_batch(
            {"n_bytes": np.diff(boundaries), **id_columns}
        ).to_struct_array()
        return (
            Ragged(groups, boundaries.searchsorted(words.bounds)).to_lists(),
            is_mismatch,
        )


def _default_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _split_tokens_at(
    boundaries: np.ndarray, ids: np.ndarray, ends: np.ndarray
) -> Ragged:
    """Group the tokens that end after each boundary and at or before the next."""
    return Ragged(ids, ends.searchsorted(boundaries, "right"))


def _split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Prepend a space to each non-empty text and split before each word's leading space."""
    is_nonempty = texts.lengths() > 0
    data = np.insert(texts.values, texts.bounds[:-1][is_nonempty], _SPACE)
    bounds = texts.bounds + prefix_sums(is_nonempty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    spaces = np.flatnonzero(data == _SPACE)
    is_boundary[
        spaces[~_follows_whitespace(data, spaces) & ~is_boundary[spaces + 1]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries), boundaries.searchsorted(bounds)


def _batch_words(words: Ragged) -> Ragged:
    """Concatenate words into one batch per tokenizer call. Trailing whitespace ends a batch."""
    is_batch_end = _follows_whitespace(words.values, words.bounds[1:])
    is_batch_end[::-_WORDS_PER_CALL] = True
    return Ragged(words.values, np.append(0, words.bounds[1:][is_batch_end]))


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_byte = data[positions - 1]
    return (prev_byte <= _SPACE) | _IS_WHITESPACE_SUFFIX[
        data[positions - 2].astype(np.intp) << 8 | prev_byte
    ]


def _concat_encodings(
    encodings: Iterable[tuple[list[int], list[tuple[int, int]]]],
    text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate encodings into (ids, starts, ends), shifting each span by its text's offset."""
    ids, spans, lengths = array("i"), array("q"), []
    for text_ids, text_spans in encodings:
        ids.fromlist(text_ids)
        spans.extend(chain.from_iterable(text_spans))
        lengths.append(len(text_ids))
    starts, ends = np.array(spans).reshape(-1, 2).T + np.repeat(text_offsets, lengths)
    return np.array(ids), starts, ends
