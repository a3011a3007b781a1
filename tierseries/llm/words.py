"""Word tokenization for Spark expressions and Arrow batches, and a list of stop words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName
from tierseries.llm.hashing import RangeHasher
from tierseries.llm.ragged import Ragged, dictionary_encode_pieces

# A word is a maximal run of characters other than ASCII whitespace.
WORD_REGEX = r"[^\x20\x09-\x0D]+"

# Function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be this by at are from have not or an
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als auch
    de la le et les en un du une que est pour qui dans au sur par pas avec
    el y los se del las por con no una para su es al lo como
    """.split())

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WHITESPACE = b" \t\n\v\f\r"
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_REGEX), 0)


def encode_lowercase_words(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode ASCII-lowercased words, returning each text's word IDs and the vocabulary."""

    def tokenize(chunk: Ragged) -> tuple[Ragged, np.ndarray]:
        data = chunk.values
        starts, ends = chunk.runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        word_bytes = np.frombuffer(
            data.tobytes().translate(_LOWERCASE_TABLE, _WHITESPACE), np.uint8
        )
        return Ragged.from_lengths(word_bytes, ends - starts), starts.searchsorted(
            chunk.bounds
        )

    return dictionary_encode_pieces(map(tokenize, texts.parts(2**18)))


def hash_terms(texts: Ragged) -> Ragged:
    """Hash each text's terms, splitting on non-alphanumeric ASCII and lowercasing A-Z."""
    starts, ends = texts.runs(_IS_TERM_BYTE.take(texts.values))
    hashes = RangeHasher(_LOWERCASE_TABLE.take(texts.values))(starts, ends)
    return Ragged(hashes, np.searchsorted(starts, texts.bounds))
