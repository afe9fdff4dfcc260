"""What runs inside tasks: feeding texts to Python in small chunks, and hashing with NumPy."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A chunk ends once it has this many characters or texts. Texts are never cut.
CHUNK_CHARS = 1 << 19
CHUNK_TEXTS = 512

# The increment and the multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ChunkFunction = Callable[[list[str]], Sequence]


def map_chunks(
    text: Column, start: Callable[[], ChunkFunction], result_type: str
) -> Column:
    """One value per text, from a function of a chunk of texts that ``start`` makes once per task.

    ``text`` must not be null. Structs are returned as tuples or dicts.
    """
    declared = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(declared)

    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for texts in batches:
            results = [
                pa.array(function(chunk), arrow_type) for chunk in text_chunks(texts)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(per_text, declared)(text)


def map_texts(
    text: Column, function: Callable[[str], object], result_type: str
) -> Column:
    """One value per text, from a function that gains nothing by seeing several at once."""
    return map_chunks(
        text, lambda: lambda chunk: [function(each) for each in chunk], result_type
    )


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in their order, in chunks of bounded size."""
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text.as_py())
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS or len(chunk) >= CHUNK_TEXTS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one to numbers that look random."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` symbols. Its high bits are the best mixed."""
    hashes = np.zeros(max(0, len(symbols) - width + 1), np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= GAMMA
    return hashes
