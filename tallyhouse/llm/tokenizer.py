"""Hugging Face and SentencePiece tokenizer files, identified by content digest and used to count tokens."""

import json
import os
import re
from dataclasses import dataclass, field
from hashlib import sha256
from importlib.metadata import version
from itertools import chain
from pathlib import Path
from typing import Self

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import ChunkFunction

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The split point between a word and the next space, and the per-task cache size and batch size for the pieces.
_AFTER_WORD = re.compile(r"(?<=\S)(?= )")
_MAX_CACHED_PIECES = 400_000
_PIECES_PER_CALL = 4096


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file. It is serialised with each task, so executors need no local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Read a ``.json`` or ``.model`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} does not end in {' or '.join(_LIBRARIES)}")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest that changes whenever the file content or library version changes."""
        return sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> ChunkFunction:
        """Return a function that counts tokens per text, without special tokens, padding or truncation."""
        if self.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(ids) for ids in model.encode(texts, num_threads=1)
            ]

        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count_tokens(texts: list[str]) -> list[int]:
            return [
                len(encoding)
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        return (
            _with_word_cache(count_tokens)
            if _splits_at_word_boundaries(json.loads(self.content))
            else count_tokens
        )


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer splits between each word and the next space, encoding the pieces independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _with_word_cache(count_tokens: ChunkFunction) -> ChunkFunction:
    """Cache token counts per word, giving the same totals without re-encoding words or encoding long texts whole."""
    cache: dict[str, int] = {}

    def count_with_cache(texts: list[str]) -> list[int]:
        if len(cache) > _MAX_CACHED_PIECES:
            cache.clear()
        pieces = [_AFTER_WORD.split(text) for text in texts]
        cache_misses = list(set(chain.from_iterable(pieces)).difference(cache))
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            batch = cache_misses[start : start + _PIECES_PER_CALL]
            cache.update(zip(batch, count_tokens(batch)))
        counts = [sum(map(cache.__getitem__, text_pieces)) for text_pieces in pieces]
        # Evict long pieces (e.g. from languages written without spaces): they use up memory and rarely repeat.
        for piece in cache_misses:
            if len(piece) > 64:
                del cache[piece]
        return counts

    return count_with_cache
