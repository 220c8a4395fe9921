"""Byte-level and piece vocabularies that encode whole texts of any length into arrays of ids.

A long text is encoded part by part.  Parts start at a single blank between two ASCII
letters: no token of either kind of vocabulary reaches across such a place, so the ids
are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from larder.llm.byte_pairs import byte_symbols

PART_CHARS = 1 << 20
#: How byte-level vocabularies split texts into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster of the two byte-level encoders fails on much longer runs of white space.
LONG_BLANK = re.compile(r"\s{10000}")
_WORD_START = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def vocabulary_path(name: str, path: str | None = None) -> str:
    """The given file, or the one of this name in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def parts(text: str, limit: int = PART_CHARS) -> list[str]:
    """Cut a text into parts of ``limit`` characters or a little more, at safe places only."""
    out, start = [], 0
    while len(text) - start > limit:
        cut = _WORD_START.search(text, start + limit)
        if not cut:
            break
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class ByteVocabulary:
    """A byte-level byte-pair vocabulary (JSON definition); every text can be restored from its ids."""

    def __init__(self, definition: str, special: bool = True) -> None:
        """``special``: names of special tokens inside a text become those tokens, else plain text."""
        spec = json.loads(definition)
        values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        named = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in named}
        self.encoder = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=named)
        self.allowed = set(named) if special else set()
        self.definition, self.special, self.library = definition, special, None
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *named.values()]))
        for token, i in [*ranks.items(), *((name.encode(), i) for name, i in named.items())]:
            self.token_bytes[i] = token

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit numbers."""
        ids = [self._encode_part(part) for part in parts(text)]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)

    def _encode_part(self, text: str) -> np.ndarray:
        if len(text) >= 10_000 and LONG_BLANK.search(text):
            if self.library is None:
                self.library = tokenizers.Tokenizer.from_str(self.definition)
                self.library.encode_special_tokens = not self.special
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoder.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())


class PieceVocabulary:
    """A piece vocabulary with byte fallback; it puts a blank before every text."""

    def __init__(self, model: bytes) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self.encoder.is_byte(i)
                            else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit numbers."""
        first, *rest = parts(text)
        ids = self.encoder.encode([first, *(part[1:] for part in rest)], num_threads=1)
        return np.concatenate([np.array(i, np.uint32) for i in ids])
