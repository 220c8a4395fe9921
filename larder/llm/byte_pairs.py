"""Byte-pair encoding as a streaming transducer with bounded lookahead, and decoding.

The tokens of a text's prefix depend only on the prefix before its last token, and a
sequence is the encoding of its text exactly when every neighbouring pair is.  So one
last token per position describes the encodings of all prefixes.  Whatever follows,
the final encoding passes through one of the last ``lookahead`` positions, the length
of the longest token in the merge list: tokens that all of these positions have in
common are stable and leave the transducer, which keeps its memory constant.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import text_blocks

WORD_END = "</w>"
CACHED_WORDS = 1 << 19


def byte_symbols() -> str:
    """The 256 printable characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return "".join(chr(b) if b in shown else chr(next(hidden)) for b in range(256))


class Transducer:
    """Encodes one word after another, symbol by symbol."""

    def __init__(self, merges: Iterable[tuple[str, str]], end: str = WORD_END) -> None:
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.end = end
        self.tokens = {a + b for a, b in self.ranks} | {c + e for c in byte_symbols() for e in ("", end)}
        self.lookahead = max(len(t.removesuffix(end)) for t in self.tokens)
        self.follows = lru_cache(1 << 20)(self._follows)

    def _merged(self, parts: list[str]) -> list[str]:
        """Apply the merge rules in order of rank, leftmost first."""
        while len(parts) > 1:
            ranked = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:])]
            best = min(ranked)
            if best == len(self.ranks):
                break
            at = ranked.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding."""
        body = right.removesuffix(self.end)
        symbols = [*left, *body]
        if body != right:
            symbols[-1] += self.end
        return self._merged(symbols) == ([left, right] if left else [right])

    def word(self, symbols: Iterable[str]) -> Iterator[str]:
        """Yield the tokens of one word, each as soon as no later symbol can change it."""
        text, last, held = "", [""], None
        for symbol in symbols:
            if held is not None:
                text += held
                last.append(self._last(text, last, ""))
                if len(last) > 8 * self.lookahead:
                    done, cut = self._stable(last)
                    yield from done
                    text, last = text[cut:], ([last[cut]] if cut else last[:1]) + last[cut + 1:]
            held = symbol
        if held is None:
            return
        text += held
        out, at = [self._last(text, last, self.end)], len(text)
        at -= len(out[0].removesuffix(self.end))
        while at > 0:
            out.append(last[at])
            at -= len(last[at])
        yield from reversed(out)

    def _last(self, text: str, last: list[str], end: str) -> str:
        """The last token of the encoding of ``text``; ``last`` has those of shorter prefixes."""
        for start in range(max(0, len(text) - self.lookahead), len(text)):
            token = text[start:] + end
            if token in self.tokens and self.follows(last[start], token):
                return token
        raise ValueError(f"no token ends {text!r}")

    def _stable(self, last: list[str]) -> tuple[list[str], int]:
        """Tokens common to all live positions, and the position where they end."""
        paths = []
        for at in range(len(last) - self.lookahead, len(last)):
            path = []
            while at > 0:
                path.append(at)
                at -= len(last[at])
            paths.append(path[::-1])
        cuts = []
        for places in zip(*paths):
            if len(set(places)) > 1:
                break
            cuts.append(places[0])
        return [last[at] for at in cuts], cuts[-1] if cuts else 0


class _KnownWords(dict):
    """Encodings of words seen lately; a new word is encoded when it is asked for."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = tokens = self.encode(word)
        return tokens


class Tokenizer:
    """Encodes and decodes whole texts by a word-level byte-pair vocabulary file (JSON)."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        if model.get("end_of_word_suffix") != WORD_END or spec.get("decoder"):
            raise ValueError("expected a byte-pair vocabulary with word ends and no decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        self.transducer = Transducer(map(tuple, model["merges"]))
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(names) + ")").split if names else lambda text: [text]
        # The vocabulary's own word pattern; blanks separate words and are dropped.
        self.words = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+").findall
        self.unassigned = regex.compile(r"\p{Cn}").search
        self.definition, self.library = definition, None
        self.symbols = dict(enumerate(byte_symbols()))
        self.known = _KnownWords(self._encode_word)

    def encode(self, text: str) -> list[int]:
        known, out = self.known, []
        if len(known) > CACHED_WORDS:
            known.clear()
        for i, part in enumerate(self.split(text)):
            if i % 2:
                out.append(self.special[part])
                continue
            if not part.isascii() and self.unassigned(part):
                out.extend(chain.from_iterable(map(self._encode_symbols, self._newer_words(part))))
                continue
            # Letters are lowered one by one, so a final sigma keeps its usual form.
            words = self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            out.extend(chain.from_iterable(map(known.__getitem__, words)))
        return out

    def _encode_word(self, word: str) -> tuple[int, ...]:
        return self._encode_symbols(word.encode().decode("latin-1").translate(self.symbols))

    def _newer_words(self, text: str) -> list[str]:
        """Words of a text with characters that this Python's Unicode tables lack, as byte symbols.

        The vocabulary's library has tables of its own, so it normalises and splits these texts.
        """
        if self.library is None:
            self.library = tokenizers.Tokenizer.from_str(self.definition)
        text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_symbols(self, symbols: str) -> tuple[int, ...]:
        return tuple(map(self.ids.__getitem__, self.transducer.word(symbols)))

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary names no decoder, so its texts are the tokens joined by one blank."""
        return " ".join(map(self.names.__getitem__, ids))

    def readable(self, ids: Iterable[int]) -> Iterator[str]:
        """Plain text from tokens: bytes become characters as soon as these are complete."""
        values = {s: b for b, s in self.symbols.items()}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in map(self.names.__getitem__, ids):
            if token in self.special:
                yield state.decode(b"", final=True) + token
                state.reset()
                continue
            body = token.removesuffix(WORD_END)
            yield state.decode(bytes(values[c] for c in body)) + " " * (body != token)
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def load_definition(path: str | None = None) -> str:
    """Read a vocabulary file, by default the word-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer) -> Iterator[tuple]:
    """(keys, token ids of each text) for small parts of every batch."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            raw = data.tobytes()
            yield (batch.column(0).slice(first, end - first),
                   [tokenizer.encode(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])])


def encode_texts(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts: (key, n_tokens, ids), as the vocabulary's own library does.

    Null and blank texts have no tokens; names of special tokens inside a text become
    those tokens.  The vocabulary (a fixed file of under 2 MB) is sent to the tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(load_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _encoded(batches, _tokenizer(definition.value)):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                ["doc", "n_tokens", "ids"])

    return (docs.select(F.col(key).cast("long").alias("doc"), text)
            .mapInArrow(run, "doc long, n_tokens long, ids array<int>").withColumnRenamed("doc", key))


def token_digests(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, decode the ids again, and return digests of both.

    Returns (key, n_tokens, ids_sha256, decoded_sha256): SHA-256 of the decimal ids
    joined by one blank and of the decoded text in UTF-8.
    """
    definition = docs.sparkSession.sparkContext.broadcast(load_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        decimals = {i: str(i) for i in tokenizer.names}
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        for keys, ids in _encoded(batches, tokenizer):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(map(len, ids), pa.int64()),
                 pa.array([digest(" ".join(map(decimals.__getitem__, x))) for x in ids], pa.string()),
                 pa.array([digest(tokenizer.decode(x)) for x in ids], pa.string())],
                ["doc", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(key).cast("long").alias("doc"), text)
            .mapInArrow(run, "doc long, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("doc", key))


def run_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
