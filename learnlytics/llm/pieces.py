"""Token ids of many texts at once, equal to those of the tokenizers' own libraries.

Both kinds of tokenizer here never join characters across a space that follows other text.
So a text can be cut before its spaces, and each piece encoded by itself.  Most pieces of
a text have been seen before and are looked up.
"""

from __future__ import annotations

import functools
import gc
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most pieces, and most words within them, that one process keeps.
CACHED_PIECES, CACHED_WORDS = 400_000, 400_000
#: How sentencepiece models write a space.
SPACE = "▁"
#: Texts of ASCII and Latin letters, for which ``WORDS`` splits as byte-level tokenizers do.
LATIN = re.compile("[\t\n\r -~À-ÖØ-öø-ɏ]*")
WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ɏ]+| ?[0-9]+| ?[^\\sA-Za-z0-9À-ɏ]+|\\s+(?!\\S)|\\s+")


def take_ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size`` of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Remembered(dict):
    """Results of ``encode`` by text, for the first ``most`` texts that appear."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def look_up(self, texts: list[str]) -> list[bytes]:
        found = list(map(self.get, texts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = [texts[i] for i in missing]
            encoded = self.encode(new)
            for i, ids in zip(missing, encoded):
                found[i] = ids
            self.update(zip(new[:max(self.most - len(self), 0)], encoded))
        return found


class Encoder:
    """Encodes columns of texts.  Subclasses say how one text and how many pieces are encoded."""

    by_piece = True
    #: Whether a text is encoded as if a space stood before it.
    leading_space = False
    #: Strings that make a text be encoded whole.
    marks: list[str] = []

    def whole(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def __init__(self, later: Callable[[list[str]], list[bytes]], first: Callable[[list[str]], list[bytes]]):
        self.later, self.first = Remembered(later, CACHED_PIECES), Remembered(first, CACHED_PIECES // 5)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text).  No text is null."""
        # the many small strings made here hold no cycles, so searching for those is a waste
        gc.disable()
        try:
            return self._encode_texts(texts)
        finally:
            gc.enable()

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.split_pattern(texts, " ")
        n_parts = pc.list_value_length(parts).to_numpy().astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        codes, pieces = coded.indices.to_numpy(), coded.dictionary
        row_starts = np.cumsum(n_parts) - n_parts
        # white space after a space belongs to it, so such texts aren't cut
        joined = pc.or_(pc.utf8_is_space(pc.utf8_slice_codeunits(pieces, 0, 1)), pc.equal(pieces, "")).to_numpy(zero_copy_only=False)
        odd = joined[codes]
        if not self.leading_space:
            odd[row_starts] = False
        odd = np.add.reduceat(odd, row_starts, dtype=np.int64) > 0 if len(texts) else np.zeros(0, bool)
        for mark in self.marks:
            odd |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        if not self.by_piece:
            odd[:] = True

        names = pieces.to_numpy(zero_copy_only=False)
        ids = self.later.look_up(names.tolist())
        if not self.leading_space:
            ids += self.first.look_up(names[codes[row_starts]].tolist())
            codes = codes.copy()
            codes[row_starts] = len(names) + np.arange(len(texts))
        if odd.any():
            rows = np.flatnonzero(odd)
            row_of = np.repeat(np.arange(len(texts)), n_parts)
            keep = ~odd[row_of]
            keep[row_starts[rows]] = True
            codes = codes.copy()
            codes[row_starts[rows]] = len(ids) + np.arange(len(rows))
            ids += [self.whole(texts[i].as_py()).tobytes() for i in rows.tolist()]
            codes, n_parts = codes[keep], np.where(odd, 1, n_parts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        each = sizes[codes]
        ends = np.cumsum(np.append(0, each))[np.cumsum(np.append(0, n_parts))]
        return flat[take_ragged((np.cumsum(sizes) - sizes)[codes], each)], np.diff(ends)


class ByteLevelEncoder(Encoder):
    """A byte-level BPE of the ``tokenizers`` library.

    ``plain`` treats the strings of special tokens in a text as ordinary text.
    ``leading_space`` puts a space before every text.
    """

    def __init__(self, path: str, plain: bool = False, leading_space: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer, self.leading_space = Tokenizer.from_file(path), leading_space
        self.tokenizer.encode_special_tokens = plain
        config = json.loads(self.tokenizer.to_str())
        split = config["pre_tokenizer"] or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
                         and config["normalizer"] is None)
        self.marks = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bpe = Tokenizer(self.tokenizer.model)  # without its pre-tokenizer, for words already split
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.words = Remembered(self._encode_words, CACHED_WORDS)
        super().__init__(lambda pieces: self._encode([f" {p}" for p in pieces]), self._encode)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(" " * self.leading_space + text, add_special_tokens=False).ids, np.uint32)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        # no word here holds the character 0, so what stands for that byte can part them
        letters = byte_letters()
        spelled = "\0".join(words).encode().decode("latin-1").translate(letters).split(letters[0])
        ids = np.array(self.bpe.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
        # the tokens of a word are together as long as the word
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(w) for w in spelled])) + 1
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        if not self.by_piece:
            return [b""] * len(pieces)
        split = [[p] if p.isascii() and p.removeprefix(" ").isalpha() else
                 WORDS.findall(p) if p.isascii() and p.isprintable() or LATIN.fullmatch(p) else None for p in pieces]
        new = list({w for words in split if words for w in words})
        ids = dict(zip(new, self.words.look_up(new)))
        return [b"".join([ids[w] for w in words]) if words is not None else
                np.array(self.tokenizer.encode(p, add_special_tokens=False).ids, np.uint32).tobytes()
                for p, words in zip(pieces, split)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        back = {ord(char): byte for byte, char in byte_letters().items()}
        out = [b""] * len(self.width)
        for token, i in self.tokenizer.get_vocab().items():
            out[i] = token.translate(back).encode("latin-1", "replace")
        return out


class SentencePieceEncoder(Encoder):
    """A ``sentencepiece`` model that puts a space before every text."""

    leading_space = True
    marks = [SPACE]  # in a text, it is taken for a space

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_piece = (not any(re.search(f"[^{SPACE}]{SPACE}", t) for t in self.tokens)
                         and self.model.encode("a  b ", out_type=str)[0].startswith(SPACE))
        super().__init__(self._encode, self._encode)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.uint32)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [np.array(ids, np.uint32).tobytes() for ids in self.model.encode(pieces, num_threads=1)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.replace(SPACE, " ").encode()
                for i, t in enumerate(self.tokens)]


@functools.cache
def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@functools.cache
def byte_level_encoder(path: str, plain: bool = False, leading_space: bool = False) -> ByteLevelEncoder:
    return ByteLevelEncoder(path, plain, leading_space)


@functools.cache
def sentencepiece_encoder(path: str) -> SentencePieceEncoder:
    return SentencePieceEncoder(path)
