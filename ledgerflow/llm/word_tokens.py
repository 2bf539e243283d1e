"""Token ids of documents by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import unicodedata

from pyspark import SparkFiles

from ledgerflow.llm.token_cache import PieceCache

#: What often follows a word, and is never one pre-token with it.
_TAIL = string.punctuation.replace("'", "") + "\n"
_PROBES = (" Word,", " étude.\n", " straßE", " ǅungla?!", " one.\nTwo***", " a\nb\nc")


#: Stands for a letter that normalisation takes apart, so that the word may no longer be one.
_SPLITS = "\0"


class _ShownLetters(dict):
    """For each letter's code, its form in the vocabulary: normalised, and one visible character a byte."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self._normalizer = tokenizer.normalizer
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        letter = self._normalizer.normalize_str(chr(code)) if self._normalizer else chr(code)
        self[code] = self._bytes.pre_tokenize_str(letter)[0][0] if len(letter) == 1 else _SPLITS
        return self[code]


class WordEncoder:
    """Ids of short pieces of text, one by one, by a byte-level vocabulary.

    A piece that is a word with perhaps some punctuation after it goes straight
    to the library's merge model, several times as fast as its full pipeline,
    which encodes all other pieces.  The word's ids are kept apart from what
    follows it and from its capitals, where the vocabulary has none, for up to ``max_words`` words.
    """

    def __init__(self, path: str, max_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._merge = self._tokenizer.model.tokenize
        self._shown = _ShownLetters(self._tokenizer)
        self._lower = self._shown[ord("A")] == "a"
        self._space = "Ġ" if self._tokenizer.encode(" a").tokens[0].startswith("Ġ") else ""
        self._tails: dict[str, list[int]] = {"": []}
        self._words: dict[str, tuple[int, ...]] = {}
        self._max_words = max_words
        if any(self(p) != self.full(p) for p in _PROBES):
            self._merge = None

    def full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, piece: str) -> list[int]:
        """Ids of a piece, which starts with a space."""
        cut = piece.rfind("\n", 2, -1) + 1
        if self._merge and cut and piece[cut].isalpha() and not piece[cut - 2].isspace():
            return self(piece[:cut]) + self._word(piece[cut:], "")  # a single line feed stands between two pre-tokens
        return self._word(piece[1:], " ") if piece[:1] == " " else self.full(piece)

    def _word(self, piece: str, space: str) -> list[int]:
        word = piece.rstrip(_TAIL)
        tail = piece[len(word):]
        if not (self._merge and word.isalpha()) or len(tail) > 8:
            return self.full(space + piece)
        if word.isascii():
            shown = word.lower() if self._lower else word
        elif unicodedata.is_normalized("NFC", word):
            shown = word.translate(self._shown)
        else:
            return self.full(space + piece)
        if _SPLITS in shown:
            return self.full(space + piece)
        if tail not in self._tails:
            self._tails[tail] = self.full(tail)
        shown = (self._space if space else "") + shown
        ids = self._words.get(shown)
        if ids is None:
            if len(self._words) >= self._max_words:
                self._words.clear()
            ids = self._words[shown] = tuple(t.id for t in self._merge(shown))
        return [*ids, *self._tails[tail]]


_ENCODERS: dict[str, PieceCache] = {}


def worker_encoder(file_name: str) -> PieceCache:
    """The worker's encoder for a shipped vocabulary file, built once."""
    if file_name not in _ENCODERS:
        _ENCODERS[file_name] = PieceCache(WordEncoder(SparkFiles.get(file_name)))
    return _ENCODERS[file_name]
