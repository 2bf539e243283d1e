"""All segmentations of words into subwords, weighted by a unigram model.

A word's probability is the sum over every way to spell it with pieces of the
vocabulary, each way weighing the product of its pieces' probabilities.  The
sum takes one pass over the positions of a word, in log space; many words are
advanced together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.text_arrays import run_hashes, run_hasher

_FILTER_BITS = 20


@dataclass
class Subwords:
    """Pieces as bytes, each once, and their log probabilities; ``end`` is that of the end of a text."""

    pieces: list[bytes]
    logs: np.ndarray
    end: float


def read_subwords(path: str) -> Subwords:
    """Pieces of a sentencepiece model with the probabilities that its scores give.

    A unigram model's scores are log probabilities.  A BPE model's are negative
    ranks, and a piece weighs the inverse of its rank.  Byte pieces stand for
    single bytes, so that anything can be spelled.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    unigram = model.trainer_spec.model_type == pb.TrainerSpec.UNIGRAM
    normal = [p for p in model.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
    weights = {bytes([b]): 0.0 for b in range(256)}
    for p in normal:
        weights[p.piece.replace("▁", " ").encode()] = np.exp(p.score) if unigram else 1 / (2 - p.score)
    least = min(w for w in weights.values() if w > 1e-8) / 2
    values = np.array([max(w, least) for w in weights.values()])
    return Subwords(list(weights), np.log(values / (values.sum() + least)), float(np.log(least / (values.sum() + least))))


class Lattice:
    """Finds the pieces within words and sums over their combinations.

    A word is spelled with a space before it, as the vocabulary's pieces are.
    Memory is about 150 bytes for each byte of the words given at a time.
    """

    def __init__(self, subwords: Subwords):
        self.logs, self.end = subwords.logs, subwords.end
        size = np.array([len(p) for p in subwords.pieces])
        ends = np.cumsum(size)
        keys = run_hashes(np.frombuffer(b"".join(subwords.pieces), np.uint8), ends - size, ends)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True
        self._lengths = np.unique(size).tolist()

    def _pieces_in(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word, start and end within the word, and number of every piece found; words follow one another in ``data``."""
        hashes = run_hasher(data)
        word = np.repeat(np.arange(len(size)), size)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(data))
        at, found = np.arange(len(data)), []
        for length in self._lengths:
            at = at[left[at] >= length]
            keys = hashes(at, at + length)
            maybe = self._maybe[keys >> np.uint64(64 - _FILTER_BITS)]
            start, keys = at[maybe], keys[maybe]
            k = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            hit = self._keys[k] == keys
            start = start[hit]
            offset = size[word[start]] - left[start]
            found.append((word[start], offset, offset + length, self._order[k[hit]]))
        return tuple(np.concatenate(f) for f in zip(*found))

    def _sums(self, size: np.ndarray, word: np.ndarray, source: np.ndarray, target: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """For every place in every word, the log of the summed weights of all ways there from place 0."""
        first = np.cumsum(size + 1) - size - 1
        sums = np.full(int((size + 1).sum()), -np.inf)
        sums[first] = 0
        order = np.argsort(target * len(size) + word)
        word, source, target, logs = word[order], source[order], target[order], logs[order]
        source, target_slot = first[word] + source, first[word] + target
        new = np.flatnonzero(np.diff(target_slot, prepend=-1))
        steps = np.searchsorted(target[new], np.arange(1, int(size.max(initial=0)) + 2))
        new = np.append(new, len(target_slot))
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            if a == b:
                continue
            low, high, parts = new[a], new[b], new[a:b] - new[a]
            ways = sums[source[low:high]] + logs[low:high]
            top = np.maximum.reduceat(ways, parts)
            total = np.add.reduceat(np.exp(ways - np.repeat(top, np.diff(new[a:b + 1]))), parts)
            sums[target_slot[new[a:b]]] = top + np.log(total)
        return sums

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word; an empty one is the end of a text."""
        data, size = _joined(words)
        word, start, end, piece = self._pieces_in(data, size)
        sums = self._sums(size, word, start, end, self.logs[piece])
        return np.where(size == 1, self.end, sums[np.cumsum(size + 1) - 1])

    def expected_pieces(self, words: list[bytes], count: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``count`` copies of each word, averaged over all spellings by weight.

        The last number is that of the ends of texts.
        """
        data, size = _joined(words)
        word, start, end, piece = self._pieces_in(data, size)
        logs = self.logs[piece]
        ahead = self._sums(size, word, start, end, logs)
        behind = self._sums(size, word, size[word] - end, size[word] - start, logs)
        first = np.cumsum(size + 1) - size - 1
        share = np.exp(ahead[first[word] + start] + logs + behind[first[word] + size[word] - end] - ahead[first[word] + size[word]])
        real = size > 1
        used = np.bincount(piece, share * np.where(real, count, 0)[word], minlength=len(self.logs))
        return np.append(used, count[~real].sum())


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes one after another, each with a space before it, and their sizes with it."""
    return np.frombuffer(b" ".join([b"", *words]), np.uint8), np.array([len(w) + 1 for w in words], dtype=np.int64)
