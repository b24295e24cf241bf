"""Token counts of texts under a unigram vocabulary, computed on a trie.

A word is cut into the pieces with the best sum of scores.  The best score of a
prefix doesn't depend on what follows, so all words of a batch go into one trie
and each shared prefix is scored once.  The trie is walked level by level: one
numpy step scores all prefixes of the same length.  Long words are few on a
level, so they have a trie of their own that is walked word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm import arrays

#: A word starts with this mark in the vocabulary.
WORD_START = "▁".encode()
#: Words are looked up in tries of about so many bytes of text.
TRIE_BYTES = 4 << 20
#: Words of more bytes are scored one after the other.
LONG_WORD = 64
#: Places of a long word at which pieces are looked up at once.
PLACES = 1 << 16


@dataclass
class Vocabulary:
    """Pieces by hash of their bytes, with scores; any byte can stand alone at ``byte_score``."""

    keys: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray      # the piece lengths that occur
    byte_score: float

    @classmethod
    def from_pieces(cls, pieces: dict[bytes, float]) -> Vocabulary:
        """Scores are logarithms of probabilities; a byte without a piece costs 10 more than the rarest piece."""
        names = [p for p in pieces if p]
        keys = np.array([_hash(p) for p in names], np.uint64)
        order = np.argsort(keys)
        scores = np.array([pieces[p] for p in names], float)
        return cls(keys[order], scores[order], np.unique([len(p) for p in names]).astype(int),
                   float(scores.min(initial=0) - 10))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Read a sentencepiece model.

        The scores of a merge vocabulary are ranks, not probabilities; by Zipf's
        law a piece of rank r gets the score -log(r + 1).
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls.from_pieces({model.id_to_piece(i).encode(): -float(np.log(r + 2)) for r, i in enumerate(plain)})

    def score(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(hashes), -np.inf)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.scores[at], -np.inf)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running hashes: a piece's hash follows from those of its two ends."""
    powers, _ = arrays._power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(arrays._BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return sums


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, inverses = arrays._power_tables(len(sums))
    return arrays.mixed((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))


def _hash(piece: bytes) -> int:
    data = np.frombuffer(piece, np.uint8)
    return int(_span_hash(_prefix_sums(data), np.array([0]), np.array([len(data)]))[0])


def word_counts(words: list[bytes] | np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The number of pieces in the best cut of each of the distinct ``words``; ties take fewer pieces."""
    out = np.zeros(len(words), np.int64)
    long = np.array([len(w) > LONG_WORD for w in words], bool)
    for chosen, count in ((np.flatnonzero(~long), _counts_by_level), (np.flatnonzero(long), _counts_by_word)):
        if len(chosen):
            out[chosen] = count([words[i] for i in chosen], vocabulary)
    return out


def _counts_by_word(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Walk the trie depth first: each word goes on from the prefix it shares with the one before it.

    Takes time in proportion to the bytes of the words, however long they are.
    """
    out, before = np.zeros(len(words), np.int64), np.zeros(0, np.uint8)
    scores, counts = [0.0], [0]
    for i in sorted(range(len(words)), key=words.__getitem__):
        data = np.frombuffer(words[i], np.uint8)
        both = min(len(data), len(before))
        differ = np.flatnonzero(data[:both] != before[:both])
        shared = int(differ[0]) if len(differ) else both
        del scores[shared + 1:], counts[shared + 1:]
        sums = _prefix_sums(data)
        for done in range(shared, len(data), PLACES):
            last = min(done + PLACES, len(data))
            for pieces in _pieces_by_end(sums, done, last, vocabulary):
                score, count = scores[-1] + vocabulary.byte_score, counts[-1] + 1
                for length, piece in pieces:
                    new, n = scores[-length] + piece, counts[-length] + 1
                    if new > score + 1e-9 or (new > score - 1e-9 and n < count):
                        score, count = new, n
                scores.append(score)
                counts.append(count)
        out[i], before = counts[-1], data
    return out


def _pieces_by_end(sums: np.ndarray, done: int, last: int, vocabulary: Vocabulary) -> list[list[tuple[int, float]]]:
    """For each end after ``done`` up to ``last`` the (length, score) of the pieces that end there, short ones first."""
    found = [[] for _ in range(last - done)]
    for length in vocabulary.lengths.tolist():
        end = np.arange(max(length, done + 1), last + 1)
        if len(end):
            score = vocabulary.score(_span_hash(sums, end - length, end))
            hit = np.flatnonzero(score > -np.inf)
            for at, piece in zip((end[hit] - done - 1).tolist(), score[hit].tolist()):
                found[at].append((length, piece))
    return found


def _counts_by_level(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Walk the trie level by level, all prefixes of a length at once."""
    order = np.argsort(np.array(words, object), kind="stable")
    sizes = np.array([len(words[i]) for i in order], np.int64)
    data = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
    first = np.concatenate([[0], np.cumsum(sizes)])
    sums = _prefix_sums(data)
    depth = int(sizes.max(initial=0))
    best = np.full((len(vocabulary.lengths) and int(vocabulary.lengths.max()) or 1) + 1, None, object)
    ring, width = [None] * len(best), len(best)
    ring[0] = (np.zeros(len(sizes)), np.zeros(len(sizes), np.int64))
    out = np.zeros(len(sizes), np.int64)
    own = np.arange(len(sizes))                 # words that reach the level
    shared = _common_prefixes(data, first)      # with the word before, in sorted order
    for level in range(1, depth + 1):
        own = own[sizes[own] >= level]
        fresh = np.ones(len(own), bool)         # the first word of each trie node
        fresh[1:] = (shared[own[1:]] < level) | (own[1:] != own[:-1] + 1)
        nodes = own[fresh]
        score, count = (x[nodes].copy() for x in ring[(level - 1) % width])
        score += vocabulary.byte_score
        count += 1
        end = first[nodes] + level
        for length in vocabulary.lengths[vocabulary.lengths <= level]:
            piece = vocabulary.score(_span_hash(sums, end - length, end))
            hit = np.flatnonzero(piece > -np.inf)
            if len(hit):
                before_score, before_count = ring[(level - length) % width]
                new, n = before_score[nodes[hit]] + piece[hit], before_count[nodes[hit]] + 1
                better = (new > score[hit] + 1e-9) | ((new > score[hit] - 1e-9) & (n < count[hit]))
                score[hit[better]], count[hit[better]] = new[better], n[better]
        node = np.cumsum(fresh) - 1             # every word below a node shares its values
        level_score, level_count = np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
        level_score[own], level_count[own] = score[node], count[node]
        ring[level % width] = (level_score, level_count)
        done = own[sizes[own] == level]
        out[done] = level_count[done]
    result = np.zeros(len(sizes), np.int64)
    result[order] = out
    return result


def _common_prefixes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many bytes each word shares with the one before it."""
    sizes = np.diff(first)
    out = np.zeros(len(sizes), np.int64)
    open_ = np.arange(1, len(sizes))
    level = 0
    while len(open_):
        open_ = open_[(sizes[open_] > level) & (sizes[open_ - 1] > level)]
        open_ = open_[data[first[open_] + level] == data[first[open_ - 1] + level]]
        level += 1
        out[open_] = level
    return out


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """The number of tokens of each whole text.

    White space parts the words; each word is cut with the mark of a word start
    before it.  NULL and blank texts have 0 tokens.
    """

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.int64)]
        for _, _, data, offsets in arrays.slices(texts, TRIE_BYTES):
            words = arrays.find_words(data, offsets, arrays.NOT_SPACE, lower=False)
            _, sample, of = np.unique(words.hashes(), return_index=True, return_inverse=True)
            raw = data.tobytes()
            distinct = [WORD_START + raw[a:b] for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]
            total = np.concatenate([[0], np.cumsum(word_counts(distinct, vocabulary)[of])]) if distinct else np.zeros(1, int)
            out.append(total[words.first[1:]] - total[words.first[:-1]])
        return pa.array(np.concatenate(out), pa.int64())

    return run(text)
