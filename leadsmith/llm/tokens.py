"""Token ids of whole texts with a byte-level BPE tokenizer.

Such a tokenizer first cuts a text into words with their leading space and
merges inside them only, so equal words have equal ids wherever they stand.
Texts are cut at single spaces between other characters, which are always
borders of that kind, and only words not seen lately are encoded, many at once.  Texts
where the borders aren't certain are encoded as one piece.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

_UNSURE = re.compile(r"\s |<\||^ ")
_MARKS = ".,!?;:"
_MOST = 250_000
_AT_ONCE = 1_000
# Spark runs a worker per core, so threads of its own would only cost memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class WordIds:
    """Ids as bytes by word, the word given without its leading space."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.code = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        entries = tokenizer.get_vocab()
        self.starts = np.zeros(max(entries.values()) + 1, bool)  # ids whose text starts with a space
        self.starts[[i for entry, i in entries.items() if entry.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words with their leading space.  Many words go as one text,
        since only the first token of each starts with a space."""
        texts = ["".join([" " + w for w in words[at:at + _AT_ONCE]]) for at in range(0, len(words), _AT_ONCE)]
        found = []
        for ids in self._encode(texts):
            starts = np.flatnonzero(self.starts[np.frombuffer(ids, self.code)]) * array(self.code).itemsize
            cuts = [*starts.tolist(), len(ids)]
            found += [ids[i:j] for i, j in zip(cuts, cuts[1:])]
        return found

    def _learn(self, words: set[str]) -> None:
        """Marks at the end of a word are a piece of their own.  Words go once
        they weren't met while ``_MOST`` others were."""
        if len(self.known) > _MOST:
            self.before, self.known = self.known, {}
        new = words.difference(self.known)
        self.known.update((w, self.before[w]) for w in new & self.before.keys())
        new.difference_update(self.known)
        odd = {w for w in new if not (w and w.isprintable())}  # with white space, maybe
        self.known.update(zip(odd, self._encode([" " + w for w in odd])))
        new -= odd
        ends = {}
        for word in new:
            core = word.rstrip(_MARKS)
            if core != word and core and core[-1].isalnum():
                ends[word] = core
        plain = list((new.difference(ends) | set(ends.values())).difference(self.known))
        self.known.update(zip(plain, self._encode_words(plain)))
        marks = list({w[len(core):] for w, core in ends.items()})
        mark_ids = dict(zip(marks, self._encode(marks)))
        for word, core in ends.items():
            self.known[word] = self.known[core] + mark_ids[word[len(core):]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``code``'s width."""
        ids = [b""] * len(texts)
        whole = [i for i, t in enumerate(texts) if t and _UNSURE.search(t)]
        for i, found in zip(whole, self._encode([texts[i] for i in whole])):
            ids[i] = found
        skip = set(whole)
        cut = {i: t.split(" ") for i, t in enumerate(texts) if t and i not in skip}
        starts = self._encode([words.pop(0) for words in cut.values()])
        self._learn(set().union(*cut.values()))
        get = self.known.__getitem__
        for (i, words), start in zip(cut.items(), starts):
            ids[i] = start + b"".join(map(get, words))
        return ids


_LOADED: dict[str, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """The encoder of a tokenizer given as JSON text.  A worker process keeps
    the last one, with the words it knows, for its next tasks."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = WordIds(Tokenizer.from_str(definition))
    return _LOADED[definition]
