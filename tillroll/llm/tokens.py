"""Token ids of whole texts from a tokenizer file, with a bounded word cache."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 900_000
#: Where splitting at white space could change ids: separators that only Python
#: takes for white space, and strings of special tokens.
_WHOLE = re.compile(r"[\x1c-\x1f]|<\|")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: ASCII characters but letters, digits and white space, for a character class.
_MARKS = r"!-/:-@\[-`{-~"
#: Letters below this code point stand alone in composed text.
LATIN_END = 0x250


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that ids of a
    text are those of its words in order. Each distinct word is encoded once, until
    the cache is full and starts anew; results equal those for the whole text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.letters = self._letters()
        self.plain = re.compile(f"([{''.join(map(chr, self.letters)) or ' '}]+)([{_MARKS}]*)")
        self.runs: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _letters(self) -> dict[int, str]:
        """Latin letters and how the tokenizer's model gets each, if it gets a run of
        letters as one piece and the marks after it as another; else none."""

        def pieces(text: str) -> list[str]:
            changed = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(changed)]

        seen = {c: pieces(chr(c)) for c in range(LATIN_END) if chr(c).isalpha()}
        alone = {c: own[0] for c, own in seen.items() if len(own) == 1}
        run = "".join(map(chr, alone))
        whole = "".join(alone.values())
        together = pieces(f"{run}, {run}'&. {run}") == [whole, ",", whole, "'&.", whole]
        return alone if together else {}

    def _encode_words(self, words: set[str]) -> None:
        """Cache the ids of ``words``. Words of Latin letters need only the tokenizer's
        vocabulary model, and marks after a word add their own ids."""
        runs, letters, match = self.runs, self.letters, self.plain.fullmatch
        split = self.tokenizer.model.tokenize
        rest = []
        for word in words:
            parts = match(word)
            if parts is None:
                rest.append(word)
                continue
            run, marks = parts.groups()
            run = run.translate(letters)
            ids = runs.get(run)
            if ids is None:
                ids = runs[run] = array("I", [t.id for t in split(run)]).tobytes()
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self._encode_list([marks])[0]
                ids += self.marks[marks]
            self.cache[word] = ids
        self.cache.update(zip(rest, self._encode_list(rest)))

    def _encode_list(self, words: list[str]) -> list[bytes]:
        done = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(done.ids, "<u4").tobytes()
        of = np.array(done.word_ids, np.int64)
        cut = (4 * np.searchsorted(of, np.arange(len(words) + 1))).tolist()
        return [ids[cut[i] : cut[i + 1]] for i in range(len(words))]

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > CACHED_WORDS:
            for cache in (self.cache, self.runs, self.marks):
                cache.clear()
        whole = [bool(text and _WHOLE.search(text)) for text in texts]
        split = [[] if own else (text or "").split() for text, own in zip(texts, whole)]
        self._encode_words(set().union(*split).difference(self.cache))
        ids = self.cache.__getitem__
        return [
            self._encode_whole(text) if own else b"".join(map(ids, words))
            for text, own, words in zip(texts, whole, split)
        ]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
