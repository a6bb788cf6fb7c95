"""Token ids of texts, through the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Distinct words remembered per worker process and the characters of the longest: about 100 MB in all.
REMEMBERED, LONGEST = 500_000, 50
#: Characters of new words encoded together.
RUN = 400
#: A space between two characters that are no white space starts a new token in byte-level vocabularies, so
#: texts may be cut in front of it without changing their ids.
CUT = re.compile(r"(?<=\S)(?= \S)")


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit numbers.

    Texts repeat their words, and merging the bytes of a word is the costly part, so texts are split at spaces
    and each distinct word is encoded once. For byte-level vocabularies that start tokens at spaces.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.spaced = np.array([(self.tokenizer.id_to_token(k) or "").startswith("Ġ") for k in range(size)])  # the vocabulary's sign for a space
        self.known: dict[str, bytes] = {}  # ids of each word with a space before it

    def encode(self, texts: list[str], end_id: int | None = None) -> list[bytes]:
        """The ids of each text, and ``end_id`` behind them if given."""
        end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
        words = [text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set().union(*words).difference(self.known))
        ids, heads, found = self.known.__getitem__, self._plain([own[0] for own in words]), []
        for text, own, head in zip(texts, words, heads):
            try:
                if own[0][-1:].isspace():
                    raise KeyError
                found.append(b"".join((head, *map(ids, own[1:]), end)))
            except KeyError:  # very long words, or other white space next to a space
                found.append(b"".join((*self._plain(CUT.split(text)), end)))
        return found

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        runs, run, size = [], [], 0
        for word in words:
            if word and len(word) <= LONGEST and not word[0].isspace() and not word[-1].isspace():
                run.append(word)
                size += len(word)
                if size > RUN:
                    runs.append(run)
                    run, size = [], 0
        runs.append(run)
        for run, ids in zip(runs, self._plain([" " + " ".join(run) if run else "" for run in runs])):
            starts = 4 * np.flatnonzero(self.spaced[np.frombuffer(ids, dtype="<u4")])
            starts = [*starts.tolist(), len(ids)]
            self.known.update(zip(run, map(ids.__getitem__, map(slice, starts, starts[1:]))))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for the tokenizer file at ``path``; it keeps what it has learned."""
    return Encoder(path)
