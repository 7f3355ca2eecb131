"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

A byte-level BPE vocabulary splits a text into words before it merges anything,
and a word holds no white space except one leading space.  So a text may be cut
before its single spaces, and between a run of letters and what follows, and
each piece encoded on its own.  Texts are therefore encoded a few megabytes at a
time: Arrow finds the distinct words, only those are encoded, and the ids of the
texts are gathered from theirs.  An encoder keeps the ids of words it has seen."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballotlake.llm.slices import slices

END_OF_DOCUMENT = 2

#: Characters with the Unicode property White_Space, as the vocabulary's own splitter sees them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏ"
_PIECE = re.compile(
    rf" ?[{_LETTERS}]+(?=[{_SPACE}!-/:-@\[-`{{-~]|\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_SPACES = " [\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
#: Words that are encoded together: the library keeps much about each one.
_TOGETHER = 1000
#: Words with more characters are encoded piece by piece.
_LONG = 200


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Memory(dict):
    """Ids of strings seen so far, as little-endian unsigned 32-bit numbers.

    Once full it keeps what it has, mostly frequent strings, and starts afresh
    after four times as many misses: then the corpus has changed."""

    def __init__(self, limit: int):
        super().__init__()
        self._limit, self._missed = limit, 0

    def keep(self, pieces: list[str], found: list[bytes]) -> None:
        free = max(0, self._limit - len(self))
        self.update((p, ids) for p, ids in zip(pieces[:free], found) if len(p) <= 40)
        self._missed += len(pieces[free:])
        if self._missed > 4 * self._limit:
            self.clear()
            self._missed = 0


class Encoder:
    """Encodes whole texts.  Strings of special tokens inside a text are ordinary text.

    Each task has its own and lets it go at its end: worker processes live on, and there may be more of them than cores.

    At most ``limit`` words are remembered, in about 200 bytes each."""

    def __init__(self, path: str, limit: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._after_space = np.zeros(tokenizer.get_vocab_size(), bool)
        self._after_space[[i for token, i in tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self._pieces = _Memory(limit // 8)
        #: What follows a space, up to the next one.
        self._words = _Memory(limit)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _together(self, words: list[str]) -> list[bytes]:
        """The ids of words that follow a space each, encoded in one go: it is faster, and only a word's first token
        begins with a space."""
        ids = self._ids(" " + " ".join(words))
        edges, ids = [*(4 * np.flatnonzero(self._after_space[ids])).tolist(), 4 * ids.size], ids.tobytes()
        return [ids[start:end] for start, end in zip(edges, edges[1:])]

    def _after_spaces(self, words: list[str]) -> list[bytes]:
        """The ids of words that follow a space each."""
        found = list(map(self._words.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        # White space would join the space before it, and long words hold many pieces.
        alone = [i for i in missing if len(words[i]) > _LONG or not words[i] or words[i][0].isspace()]
        for i in alone:
            found[i] = self._split(" " + words[i])
        new = [i for i in missing if found[i] is None] if alone else missing
        for at in range(0, len(new), _TOGETHER):
            some = new[at : at + _TOGETHER]
            for i, ids in zip(some, self._together([words[i] for i in some]), strict=True):
                found[i] = ids
        self._words.keep([words[i] for i in missing], [found[i] for i in missing])
        return found

    def _split(self, text: str) -> bytes:
        out = []
        for piece in _PIECE.findall(text):
            ids = self._pieces.get(piece)
            if ids is None:
                ids = self._ids(piece).tobytes()
                self._pieces.keep([piece], [ids])
            out.append(ids)
        return b"".join(out)

    def documents(self, texts: pa.Array, end: int = END_OF_DOCUMENT) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of the texts (null: empty), each followed by the end id, in the order of the texts.

        Yields (ids, offsets) for consecutive runs of texts: the i-th text of a
        run has ``ids[offsets[i]:offsets[i + 1]]``."""
        for at, length in slices(texts):
            yield self._run(pc.fill_null(texts.slice(at, length), ""), end)

    def _run(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        odd = pc.match_substring_regex(texts, _SPACES)  # their words don't begin at each space
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        starts = split.offsets.to_numpy()
        starts = starts - starts[0]
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        known = self._after_spaces(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        firsts = pc.if_else(odd, texts, split.flatten().take(pa.array(starts[:-1]))).to_pylist()
        codes[starts[:-1]] = len(known) + np.arange(len(firsts))
        codes = np.insert(codes, starts[1:], len(known) + len(firsts))
        known += [*map(self._split, firsts), end.to_bytes(4, "little")]

        gathered = pa.array(known, pa.binary()).take(pa.array(codes))
        ends = np.frombuffer(gathered.buffers()[1], np.int32, len(codes) + 1)[1:] // 4
        ids = np.frombuffer(gathered.buffers()[2], "<u4", ends[-1])
        return ids, np.concatenate([[0], ends[starts[1:] + np.arange(len(firsts))]]).astype(np.int64)
