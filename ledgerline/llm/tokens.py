"""Token ids of Arrow text columns, from a tokenizer file of the ``tokenizers`` library.

Both supported kinds of tokenizer (byte-level, and word-level with white space dropped) never
join text across a space that follows a visible character, across a comma or full stop
that follows a letter, or across a line's end between a full stop and a letter. Texts are cut there, each distinct piece of a batch is encoded
once, and pieces seen in several batches are remembered. The ids are those of the whole text.
Texts where a space follows other white space, and those that spell out a special token, are encoded as a whole.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerline.llm.words import Ragged

NOT_TO_CUT = r"[\s\v\x{85}\pZ] |\x00"
LATIN = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
MOST_REMEMBERED = 500_000  # pieces, which take about 120 MB


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    Tasks get the contents, so only the driver needs the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _literal(text: str) -> str:
    """A pattern that matches just ``text``."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in text)


class Encoder:
    """Encodes batches of texts as the library does with ``add_special_tokens=False``."""

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._learn_letters()
        self._forget()

    def _learn_letters(self) -> None:
        """How the model sees words of Latin letters: ``forms`` of the letters, and ``lead`` for a space before a word.

        There are no forms if the tokenizer changes or splits such words in any other way.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def seen(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        between = {ord(letter): seen(f"a{letter}a") for letter in LATIN}
        self.forms = {c: parts[0][1:-1] for c, parts in between.items() if len(parts) == 1 and parts[0][0] == parts[0][-1] == "a"}
        letters, spaced = "".join(map(chr, self.forms)), seen(" a")
        if len(spaced) != 1 or spaced[0][-1] != "a" or seen(letters) != [letters.translate(self.forms)]:
            self.forms, letters = {}, ""
        self.lead, self.letters = spaced[0][:-1], frozenset(letters)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.batches = np.empty(0, np.uint32), np.zeros(1, np.int64), np.empty(0, np.int64)

    def _keep_frequent(self) -> None:
        """Forget the pieces that only one batch had."""
        names = np.array(list(self.known), object)
        often = np.flatnonzero(self.batches > 1)
        parts = [self.ids[a:b] for a, b in zip(self.starts[often], self.starts[often + 1])]
        self._forget()
        self._learn(names[often].tolist(), Ragged(np.concatenate([self.ids, *parts]), np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))))

    def _learn(self, pieces: list[str], encoded: Ragged) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.append(self.starts, self.starts[-1] + encoded.starts[1:])
        self.ids = np.append(self.ids, encoded.values)
        self.batches = np.append(self.batches, np.zeros(len(pieces), np.int64))

    def _plain(self, texts: list[str]) -> Ragged:
        return self._ragged([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _pieces(self, pieces: list[str]) -> Ragged:
        """Like ``_plain``, but words of Latin letters go straight to the model, which takes a third of the time."""
        tokenize, lists, others = self.tokenizer.model.tokenize, [], []
        for piece in pieces:
            word = piece.removeprefix(" ")
            if word and self.letters.issuperset(word):
                form = word.translate(self.forms)
                lists.append([token.id for token in tokenize(form if word is piece else self.lead + form)])
            else:
                others.append(len(lists))
                lists.append([])
        for at, encoded in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            lists[at] = encoded.ids
        return self._ragged(lists)

    @staticmethod
    def _ragged(lists: list[list[int]]) -> Ragged:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return Ragged(np.fromiter(chain.from_iterable(lists), np.uint32, sizes.sum()), np.append(0, np.cumsum(sizes)))

    def _places(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > MOST_REMEMBERED:
            self._keep_frequent()
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            self._learn(new, self._pieces(new))
        places = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        self.batches[places] += 1
        return places

    def encode(self, texts: pa.Array) -> Ragged:
        """Ids of every text; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, "|".join([NOT_TO_CUT, *map(_literal, self.special)]))
        marked = pc.replace_substring(pc.if_else(whole, "", texts), " ", "\x00 ")
        marked = pc.replace_substring_regex(marked, r"(\pL)([,.])", "\\1\x00\\2")
        pieces = pc.split_pattern(pc.replace_substring_regex(marked, r"\.\n(\pL)", ".\x00\n\x00\\1"), "\x00")
        coded = pieces.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
        begins = self.starts[place]
        sizes = self.starts[place + 1] - begins
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        starts = np.append(0, ends)[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        if not pc.any(whole).as_py():
            return Ragged(ids, starts)
        others = iter(self._rest(texts.filter(whole).to_pylist()))
        parts = [next(others) if w else ids[a:b] for w, a, b in zip(whole.to_pylist(), starts, starts[1:])]
        return Ragged(np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts])))

    def _rest(self, texts: list[str]) -> list[np.ndarray]:
        ids, starts = self._plain(texts)
        return [ids[a:b] for a, b in zip(starts, starts[1:])]


@cache
def shared_encoder(json: str) -> Encoder:
    """The process's encoder for a tokenizer file. Tasks that follow each other in a process find its pieces remembered."""
    return Encoder(json)
