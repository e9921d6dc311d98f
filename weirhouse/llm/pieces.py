"""SentencePiece encoding and decoding, with Viterbi state reused across words that share a prefix.

Texts are pre-tokenized into words by splitting at every boundary that no piece can span. Each task encodes each
distinct word once. Processing the words in sorted order is a depth-first traversal of their trie, so each word
reuses the forward scores of the prefix it shares with the previous one.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, and maximizing their
sum does not reproduce BPE. However, a path is the BPE encoding if and only if each adjacent pair of pieces is the
BPE encoding of its own concatenation. Allowing only those transitions leaves exactly one path.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import sentencepiece_model_pb2 as formats

from weirhouse.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    to_code_points,
    split_at_offsets,
    dictionary_encode,
    lengths_to_offsets,
    map_code_points,
)
from weirhouse.llm.batches import Columns, annotate
from weirhouse.session import configure

SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. `surfaces` holds the decoded bytes of each token id."""

    ids: dict[str, int]
    scores: list[float]
    surfaces: pa.Array
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. It only needs to exist on the driver, as the vocabulary is serialized with the tasks."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a lossless BPE or unigram model, as used by language models. Raise ValueError for any other model."""
        model = formats.ModelProto.FromString(serialized)
        piece_types = formats.ModelProto.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        unsupported = {
            "is neither BPE nor unigram": trainer.model_type
            not in (trainer.BPE, trainer.UNIGRAM),
            "has no byte fallback": not trainer.byte_fallback,
            "rewrites its input": normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces,
            "does not mark the start of words": trainer.treat_whitespace_as_suffix
            or not normalizer.escape_whitespaces,
            "has reserved symbols": any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in model.pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"This SentencePiece model {' and '.join(reasons)}.")

        ids = {}
        surfaces = []
        byte_ids = [trainer.unk_id] * 256
        for token_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                ids[entry.piece] = token_id
                surfaces.append(entry.piece.replace(SPACE_MARK, " ").encode())
            elif entry.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
                byte_ids[surfaces[-1][0]] = token_id
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
        scores = [entry.score for entry in model.pieces]
        is_bpe = trainer.model_type == trainer.BPE
        surfaces = pa.array(surfaces, pa.large_binary())
        return cls(
            ids,
            scores,
            surfaces,
            byte_ids,
            trainer.unk_id,
            is_bpe,
            normalizer.add_dummy_prefix,
        )

    def merge_stages(self, text: str) -> list[tuple[float, str, str]]:
        """Run standard BPE on `text` and return each stage as (next merge score, first symbol, last symbol).

        Each stage merges the best-ranked adjacent pair, leftmost on ties, until no pair forms a piece.
        """
        symbols, stages = list(text), []
        while candidates := [
            (-self.scores[self.ids[merged]], index, merged)
            for index, merged in enumerate(map("".join, pairwise(symbols)))
            if merged in self.ids
        ]:
            cost, index, merged = min(candidates)
            stages.append((-cost, symbols[0], symbols[-1]))
            symbols[index : index + 2] = [merged]
        return [*stages, (-math.inf, symbols[0], symbols[-1])]

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        data, offsets = to_byte_buffer(self.surfaces.take(flat_ids))
        texts = from_byte_buffer(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0))]
        ).cast(pa.binary())
        if not self.dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


class _TransitionCache(dict[tuple[str, str], bool]):
    """Lazily caches whether one piece may follow another. An empty previous piece marks the start of a word."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.stages: dict[str, list[tuple[float, str, str]]] = {}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        allowed = self[pair] = not self.model.merges or self._stay_apart(*pair)
        return allowed

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Replay both pieces' BPE merges in rank order and check that no merge across their boundary takes priority."""
        if piece not in self.stages:
            self.stages[piece] = self.model.merge_stages(piece)
        is_reachable = self.stages[piece][-1][1] == piece
        if not (is_reachable and prev_piece):
            return is_reachable
        left_stages = self.stages[prev_piece]
        right_stages = self.stages[piece]
        left_index = 0
        right_index = 0
        while True:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            merged_id = self.model.ids.get(last_symbol + first_symbol)
            if (
                merged_id is not None
                and left_score < self.model.scores[merged_id] >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            left_index += left_score >= right_score
            right_index += left_score < right_score


class _SuffixMatchCache(dict[str, tuple[str, list[tuple[str, int, float]]]]):
    """Maps a text to its longest suffix that is a proper prefix of a piece, and to the pieces it ends with.

    Matches are (piece, length, score), longest first. An out-of-vocabulary character counts as a piece of length 1.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece))
        }
        self.unknown_score = min(model.scores) - _UNKNOWN_PENALTY

    def __missing__(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        ids = self.model.ids
        suffixes = [text[start:] for start in range(len(text) + 1)]
        matches = [
            (suffix, len(suffix), self.model.scores[ids[suffix]])
            for suffix in suffixes
            if suffix in ids
        ]
        if text[-1] not in ids:
            matches.append((text[-1], 1, self.unknown_score))
        entry = self[text] = (
            next(suffix for suffix in suffixes if suffix in self.beginnings),
            matches,
        )
        return entry


class PieceEncoder:
    """Encodes batches of text, caching up to `max_words` words. Cache eviction does not affect results."""

    def __init__(self, model: PieceModel, max_words: int = 400_000):
        self.model, self.max_words = model, max_words
        self._steps = _SuffixMatchCache(model)
        self._may_follow = _TransitionCache(model)
        bigrams = {pair for piece in model.ids for pair in pairwise(piece)}
        self._letters = {
            char: char_id
            for char_id, char in enumerate({*"".join(map("".join, bigrams))}, 1)
        }
        self._joinable = np.zeros((len(self._letters) + 1,) * 2, bool)
        for left, right in bigrams:
            self._joinable[self._letters[left], self._letters[right]] = True
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )
        self._steps.clear()
        self._may_follow.clear()

    def _best_paths(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. The lattice holds the best score and last piece for each prefix of the word."""
        suffix_cache = self._steps
        transitions = self._may_follow
        ids = self.model.ids
        is_bpe = self.model.merges
        lattice, prev_word = [(0.0, "", "")], ""
        for word in words:
            prefix_length = 0
            for prev_word_char, word_char in zip(prev_word, word):
                if prev_word_char != word_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            for char in word[prefix_length:]:
                partial_match, matches = suffix_cache[lattice[-1][2] + char]
                best_score, best_piece = -math.inf, char
                for piece, length, score in matches:
                    forward_score, prev_piece, _ = lattice[-length]
                    if (
                        forward_score + score > best_score
                        and transitions[prev_piece, piece]
                    ):
                        best_score = forward_score + score
                        best_piece = piece
                        if is_bpe:
                            break
                lattice.append((best_score, best_piece, partial_match))

            path, end, prev_word = [], len(word), word
            while end:
                if (piece := lattice[end][1]) in ids:
                    path.append(ids[piece])
                else:
                    path.extend(
                        self.model.byte_ids[byte] for byte in reversed(piece.encode())
                    )
                end -= len(piece)
            yield path[::-1]

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning a flat array of words and each text's offset into it."""
        if self.model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        code_points, offsets = to_code_points(texts)
        char_ids = map_code_points(
            code_points,
            lambda char: self._letters.get(char.replace(" ", SPACE_MARK), 0),
            np.intp,
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[char_ids[:-1], char_ids[1:]]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return split_at_offsets(code_points, starts), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        if (
            max(len(self._words), len(self._steps), len(self._may_follow))
            > self.max_words
        ):
            self._forget()
        words, offsets = self._marked_words(texts)
        self._words, word_indices = dictionary_encode(
            pa.concat_arrays([self._words, words])
        )
        new_words = pc.replace_substring(
            self._words[len(self._word_ids) :], " ", SPACE_MARK
        )
        order = pc.sort_indices(new_words).to_numpy()
        paths = pa.array(
            list(self._best_paths(new_words.take(order).to_numpy(False).tolist())),
            self._word_ids.type,
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, paths.take(np.argsort(order))]
        )
        encoded_words = self._word_ids.take(
            word_indices[len(word_indices) - len(words) :]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(pc.list_value_length(encoded_words))[offsets],
            encoded_words.flatten(),
        )


def encode_pieces(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add `ids` (SentencePiece token ids without BOS or EOS), `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text, and is computed in the same pass. A null or
    empty text has no ids. Texts and words are never truncated. Requires no shuffle.
    """
    encoder = PieceEncoder(model)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encoder.encode(texts)
        return [
            ids,
            pc.list_value_length(ids),
            pc.equal(model.decode(ids), texts.cast(pa.binary())),
        ]

    return annotate(
        documents,
        text,
        "ids array<int>, n_tokens long, round_trip boolean",
        encode_batch,
    )


def decode_pieces(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add `decoded`, which equals the original text except that U+2581 becomes a space, as in SentencePiece.

    A null array decodes to an empty string. Control tokens are dropped, null or unknown ids decode to the unknown
    token, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure(df.sparkSession)

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids)

    return df.withColumn("decoded", make_valid_utf8(decode_batch(ids).cast("string")))
