"""Count the tokens a unigram tokenizer produces for each text, without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces in a word, and a Viterbi pass tracks only the
best score and its token count at each position. There is no lattice and no backtracking, so the
state is bounded by the length of the longest piece, regardless of word length.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from operator import itemgetter
from typing import Self

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rinkstats.llm.arrays import decode_strings
from rinkstats.llm.batches import broadcast_with_code, with_arrow_columns
from rinkstats.llm.memo import MemoCache

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest score for unknowns.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece ``scores`` of a unigram model. A segmentation's score is the sum over its pieces.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
    each run of unknown characters is one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the normal (non-special) pieces and their scores from a SentencePiece model file.

        A BPE model stores negated ranks as scores. Its pieces are still treated as a unigram
        vocabulary, so token counts differ from those of rank-based BPE merging.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of each full ``text``.

    Follows the ``tokenizers`` library's unigram model with Metaspace pre-tokenization: a word
    begins at the start of the text and at every space, scores are summed in double precision, and
    ties between paths to a position are broken by the longest last piece.

    Null and empty texts have zero tokens, and invalid UTF-8 is treated as U+FFFD. Rows are counted
    independently, regardless of id. Other columns pass through; an existing ``n_tokens`` column is
    overwritten.
    """
    counter = broadcast_with_code(docs.sparkSession, _TokenCounter(vocabulary))
    return with_arrow_columns(
        docs, ["text"], lambda texts: [counter.value.count(texts)], "n_tokens bigint"
    )


class _TokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, False))
        self.automaton.make_automaton()
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown = (1, min(vocabulary.scores.values()) - UNKNOWN_PENALTY, True)
        self.byte_fallback = vocabulary.byte_fallback
        self.reach = max(map(len, vocabulary.scores)) + 1
        self.counted = MemoCache(self._viterbi)

    def count(self, texts: pa.Array) -> list[int]:
        return [self._count_text(text) if text else 0 for text in decode_strings(texts)]

    def _count_text(self, text: str) -> int:
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        return sum(map(self.counted.__getitem__, words))

    def _viterbi(self, raw_word: str) -> int:
        word = SPACE + raw_word
        # Matches are ordered by end position, then longest first, which is also the tie-break order.
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            unknown_matches = (
                (i, self.unknown)
                for i, char in enumerate(word)
                if char not in self.characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Ring buffer over recent positions: (best score, token count, whether the last piece is unknown).
        buffer_size = self.reach
        best_paths = [(0.0, 0, False)] * buffer_size
        last_end = -1
        best_score = 0.0
        for end, (length, piece_score, is_unknown) in matches:
            score, num_tokens, prev_is_unknown = best_paths[
                (end - length) % buffer_size
            ]
            score += piece_score
            if end > last_end or score > best_score:
                if is_unknown and self.byte_fallback:
                    num_tokens += len(word[end].encode())
                elif not (is_unknown and prev_is_unknown):
                    num_tokens += 1
                best_paths[end % buffer_size], last_end, best_score = (
                    (score, num_tokens, is_unknown),
                    end,
                    score,
                )
        return best_paths[last_end % buffer_size][1]
