"""Word probabilities under a unigram subword model, marginalized over all segmentations.

A word's lattice has a node at each byte boundary and an edge for every piece that matches the
bytes between two nodes (Kudo, 2018). Lattices are processed in vectorized batches of words.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# Words are prefixed with a space. No piece contains these bytes, so they can terminate a word.
_OTHER_WHITE_SPACE = frozenset(b"\t\n\v\f\r")


class _Lattice(NamedTuple):
    """Each word's first and last node, and edges grouped into steps by end offset in the word."""

    firsts: np.ndarray
    lasts: np.ndarray
    steps: list[slice]
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Unigram model holding the natural log-probability of each piece, with end-of-text last.

    Pieces are stored in a trie rooted at node 0. ``trie_edges[i]`` is the edge into node i + 1,
    encoded as 256 * parent + byte. ``trie_pieces[i]`` is that node's piece id, or -1 for none.
    """

    log_probs: np.ndarray
    trie_edges: pd.Index
    trie_pieces: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "PieceModel":
        """Build a model by normalizing piece log-scores. A leading space marks a word start.

        Missing single bytes and end-of-text get the lowest score, so no text has zero probability.
        """
        min_score = min(scores.values())
        all_scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        valid_scores = {
            piece: score
            for piece, score in all_scores.items()
            if b" " not in piece[1:] and _OTHER_WHITE_SPACE.isdisjoint(piece)
        }
        nodes, node_to_piece = {}, {}
        for piece_id, piece in enumerate(valid_scores):
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            node_to_piece[node] = piece_id
        log_scores = np.array([*valid_scores.values(), min_score])
        trie_pieces = np.array(
            [node_to_piece.get(node, -1) for node in nodes.values()], np.int32
        )
        return cls(
            log_scores - np.logaddexp.reduce(log_scores), pd.Index(nodes), trie_pieces
        )

    @classmethod
    def from_sentencepiece(
        cls, path: str, scores_are_ranks: bool = False
    ) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        BPE scores are only ranks; ``scores_are_ranks`` maps them to probabilities by Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        scores = {
            processor.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        if scores_are_ranks:
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {piece: -np.log(rank) for rank, piece in enumerate(ranked, 1)}
        return cls.from_scores(scores)

    def with_counts(self, counts: np.ndarray) -> "PieceModel":
        """Return a copy with piece probabilities proportional to ``counts``."""
        return replace(self, log_probs=np.log(counts / counts.sum()))

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log-probability, marginalized over its segmentations."""
        lattice = self._lattice(words)
        return self._forward(lattice)[lattice.lasts]

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        _, last_nodes, steps, starts, ends, pieces = lattice = self._lattice(words)
        forward = self._forward(lattice)
        # Backward pass: distribute each node's expected count over its incoming edges.
        edge_probs = np.exp(forward[starts] + self.log_probs[pieces] - forward[ends])
        node_counts = np.zeros_like(forward)
        node_counts[last_nodes] = counts
        for edges in reversed(steps):
            np.add.at(
                node_counts, starts[edges], node_counts[ends[edges]] * edge_probs[edges]
            )
        return np.bincount(pieces, node_counts[ends] * edge_probs, len(self.log_probs))

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        """Compute each node's forward log-probability over all paths from the start of its word."""
        first_nodes, last_nodes, steps, starts, ends, pieces = lattice
        forward = np.full(last_nodes.max(initial=-1) + 1, -np.inf)
        weights = self.log_probs[pieces]
        forward[first_nodes] = 0
        exp_sums = np.zeros_like(forward)
        for edges in steps:
            nodes = ends[edges].astype(np.intp)
            path_scores = forward.take(starts[edges]) + weights[edges]
            np.maximum.at(forward, nodes, path_scores)
            max_scores = forward[nodes]
            np.add.at(exp_sums, nodes, np.exp(path_scores - max_scores))
            forward[nodes] = max_scores + np.log(exp_sums[nodes])
        return forward

    def _lattice(self, words: pa.Array) -> _Lattice:
        delimited = pc.binary_join_element_wise(" ", words.cast(pa.string()), "\n", "")
        sizes = pc.binary_length(delimited).to_numpy()
        word_bytes = np.frombuffer(delimited.buffers()[2], np.uint8, sizes.sum())
        first_nodes = np.cumsum(sizes) - sizes

        # Traverse the trie from all byte offsets at once, until no prefix matches.
        edge_chunks = [np.empty((3, 0), np.int32)]
        length = 0
        starts = np.arange(len(word_bytes), dtype=np.int32)
        nodes = np.zeros(len(word_bytes), np.int64)
        while len(starts):
            edge_ids = self.trie_edges.get_indexer(
                nodes * 256 + word_bytes[starts + length]
            )
            starts = starts[edge_ids >= 0]
            edge_ids = edge_ids[edge_ids >= 0]
            length = length + 1
            nodes = edge_ids + 1
            pieces = self.trie_pieces[edge_ids]
            edge_chunks.append(
                np.stack([starts, starts + length, pieces]).compress(
                    pieces >= 0, axis=1
                )
            )
        edges = np.hstack(edge_chunks)

        depths = edges[1] - np.repeat(first_nodes, sizes)[edges[0]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max(initial=0))), stable=True
        )
        offsets = np.cumsum(np.bincount(depths)).tolist()
        steps = list(map(slice, offsets, offsets[1:]))
        return _Lattice(
            first_nodes, first_nodes + sizes - 1, steps, *edges.take(order, axis=1)
        )
