"""The task side of matching sets: confirming links within a bounded tile of them."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

TILE_KEYS = ["leader", "visitor_block", "block"]
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Two sets are linked if their Jaccard similarity reaches ``threshold``.

    Where sets come with a MinHash ``signature``, only pairs that agree in ``least_agreement`` places are compared.
    """

    threshold: Fraction
    least_agreement: int = 0

    @staticmethod
    def of(threshold: float, least_agreement: int = 0) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
            )
        return Similarity(
            Fraction(threshold).limit_denominator(10_000), least_agreement
        )

    def reached(self, overlap, size, other_size):
        """Whether sets of these sizes with this overlap are linked, exactly, for arrays and columns alike."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )


def link_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For rows sorted by tile, tie each ``label`` to one ``root`` among those it is linked with in the tile.

    That is under one row per set, however many pairs are similar. The tile's leader is preferred as a root.
    """
    links: list[tuple[int, int]] = []
    for (leader, *_), rows in groupby(_iter_rows(batches), itemgetter(0)):
        _, labels, sets, signatures = zip(*rows)
        groups = _merge_connected_groups(
            np.array(labels), sets, signatures, similarity
        ).tolist()
        roots = {
            group: leader for label, group in zip(labels, groups) if label == leader
        }
        ties = {label: roots.get(group, group) for label, group in zip(labels, groups)}
        links += [(label, root) for label, root in ties.items() if label != root]
        if len(links) >= _EDGES_PER_BATCH:
            yield _to_edge_batch(links)
            links = []
    yield _to_edge_batch(links)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        tiles = zip(*(batch[name].to_numpy().tolist() for name in TILE_KEYS))
        values, offsets = (
            batch["members"].values.to_numpy(),
            batch["members"].offsets.to_numpy(),
        )
        sets = (values[start:end] for start, end in zip(offsets, offsets[1:]))
        signatures = (
            batch["signature"].to_pylist()
            if "signature" in batch.schema.names
            else [b""] * len(batch)
        )
        yield from zip(tiles, batch["label"].to_numpy().tolist(), sets, signatures)


def _to_edge_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    labels, roots = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"id": labels, "root": roots})


def _merge_connected_groups(
    groups: np.ndarray, sets: tuple, signatures: tuple, similarity: Similarity
) -> np.ndarray:
    """Merge the groups of linked sets. A pair is compared only if it is not connected yet and could be linked."""
    sizes = np.array([len(members) for members in sets])
    codes, distinct = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    shared = [own[is_shared[own]] for own in np.split(codes, np.cumsum(sizes)[:-1])]
    shared_sizes = np.array([len(own) for own in shared])
    minima = np.frombuffer(b"".join(signatures), np.uint32).reshape(
        len(sets), len(signatures[0]) // 4
    )
    is_mine = np.zeros(len(distinct), bool)
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        others = others[
            similarity.reached(
                np.minimum(shared_sizes[i], shared_sizes[others]),
                sizes[i],
                sizes[others],
            )
        ]
        others = others[
            (minima[others] == minima[i]).sum(axis=1) >= similarity.least_agreement
        ]
        if len(others):
            is_mine[shared[i]] = True
            hits = is_mine[np.concatenate([shared[other] for other in others])]
            is_mine[shared[i]] = False
            overlaps = np.add.reduceat(
                hits,
                np.cumsum(shared_sizes[others]) - shared_sizes[others],
                dtype=np.int64,
            )
            for group in set(
                groups[others[similarity.reached(overlaps, sizes[i], sizes[others])]]
            ):
                groups[groups == group] = groups[i]
    return groups
