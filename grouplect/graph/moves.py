"""Block-partitioned graph for the local-moving phase of the Louvain method.

Edges are partitioned by node into blocks once and cached, so iterations do not reshuffle them. In
each iteration, every block sends its node labels to the blocks that hold their neighbours. Each
community's total is aggregated in the block its label maps to, then sent to the blocks that
reference it. All data sent from one block to another is serialized into a single message row.

A node's ``strength`` is its weighted degree, a community's *total* is the sum of its nodes'
strengths, and ``volume`` is the sum of all strengths in the graph.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod

from grouplect.storage.scratch import release, stored
from grouplect.storage.shipping import ship_library

ROUNDING_ERROR = 1e-9

# Target range of edges per block. Within these bounds, there is one block per core.
_MIN_EDGES = 1 << 18
_MAX_TIES = 1 << 21

# Modularity is summed as two fixed-point digits in this base, so partitioning cannot affect results.
_FIXED_POINT_BASE = 1 << 38

_MESSAGE_SCHEMA = "block BIGINT, sender BIGINT, content BINARY"
_CANDIDATES_SCHEMA = "block BIGINT, state BINARY, high BIGINT, low BIGINT, top_gain DOUBLE, leader BIGINT"


class MoveCandidates(NamedTuple):
    """Each node's label and best alternative, the current modularity, and the highest-gain node."""

    states: DataFrame
    modularity: Fraction
    top_gain: float
    leader: int


class Move(NamedTuple):
    """A round of moves: sample candidates at rate ``share``, always including rank ``leader``."""

    share: float = 0.0
    seed: int = 0
    leader: int = -1


class _GraphBlock(NamedTuple):
    """One graph partition: a set of nodes and their edges.

    A block's *visible* nodes are its local nodes and their neighbours, sorted by block and node ID.
    ``own`` and ``ends`` index into that list for local nodes and edge destinations respectively.
    The routing table pairs local node indices (``shown``) with the blocks that need their labels
    (``shown_to``).
    """

    nodes: np.ndarray
    strength: np.ndarray
    shown: np.ndarray
    shown_to: np.ndarray
    lots: np.ndarray
    ranks: np.ndarray
    loops: np.ndarray
    own: np.ndarray
    owners: np.ndarray
    ends: np.ndarray
    weights: np.ndarray

    def state(self, labels, movers, target_labels, is_upward) -> bytes:
        move_fields = (
            movers,
            target_labels,
            is_upward,
            self.lots[movers],
            self.ranks[movers],
        )
        static_fields = self.nodes, self.strength, self.shown, self.shown_to
        return _serialize_arrays(_BlockState(*static_fields, labels, *move_fields))


class _BlockState(NamedTuple):
    """A block's labels and the proposed moves of its ``movers``, the nodes with positive gain."""

    nodes: np.ndarray
    strength: np.ndarray
    shown: np.ndarray
    shown_to: np.ndarray
    labels: np.ndarray
    movers: np.ndarray
    offers: np.ndarray
    is_upward: np.ndarray
    lots: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class TieBlocks:
    """A partitioned graph with one cached row per block and the initial states in ``start``."""

    start: DataFrame
    cached: DataFrame
    n_blocks: int
    volume: int

    @classmethod
    def of(cls, edges: DataFrame, labels: DataFrame, volume: int) -> "TieBlocks":
        """Partition and cache a graph with integer node IDs.

        ``labels`` must also include each node's ``strength``, ``lot`` and ``rank``.
        """
        ship_library(edges.sparkSession)
        n_edges = edges.count() or 1
        n_cores = edges.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(n_edges / _MAX_TIES, min(n_edges / _MIN_EDGES, n_cores))
        )
        block_id = pmod("node", n_blocks).alias("block")
        # Labels may be derived from the edges, so re-alias columns to avoid ambiguous references.
        nodes, edges = (
            _group_by_block(
                df.select(block_id, *[col(c).alias(c) for c in df.columns]), n_blocks
            )
            for df in (labels, edges)
        )
        blocks_df = nodes.cogroup(edges).applyInArrow(
            lambda nodes, edges: _build_block(nodes, edges, n_blocks),
            "block BIGINT, content BINARY, state BINARY",
        )
        initial_df = stored(blocks_df, "blocks")
        cached_df = _repartition_by_block(initial_df.drop("state"), n_blocks).persist()
        # Materialize the cache so Spark recognizes its partitioning and skips further shuffles.
        cached_df.count()
        return cls(initial_df, cached_df, n_blocks, volume)

    def __enter__(self) -> "TieBlocks":
        return self

    def __exit__(self, *_) -> None:
        self.cached.unpersist()
        release(self.start)

    def choices(
        self, current: MoveCandidates | None = None, move: Move = Move()
    ) -> MoveCandidates:
        """Apply ``move``, then find each node's highest-gain neighbouring community."""
        n_blocks, volume = self.n_blocks, self.volume
        states = (current.states if current else self.start).select("block", "state")
        label_updates = states.mapInArrow(
            partial(_send_label_updates, move=move, n_blocks=n_blocks), _MESSAGE_SCHEMA
        )
        label_totals = _group_by_block(label_updates, n_blocks).applyInArrow(
            lambda messages: _aggregate_label_totals(messages, n_blocks),
            _MESSAGE_SCHEMA,
        )
        cogrouped = self.cached.groupBy("block").cogroup(
            _group_by_block(label_totals, n_blocks)
        )
        candidates = cogrouped.applyInArrow(
            lambda block, messages: _find_best_moves(block, messages, volume),
            _CANDIDATES_SCHEMA,
        )
        candidates = stored(candidates, "choices")
        block_stats = candidates.drop("state").collect()
        modularity = Fraction(
            sum(row.high * _FIXED_POINT_BASE + row.low for row in block_stats),
            _FIXED_POINT_BASE**2,
        )
        top_candidate = max(
            ((row.top_gain, row.leader) for row in block_stats), default=(0.0, -1)
        )
        return MoveCandidates(candidates, round(modularity, 14), *top_candidate)


def extract_labels(choices: MoveCandidates) -> DataFrame:
    """Return one row per ``node`` with its ``label`` and ``strength``."""

    def unpack_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, state in _iter_block_states(batches):
            columns = {
                "node": state.nodes,
                "label": state.labels,
                "strength": state.strength,
            }
            yield pa.record_batch(columns)

    return choices.states.mapInArrow(
        unpack_states, "node BIGINT, label BIGINT, strength DOUBLE"
    )


def _repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.withColumn("block", col("block").cast("int")).repartitionById(
        n_blocks, "block"
    )


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    return _repartition_by_block(df, n_blocks).groupBy("block")


def _build_block(labels: pa.Table, edges: pa.Table, n_blocks: int) -> pa.Table:
    labels = labels.sort_by("node").select(["node", "label", "strength", "lot", "rank"])
    nodes, labels, strength, node_hashes, ranks = (
        values.to_numpy() for values in labels.columns
    )
    src, dst, weights = (
        edges[name].to_numpy() for name in ("node", "neighbour", "weight")
    )
    src_idx = pd.Index(nodes).get_indexer(src)
    self_loop_weights = np.bincount(src_idx, weights * (src == dst), len(nodes))
    order = np.argsort(src_idx)
    order = order[(src != dst)[order]]
    src_idx = src_idx[order]
    dst = dst[order]
    weights = weights[order]

    # Edges are stored in both directions, so each block can build its routing table locally.
    referenced_nodes = np.append(nodes, dst)
    local_idx = np.append(np.arange(len(nodes)), src_idx)
    visible_nodes = np.sort(pd.unique(referenced_nodes))
    visible_nodes = pd.Index(
        visible_nodes[np.argsort(visible_nodes % n_blocks, kind="stable")]
    )
    route_keys = np.sort(
        pd.unique(referenced_nodes % n_blocks * len(nodes) + local_idx)
    )
    indices = (
        *np.divmod(route_keys, len(nodes)),
        visible_nodes.get_indexer(nodes),
        src_idx,
        visible_nodes.get_indexer(dst),
    )
    route_blocks, route_node_idx, *indices = (
        values.astype(np.int32) for values in indices
    )
    strength = strength.astype(float)
    block = _GraphBlock(
        nodes,
        strength,
        route_node_idx,
        route_blocks,
        node_hashes,
        ranks,
        self_loop_weights,
        *indices,
        weights
    )
    state = block.state(labels, nodes[:0], labels[:0], np.zeros(0, bool))
    return pa.table(
        {
            "block": nodes[:1] % n_blocks,
            "content": [_serialize_arrays(block)],
            "state": [state],
        }
    )


def _send_label_updates(
    batches: Iterator[pa.RecordBatch], move: Move, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``move`` and emit updated labels, partial community totals and requests for totals."""
    for block_id, state in _iter_block_states(batches):
        move_probability = np.where(state.is_upward, move.share, move.share / 2)
        should_move = (_hash_to_uniform(state.lots, move.seed) < move_probability) | (
            state.ranks == move.leader
        )
        state.labels[state.movers[should_move]] = state.offers[should_move]

        codes, labels = pd.factorize(state.labels)
        strengths = np.bincount(codes, state.strength)
        codes, requesters = _distinct_pairs(
            codes[state.shown], state.shown_to, n_blocks
        )
        requested_labels = labels[codes]
        partial_totals = strengths[codes] * (requesters == block_id)
        updates = _split_by_block(state.shown_to, n_blocks, state.labels[state.shown])
        requests = _split_by_block(
            requested_labels % n_blocks,
            n_blocks,
            requested_labels,
            requesters,
            partial_totals,
        )
        yield _build_message_batch(
            block_id, [update + request for update, request in zip(updates, requests)]
        )


def _aggregate_label_totals(messages: pa.Table, n_blocks: int) -> pa.Table:
    """Send community totals to requesting blocks and forward visible node labels to this block."""
    block_id = messages["block"][0].as_py()
    visible_labels, requested_labels, requesters, partial_totals = _concat_messages(
        messages
    )
    codes, labels = pd.factorize(requested_labels)
    totals = np.bincount(codes, partial_totals)
    codes, requesters = _distinct_pairs(codes, requesters, n_blocks)
    responses = enumerate(
        _split_by_block(requesters, n_blocks, labels[codes], totals[codes])
    )
    payloads = [
        (visible_labels if recipient == block_id else visible_labels[:0], *response)
        for recipient, response in responses
    ]
    return pa.table(_build_message_batch(block_id, payloads))


def _find_best_moves(
    block_table: pa.Table, messages: pa.Table, volume: int
) -> pa.Table:
    block = _GraphBlock(*_deserialize_arrays(block_table["content"][0]))
    visible_labels, labels, totals = _concat_messages(messages)
    # Assign codes in order of community total, so ties in gain go to the largest community.
    size_order = np.lexsort((labels, totals))
    labels = labels[size_order]
    totals = totals[size_order]
    codes = pd.Index(labels).get_indexer(visible_labels)
    node_codes = codes[block.own]
    dst_codes = codes[block.ends]
    volume_share = block.strength / volume

    is_internal = dst_codes == node_codes[block.owners]
    internal_weight = np.bincount(
        block.owners, block.weights * is_internal, len(node_codes)
    )
    external_edges = np.flatnonzero(~is_internal)
    pair_idx, pair_keys = pd.factorize(
        block.owners[external_edges].astype(np.int64) * len(labels)
        + dst_codes[external_edges]
    )
    node_idx, candidate_codes = np.divmod(pair_keys, len(labels))
    scores = (
        np.bincount(pair_idx, block.weights[external_edges])
        - volume_share[node_idx] * totals[candidate_codes]
    )
    best_scores = np.full(len(node_codes), -np.inf)
    best_codes = np.full(len(node_codes), -1)
    np.maximum.at(best_scores, node_idx, scores)
    np.maximum.at(
        best_codes,
        node_idx,
        np.where(scores == best_scores[node_idx], candidate_codes, -1),
    )

    gain = best_scores - (
        internal_weight - volume_share * (totals[node_codes] - block.strength)
    )
    movers = np.flatnonzero(gain > ROUNDING_ERROR)
    state = block.state(
        labels[node_codes],
        movers,
        labels[best_codes[movers]],
        (best_codes > node_codes)[movers],
    )
    low, high = np.modf(
        (internal_weight + block.loops - volume_share * totals[node_codes])
        / volume
        * _FIXED_POINT_BASE
    )
    return pa.table(
        {
            "block": block_table["block"].cast(pa.int64()),
            "state": [state],
            "high": [high.astype(np.int64).sum()],
            "low": [np.rint(low * _FIXED_POINT_BASE).astype(np.int64).sum()],
            "top_gain": [gain.max()],
            "leader": [block.ranks[gain == gain.max()].max()],
        }
    )


def _hash_to_uniform(node_hashes: np.ndarray, seed: int) -> np.ndarray:
    """Map each hash to a uniform value in [0, 1] by mixing in the seed's digits, XXH64-style."""
    prime1 = np.uint64(0x9E3779B185EBCA87)
    prime2 = np.uint64(0xC2B2AE3D27D4EB4F)
    prime3 = np.uint64(0x165667B19E3779F9)
    prime5 = 0x27D4EB2F165667C5
    digits = str(seed).encode()
    hashes = node_hashes.view(np.uint64) + np.uint64(prime5 + len(digits))
    for digit in digits:
        hashes ^= np.uint64(digit * prime5 % 2**64)
        hashes = (hashes << 11 | hashes >> 53) * prime1
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return (hashes ^ hashes >> 32).view(np.int64) / 2.0**64 + 0.5


def _distinct_pairs(
    codes: np.ndarray, block_ids: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, ...]:
    return np.divmod(pd.unique(codes * n_blocks + block_ids), n_blocks)


def _split_by_block(
    block_ids: np.ndarray, n_blocks: int, *arrays: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Partition the arrays by block ID, preserving element order within each block."""
    order = np.argsort(block_ids.astype(np.min_scalar_type(n_blocks)), kind="stable")
    offsets = np.bincount(block_ids, minlength=n_blocks).cumsum()[:-1]
    return list(zip(*[np.split(values[order], offsets) for values in arrays]))


def _build_message_batch(
    sender: int, payloads: list[Sequence[np.ndarray]]
) -> pa.RecordBatch:
    recipients = [
        recipient for recipient, arrays in enumerate(payloads) if any(map(len, arrays))
    ]
    serialized = [_serialize_arrays(payloads[recipient]) for recipient in recipients]
    return pa.record_batch(
        {
            "block": recipients,
            "sender": [sender] * len(recipients),
            "content": serialized,
        }
    )


def _concat_messages(messages: pa.Table) -> list[np.ndarray]:
    """Deserialize the messages and concatenate their corresponding arrays in sender order."""
    payloads = map(_deserialize_arrays, messages.sort_by("sender")["content"])
    return [np.concatenate(chunks) for chunks in zip(*payloads)]


def _iter_block_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _BlockState]]:
    for batch in batches:
        for block_id, content in zip(batch["block"].to_pylist(), batch["state"]):
            yield block_id, _BlockState(*_deserialize_arrays(content))


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    for values in arrays:
        np.save(buffer, values)
    return buffer.getvalue()


def _deserialize_arrays(content: pa.BinaryScalar) -> Iterator[np.ndarray]:
    buffer = pa.BufferReader(content.as_buffer())
    while buffer.tell() < buffer.size():
        yield np.load(buffer)
