"""Language-model scoring with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Each tree node is a context: the last few tokens. Its parent is the same context without the oldest token, and the
root is a unigram model with add-one smoothing. A node has an edge with a discounted count for each frequent next
token, and backs off to its parent to distribute the remaining probability mass over all other tokens.

A context is retained if its distribution differs significantly from its parent's: its count times the
Kullback-Leibler divergence must reach the information-criterion penalty for its edges. All suffixes of a retained
context are also retained. Each token is scored using the longest retained suffix of the preceding tokens.

The n-gram counts and the tree grow with the corpus, so neither is collected or broadcast. N-grams are keyed by
64-bit hashes.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    combine_hashes,
    factorize_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from lossbook.llm.frames import deduplicate_by_id, stored
from lossbook.llm.shards import (
    COUNT_REQUEST_SCHEMA,
    LOOKUP_REQUEST_SCHEMA,
    PACKED_RECORDS_SCHEMA,
    KeyRouter,
    Shard,
    Shards,
    aggregate_key_counts,
    flatten_column,
    to_list_array,
    only_totals,
    unpack_records,
)
from lossbook.llm.words import TokenisedTexts, encode_utf8

DISCOUNT = 0.75

# Keys of the start- and end-of-text markers. The start marker is only used as context; the end marker is scored.
_START, _END = 1, 2
_STATE_SCHEMA = "context long, parent long, depth int, context_count long, listed long, divergence double, backoff double"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# An edge is a (context, next token) pair, packed as the depth and four counts, followed by the context's suffix keys.
_EDGE_FIELD_COUNT = 5
# Score a large corpus in batches (lots) so that only one batch's lookup requests and responses are on disk at a time.
_MAX_LOTS, _MIN_LOT_SHARDS = 2, 32


class ScoredCorpus(NamedTuple):
    """The fitted tree ``states`` and the per-document ``scores``."""

    states: DataFrame
    scores: DataFrame


class _UnigramModel(NamedTuple):
    tokens: int
    distinct: int

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.distinct + 1)


class _PruningCriterion(NamedTuple):
    root: _UnigramModel
    penalty_per_token: float


def score_with_suffix_tree(
    docs: DataFrame,
    learn_from: Column,
    max_depth: int = 3,
    min_count: int = 2,
    penalty: float = 0.5,
) -> ScoredCorpus:
    """Fit a suffix tree on the documents where ``learn_from`` is true, then score every document.

    Texts are tokenised into words, with A-Z lowercased, followed by an end marker. A context of up to ``max_depth``
    tokens has an edge for each token that follows it at least ``min_count`` times, with a penalty of
    ``penalty * ln(training tokens)`` per edge. By default every repeated n-gram gets an edge, so pruning is driven
    by the divergence.

    ``scores`` has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's
    log10 probability under the unigram model (``base_score``) and the full tree (``score``). ``states`` has one row
    per retained ``context``, with its ``parent``, ``depth``, ``context_count``, ``listed`` (number of edges),
    ``divergence`` and ``backoff``.

    A null or empty text consists of only the end marker, and long texts are not truncated. Without training data,
    all scores are 0. Rows with a null id are dropped, ids are deduplicated, empty input returns no rows, and extra
    columns are ignored.
    """
    if max_depth < 1 or min_count < 1:
        raise ValueError("The depth and the minimum count must be at least 1")
    is_training = F.coalesce(learn_from, F.lit(False)).alias("training")
    shards = Shards(
        deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), "text", is_training)
        ),
        _tokenise_shard,
    )

    counts: list[DataFrame] = []
    for length in range(1, max_depth + 2):
        requests = shards.map(
            partial(_count_next_level, min_count=min_count),
            COUNT_REQUEST_SCHEMA,
            *map(only_totals, counts)
        )
        counts.append(
            stored(
                aggregate_key_counts(requests, min_count if length > 1 else 0),
                "sequence-counts",
            )
        )
        if length == 1:
            root = _fit_unigram_model(counts[0])

    criterion = _PruningCriterion(root, penalty * math.log(root.tokens + 1))
    edges = shards.map(
        partial(_edges, min_count=min_count, criterion=criterion),
        PACKED_RECORDS_SCHEMA,
        *counts
    )
    states = stored(
        _build_retained_states(shards, edges, max_depth, criterion), "tree-states"
    )
    backoff_lookup = states.select(
        F.col("context").alias("key"), F.col("backoff").alias("value")
    )
    scores = []
    num_batches = min(max(shards.buckets // _MIN_LOT_SHARDS, 1), _MAX_LOTS)
    for batch, totals in shards.lots(num_batches, *map(only_totals, counts)):
        backoffs = batch.look_up(
            batch.map(
                partial(_build_context_lookups, min_count=min_count),
                LOOKUP_REQUEST_SCHEMA,
                *totals[:-1]
            ),
            backoff_lookup,
        )
        scored = batch.map(
            partial(_score_shard, min_count=min_count, root=root),
            _SCORE_SCHEMA,
            *totals,
            backoffs
        )
        scores.append(stored(scored, "tree-scores"))
    return ScoredCorpus(states, reduce(DataFrame.union, scores))


def _fit_unigram_model(token_counts: DataFrame) -> _UnigramModel:
    return _UnigramModel(
        *token_counts.agg(F.sum("chosen_total"), F.sum("chosen_keys")).fillna(0).first()
    )


def _build_retained_states(
    shards: Shards, edges: DataFrame, max_depth: int, criterion: _PruningCriterion
) -> DataFrame:
    """Prune the candidate contexts and return one state row per retained context.

    The edges are shuffled once and read twice: to find the retained keys, then to build the rows for those keys.
    """

    def evaluate_contexts(packed_edges: pa.Table) -> _CandidateContexts:
        return _CandidateContexts(
            unpack_records(packed_edges, _EDGE_FIELD_COUNT + max_depth), criterion
        )

    def find_retained_keys(packed_edges):
        contexts = evaluate_contexts(packed_edges)
        is_retained = contexts.diverges & (
            np.arange(max_depth)[:, None] < contexts.depth
        )
        return pa.table({"key": pd.unique(contexts.suffixes[is_retained])})

    def build_states(packed_edges, retained_keys):
        contexts = evaluate_contexts(packed_edges)
        columns = {
            "context": contexts.suffixes[0],
            "parent": pa.array(
                contexts.suffixes[min(1, max_depth - 1)], mask=contexts.depth == 1
            ),
            "depth": contexts.depth.astype(np.int32),
            "context_count": contexts.count,
            "listed": contexts.listed,
            "divergence": contexts.divergence,
            "backoff": contexts.backoff,
        }
        return pa.table(columns).filter(
            pd.Index(contexts.suffixes[0]).isin(retained_keys["key"].to_numpy())
        )

    keys = edges.groupBy("bucket").applyInArrow(find_retained_keys, "key long")
    return (
        edges.groupBy("bucket")
        .cogroup(shards.by_bucket(keys))
        .applyInArrow(build_states, _STATE_SCHEMA)
    )


class _CandidateContexts:
    """Edges aggregated by context, with each context's backoff weight and KL divergence from its parent."""

    def __init__(self, edges: np.ndarray, criterion: _PruningCriterion):
        depth, count, context_count, count_in_parent, parent_count = edges[
            :_EDGE_FIELD_COUNT
        ]
        edge_prob = _discounted_probability(count, context_count)
        unigram_prob = criterion.root.probability(count_in_parent)
        parent_prob = np.where(
            depth == 1,
            unigram_prob,
            _discounted_probability(count_in_parent, parent_count),
        )
        self.codes, keys = factorize_hashes(edges[_EDGE_FIELD_COUNT].view(np.uint64))
        edge_idx = np.empty(len(keys), np.int64)
        group_sum = partial(np.bincount, self.codes)
        edge_idx[self.codes] = np.arange(len(self.codes))
        self.depth = depth[edge_idx]
        self.count = context_count[edge_idx]
        self.suffixes = edges[_EDGE_FIELD_COUNT:, edge_idx]
        self.listed, self.unlisted_count = group_sum(), self.count - group_sum(count)
        backoff_mass = 1 - group_sum(edge_prob)
        self.backoff = backoff_mass / (1 - group_sum(parent_prob))
        self.divergence = group_sum(
            edge_prob * np.log(edge_prob / parent_prob)
        ) + backoff_mass * np.log(self.backoff)
        self.diverges = (
            self.count * self.divergence >= criterion.penalty_per_token * self.listed
        )


def _discounted_probability(
    counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    return (counts - DISCOUNT) / context_counts


def _tokenise_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a shard as one row: its vocabulary by descending frequency, and each word's rank in it.

    This avoids splitting and hashing the texts on every pass. Words that occur only once are sorted last, in order
    of appearance, so they can all share one rank.
    """
    words = TokenisedTexts([text.lower() for text in encode_utf8(docs["text"])])
    codes, keys = factorize_hashes(words.hashes())
    counts = np.bincount(codes)
    positions = np.empty(len(keys), np.int64)
    ranks = np.empty(len(keys), np.int32)
    positions[codes] = np.arange(len(codes))
    order = np.argsort(positions - counts * len(codes))
    num_repeated = np.count_nonzero(counts > 1)
    ranks[order] = np.minimum(np.arange(len(keys)), num_repeated)
    starts = words.starts[positions[order]]
    ends = words.ends[positions[order]]
    doc_columns = {
        "doc_id": docs["doc_id"],
        "training": docs["training"],
        "n_words": words.counts,
    }
    return pa.record_batch(
        {
            **{
                name: to_list_array([len(docs)], values)
                for name, values in doc_columns.items()
            },
            "vocabulary": [
                np.frombuffer(words.data, np.uint8)[
                    concat_ranges(starts, ends - starts + 1)
                ].tobytes()
            ],
            "rank_bytes": [ranks[codes].view(np.uint8).reshape(-1, 4).T.tobytes()],
            "single_rank": [num_repeated],
        }
    )


def _word_ranks(rows: pa.RecordBatch) -> np.ndarray:
    """Decode each word's vocabulary index from the output of ``_tokenise_shard``."""
    rank_bytes = np.frombuffer(rows["rank_bytes"][0].as_py(), np.uint8).reshape(4, -1)
    ranks = np.column_stack(tuple(rank_bytes)).ravel().view(np.int32)
    singleton_idx = np.flatnonzero(ranks == rows["single_rank"][0].as_py())
    ranks[singleton_idx] += np.arange(len(singleton_idx), dtype=np.int32)
    return ranks


class _NgramLevel(NamedTuple):
    """Candidate frequent n-grams of one length: their end positions and their indices into the distinct keys."""

    ends: np.ndarray
    codes: np.ndarray
    keys: np.ndarray


class _ShardNgrams:
    """A shard's tokens, with the training count of the n-gram ending at each token for every length counted so far.

    Uses Apriori pruning: an n-gram can be frequent only if its (n-1)-gram prefix and suffix are both frequent. Only
    those candidates are counted, which never drops an n-gram that could become an edge.
    """

    def __init__(self, shard: Shard, min_count: int, count_responses: list[pa.Table]):
        self.shard = shard
        self.min_count = min_count
        self.lengths = flatten_column(shard.rows, "n_words") + 2
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        vocab_hashes = TokenisedTexts([shard.rows["vocabulary"][0].as_py()]).hashes()
        vocab_codes, keys = factorize_hashes(
            np.append(vocab_hashes, np.array([_START, _END], np.uint64))
        )
        codes = np.full(self.lengths.sum(), -1)
        codes[self.starts], codes[self.starts + self.lengths - 1] = vocab_codes[-2:]
        codes[codes < 0] = vocab_codes.take(_word_ranks(shard.rows))
        self.tokens = keys.take(codes)
        self.first_level = _NgramLevel(np.arange(len(codes)), codes, keys)
        self.levels: list[_NgramLevel] = []
        self.totals: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        for response in count_responses:
            level = self.next_level()
            totals = KeyRouter(shard, level.keys).totals(response)
            counts = np.zeros(len(self.tokens), np.int64)
            if not self.levels:
                totals[vocab_codes[-2]] = totals[vocab_codes[-1]]
            counts[level.ends] = totals.take(level.codes)
            self.levels.append(level)
            self.totals.append(totals)
            self.counts.append(counts)

    def next_level(self) -> _NgramLevel:
        if not self.levels:
            return self.first_level
        is_frequent = self.counts[-1] >= self.min_count
        is_candidate = is_frequent & np.roll(is_frequent, 1)
        is_candidate[self.starts] = False
        ends = np.flatnonzero(is_candidate)
        return _NgramLevel(
            ends, *factorize_hashes(self.keys(ends, len(self.counts) + 1))
        )

    def keys(self, ends: np.ndarray, length: int) -> np.ndarray:
        keys = self.tokens[ends]
        for offset in range(1, length):
            keys = combine_hashes(keys, self.tokens[ends - offset])
        return keys

    def listed_probability(self, ends: np.ndarray, depth: int) -> np.ndarray:
        """Return P(token | context of length ``depth``) for the tokens at ``ends``. Each pair must be an edge."""
        return _discounted_probability(
            self.counts[depth][ends], self.counts[depth - 1][ends - 1]
        )


def _count_next_level(shard: Shard, min_count: int) -> dict:
    """Build count requests for the next n-gram length. Non-training n-grams are looked up but not counted."""
    ngrams = _ShardNgrams(shard, min_count, shard.answers)
    level = ngrams.next_level()
    is_training = np.repeat(flatten_column(shard.rows, "training"), ngrams.lengths)
    is_training[ngrams.starts] = False
    local_counts = np.bincount(
        level.codes[is_training[level.ends]], minlength=len(level.keys)
    )
    return KeyRouter(shard, level.keys).questions(
        key=level.keys.view(np.int64), n=local_counts.astype(np.int32)
    )


def _edges(shard: Shard, min_count: int, criterion: _PruningCriterion) -> dict:
    """Build the edges assigned to this shard and route them to buckets by context key."""
    ngrams = _ShardNgrams(shard, min_count, shard.answers)
    counts = ngrams.counts
    max_depth = len(shard.answers) - 1
    edges_by_depth = []
    for depth, level in enumerate(ngrams.levels[1:], 1):
        positions = np.empty(len(level.keys), np.int64)
        positions[level.codes] = level.ends
        ends = positions[KeyRouter(shard, level.keys).chosen(shard.answers[depth])]
        parent_count = (
            counts[depth - 2][ends - 1] if depth > 1 else criterion.root.tokens
        )
        edge_fields = [
            depth,
            counts[depth][ends],
            counts[depth - 1][ends - 1],
            counts[depth - 1][ends],
            parent_count,
        ]
        suffixes = [
            ngrams.keys(ends - 1, length).view(np.int64)
            for length in range(depth, 0, -1)
        ]
        edges_by_depth.append(
            np.stack(
                np.broadcast_arrays(*edge_fields, *suffixes, *[0] * (max_depth - depth))
            )
        )

    # Max-depth contexts have no children, so they can be pruned before the shuffle if no other shard can add an edge.
    leaves = _CandidateContexts(edges_by_depth[-1], criterion)
    edges_by_depth[-1] = edges_by_depth[-1][
        :, (leaves.diverges | (leaves.unlisted_count >= min_count))[leaves.codes]
    ]
    edges = np.concatenate(edges_by_depth, axis=1)
    return KeyRouter(shard, edges[_EDGE_FIELD_COUNT].view(np.uint64)).records(edges)


def _build_context_lookups(shard: Shard, min_count: int) -> dict:
    ngrams = _ShardNgrams(shard, min_count, shard.answers)
    keys = np.concatenate(
        [
            level.keys[totals >= min_count]
            for level, totals in zip(ngrams.levels, ngrams.totals)
        ]
    )
    return KeyRouter(shard, keys).questions(key=keys.astype(np.int32))


def _score_shard(shard: Shard, min_count: int, root: _UnigramModel) -> dict:
    """Score a shard's documents in one vectorised pass per depth; each retained context overrides its parent."""
    ngrams = _ShardNgrams(shard, min_count, shard.answers[:-1])
    backoffs = pd.Series(
        flatten_column(shard.answers[-1], "value"),
        flatten_column(shard.answers[-1], "key").view(np.uint64),
    )
    backoffs = backoffs[~backoffs.index.duplicated()]
    unigram_prob = root.probability(ngrams.counts[0])
    token_prob = unigram_prob.copy()
    for depth, level in enumerate(ngrams.levels[:-1], 1):
        state_idx = backoffs.index.get_indexer(level.keys).take(level.codes)
        retained_idx = np.flatnonzero(state_idx >= 0)
        next_positions = level.ends[retained_idx] + 1
        token_prob[next_positions] *= backoffs.to_numpy()[state_idx[retained_idx]]
        edge_positions = next_positions[ngrams.counts[depth][next_positions] > 0]
        token_prob[edge_positions] = ngrams.listed_probability(edge_positions, depth)

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        values[ngrams.starts] = 0
        return np.add.reduceat(values, ngrams.starts)

    return {
        "doc_id": flatten_column(shard.rows, "doc_id"),
        "n_tokens": ngrams.lengths - 1,
        "n_known": sum_by_doc(np.sign(ngrams.counts[0])),
        "train_tokens": np.full(len(ngrams.starts), root.tokens),
        "base_score": sum_by_doc(np.log10(unigram_prob)),
        "score": sum_by_doc(np.log10(token_prob)),
    }
