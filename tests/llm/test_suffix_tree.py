"""Test the suffix-tree language model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lossbook.llm.queries import suffix_tree_scores
from lossbook.llm.suffix_tree import DISCOUNT, score_with_suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    read_sample_column,
)
from tests.support import assert_close_rows, counting_work, collect_sorted_rows

START, END = "start", "end"


def tokens(text: str | None) -> tuple:
    return START, *(text or "").encode().lower().split(), END


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth: int = 3, min_count: int = 2):
        self.max_depth = max_depth
        self.counts = Counter(
            sequence[start : start + length]
            for sequence in map(tokens, texts)
            for length in range(1, max_depth + 2)
            for start in range(len(sequence) - length + 1)
        )
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (START,)
        ]
        self.total = sum(self.counts[token,] for token in self.vocabulary)
        self.listed: dict[tuple, dict] = {}
        for (*context, token), count in self.counts.items():
            if context and count >= min_count:
                self.listed.setdefault(tuple(context), {})[token] = (
                    count - DISCOUNT
                ) / self.counts[tuple(context)]
        self.backoff = {
            context: (1 - sum(probs.values()))
            / (1 - sum(self.probability(context[1:], token) for token in probs))
            for context, probs in self.listed.items()
        }
        diverging = [context for context in self.listed if self.diverges(context)]
        self.states = {
            context[start:] for context in diverging for start in range(len(context))
        }

    def diverges(self, context: tuple) -> bool:
        probs = self.listed[context]
        divergence = sum(
            p * math.log(p / self.probability(context[1:], token))
            for token, p in probs.items()
        )
        divergence += (1 - sum(probs.values())) * math.log(self.backoff[context])
        return self.counts[context] * divergence >= 0.5 * math.log(
            self.total + 1
        ) * len(probs)

    def probability(self, context: tuple, token) -> float:
        if not context:
            return (self.counts[token,] + 1) / (self.total + len(self.vocabulary) + 1)
        return self.listed[context].get(token) or self.backoff[
            context
        ] * self.probability(context[1:], token)

    def figures(self, text: str | None) -> tuple:
        sequence = tokens(text)
        base_score = 0.0
        score = 0.0
        for pos in range(1, len(sequence)):
            suffixes = (
                sequence[start:pos]
                for start in range(max(pos - self.max_depth, 0), pos)
            )
            base_score += math.log10(self.probability((), sequence[pos]))
            score += math.log10(
                self.probability(
                    next((s for s in suffixes if s in self.states), ()), sequence[pos]
                )
            )
        return (
            len(sequence) - 1,
            sum(self.counts[token,] > 0 for token in sequence[1:]),
            self.total,
            base_score,
            score,
        )


def generate_patterned_text(seed: int, num_phrases: int) -> str:
    """Generate text where the token after "b" or "q r" depends on the token preceding that context."""
    choices = ["a b c", "x b y", "p q r S", "o q r t", *(f"w{i}" for i in range(12))]
    return " ".join(random.Random(seed).choices(choices, k=num_phrases))


def test_sample_scores_match_reference(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in texts}
    tree = ReferenceSuffixTree(text for key, text in texts.items() if not held_out[key])
    actual = collect_sorted_rows(suffix_tree_scores(spark, sample_dir))
    assert_close_rows(
        actual,
        [(key, held_out[key], *tree.figures(text)) for key, text in texts.items()],
    )
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0


def test_variable_length_contexts_and_edge_cases_across_shards(sharded_spark):
    texts = (
        EDGE_CASE_TEXTS
        | {key: generate_patterned_text(key, 60) for key in range(60)}
        | {99: generate_patterned_text(99, 20_000), 100: "unseen b c"}
    )
    docs = add_edge_cases(documents(sharded_spark, texts))
    states, scores = score_with_suffix_tree(
        docs, F.nullif(F.col("doc_id") < 50, F.lit(False)), min_count=3
    )
    tree = ReferenceSuffixTree(
        (text for key, text in texts.items() if key < 50), min_count=3
    )
    assert_close_rows(
        collect_sorted_rows(scores),
        [(key, *tree.figures(text)) for key, text in texts.items()],
    )
    assert collect_sorted_rows(states, "depth", "context_count") == sorted(
        (len(s), tree.counts[s]) for s in tree.states
    )
    assert {(b"a", b"b"), (b"p", b"q", b"r")} <= tree.states
    assert (b"w1", b"a") not in tree.states
    for state in tree.states:
        assert sum(
            tree.probability(state, token) for token in [*tree.vocabulary, b"unseen"]
        ) == pytest.approx(1)


def test_rare_contexts_are_retained_if_they_diverge(spark):
    bigrams = {count: f"rare{count} sequel{count}" for count in range(2, 8)}
    train_texts = [
        generate_patterned_text(0, 2_000),
        *(bigram for count, bigram in bigrams.items() for _ in range(count)),
    ]
    texts = dict(enumerate(train_texts)) | {
        -count: bigram for count, bigram in bigrams.items()
    }
    scores = score_with_suffix_tree(
        documents(spark, texts), F.col("doc_id") >= 0, max_depth=1
    ).scores
    tree = ReferenceSuffixTree(train_texts, max_depth=1, min_count=2)
    assert {(f"rare{count}".encode(),) for count in bigrams} <= tree.states
    assert_close_rows(
        collect_sorted_rows(scores),
        [(key, *tree.figures(text)) for key, text in texts.items()],
    )


def test_training_on_duplicate_texts_does_not_shuffle_one_row_per_ngram(spark):
    texts = {key: generate_text(key % 10, 1_000) for key in range(21)}
    tree = ReferenceSuffixTree(texts[key] for key in range(20))
    with counting_work(spark) as metrics:
        states, scores = score_with_suffix_tree(
            documents(spark, texts), F.col("doc_id") < 20
        )
        actual = collect_sorted_rows(scores)
    assert_close_rows(
        actual, [(key, *tree.figures(text)) for key, text in texts.items()]
    )
    assert collect_sorted_rows(states, "depth", "listed") == sorted(
        (len(s), len(tree.listed[s])) for s in tree.states
    )
    depths = collect_by_id(states, "depth")
    assert all(
        depths.get(parent, 0) == depth - 1
        for parent, depth in collect_sorted_rows(states, "parent", "depth")
    )
    assert metrics["shuffled"] < len(tree.listed)


def test_high_frequency_token_is_counted_exactly(sharded_spark):
    texts = {1: "a " * 65_000, 2: "a " * 537 + "b " * 65_534, 3: "b a"}
    scores = score_with_suffix_tree(
        documents(sharded_spark, texts), F.col("doc_id") < 3, max_depth=2
    ).scores
    tree = ReferenceSuffixTree([texts[1], texts[2]], max_depth=2)
    assert_close_rows(
        collect_sorted_rows(scores),
        [(key, *tree.figures(text)) for key, text in texts.items()],
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: "a b", 2: None}], ids=["no documents", "none to learn from"]
)
def test_scores_are_zero_without_training_data(spark, texts):
    scores = score_with_suffix_tree(
        documents(spark, texts), F.lit(False), max_depth=1
    ).scores
    assert collect_by_id(
        scores, "n_known", "train_tokens", "base_score", "score"
    ) == dict.fromkeys(texts, (0, 0, 0, 0))
